"""Users' named queries, kept in the store so that later sessions find them.

Each save appends one row to ``<store>/saved_queries.parquet``; the latest row of a name
counts. The table holds what people have typed, so it stays small whatever the store holds.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path
from ledgerlens.store import fs
from ledgerlens.store.runlog import now

TABLE = "saved_queries"
SCHEMA = "name string, description string, sql string, saved_at timestamp"
_NAME = re.compile(r"[a-z0-9_]+")


class InvalidQuery(ValueError):
    """Blank SQL text or a name outside lower-case letters, digits and underscores."""


class SavedQuery(NamedTuple):
    description: str | None
    sql: str


def checked_sql(text: str | None) -> str:
    if text is None or not text.strip():
        raise InvalidQuery("the SQL text is blank")
    return text


def checked_name(name: str | None) -> str:
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise InvalidQuery(f"query name {name!r} must use only a-z, 0-9 and _")
    return name


def save_queries(spark: SparkSession, store: str, queries: dict[str, SavedQuery]) -> None:
    """Save ``queries`` by name; a name saved before gets the new description and SQL. All
    are checked before any is saved."""
    saved_at = now()
    rows = [(checked_name(name), query.description, checked_sql(query.sql), saved_at)
            for name, query in queries.items()]
    if rows:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(
            table_path(store, TABLE))


def saved_queries(spark: SparkSession, store: str) -> dict[str, SavedQuery]:
    """The queries saved in ``store``, by name; none in a folder without any."""
    path = table_path(store, TABLE)
    if not fs.exists(spark, path):
        return {}
    latest = spark.read.schema(SCHEMA).parquet(path).groupBy("name").agg(
        F.max_by(F.struct("description", "sql"), "saved_at").alias("query"))
    return {r["name"]: SavedQuery(*r["query"]) for r in latest.orderBy("name").collect()}
