"""Saved queries as named views, and ad-hoc Spark SQL over a store.

The stored tables are registered as temporary views under their own names, the
built-in reports and listings as views under theirs, and users' saved queries under
theirs. Views are lazy: selecting from one runs its plan against the store, so it
returns the same rows as calling the query directly, and user SQL can join a stored
table to a report view.

Users' queries are kept in a store (:mod:`ledgerlens.store.saved_queries`) or, given to
:func:`saved_query_views`, last as long as the session. Every call binds the views it needs
to the store it is asked about, so that an answer never comes from another one used earlier.
Only a query kept in the store takes the place of a built-in one there.

Ad-hoc text is passed to ``spark.sql`` unchanged, in Spark's SQL dialect: struct
paths instead of JSON operators, ``yyyy-MM`` date patterns, one statement per call.
Blank text is rejected before it reaches Spark; Spark's own errors are raised as they
are, with the engine's message.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import STORE_TABLES, read_table
from ledgerlens.store import fs, versions
from ledgerlens.store.saved_queries import (
    InvalidQuery, SavedQuery, checked_name, checked_sql, saved_queries)

__all__ = ["BUILTIN_VIEWS", "InvalidQuery", "adhoc_sql", "query_counts", "saved_query_views"]

# The built-in queries registered as views, in listing order.
BUILTIN_VIEWS = (
    "fee_summary", "monthly_fees", "payment_method_split", "card_type_split",
    "fees_by_card_type", "fee_components", "card_origin_fees", "ledger_by_type",
    "recent_ledger", "recent_customers", "recent_subscriptions", "active_subscriptions",
    "recent_products", "recent_prices", "recent_invoices", "recent_charges",
    "recent_payment_intents", "recent_payment_methods", "recent_sync_runs",
    "table_row_counts",
)

_SESSION = "ledgerlens.session_queries"  # setting that holds the session's own, by name


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register every table present under ``root`` as a temporary view of its name."""
    names = []
    for name in STORE_TABLES:
        if fs.exists(spark, versions.folder(spark, root, name)):
            read_table(spark, root, name).createOrReplaceTempView(name)
            names.append(name)
    return names


def register_builtin_views(spark: SparkSession, root: str,
                           names: tuple[str, ...] = BUILTIN_VIEWS) -> list[str]:
    """Register built-in reports and listings over ``root`` as temporary views."""
    from ledgerlens import catalog

    for name in names:
        getattr(catalog, name)(spark, root).createOrReplaceTempView(name)
    return list(names)


def _session_queries(spark: SparkSession) -> dict[str, str]:
    return json.loads(spark.conf.get(_SESSION, "{}"))


def user_queries_of(spark: SparkSession, root: str) -> dict[str, SavedQuery]:
    """Users' queries over ``root`` by name: the session's own, and those kept in the store."""
    own = {name: SavedQuery(None, sql) for name, sql in _session_queries(spark).items()
           if name not in BUILTIN_VIEWS}
    return own | saved_queries(spark, root)


def _mentioned(text: str, names) -> list[str]:
    words = {word.lower() for word in re.findall(r"\w+", text)}
    return [name for name in names if name in words]


def _run_saved(spark: SparkSession, root: str, saved: dict[str, SavedQuery], name: str,
               within: tuple[str, ...] = ()) -> DataFrame:
    """A saved query over ``root``. In its text the name of a built-in query means that one,
    even where a saved query has taken its place."""
    text = saved[name].sql
    register_builtin_views(spark, root, tuple(_mentioned(text, BUILTIN_VIEWS)))
    for other in _mentioned(text, saved.keys() - {*BUILTIN_VIEWS, *within, name}):
        _run_saved(spark, root, saved, other, (*within, name)).createOrReplaceTempView(other)
    return spark.sql(text)


def register_mentioned(spark: SparkSession, root: str, text: str) -> None:
    """Register the built-in and saved queries that SQL text names. A saved query takes the
    place of a built-in one of its name."""
    saved = user_queries_of(spark, root)
    own = {name: _run_saved(spark, root, saved, name) for name in _mentioned(text, saved)}
    register_builtin_views(spark, root, tuple(n for n in _mentioned(text, BUILTIN_VIEWS) if n not in own))
    for name, query in own.items():
        query.createOrReplaceTempView(name)


def saved_query_views(spark: SparkSession, root: str,
                      user_queries: dict[str, str] | None = None) -> DataFrame:
    """Register the stored tables, the built-in views, the queries saved in the store and
    ``user_queries`` (name → SQL), which last as long as the session; return one row per
    registered view: (view_name, kind 'builtin' or 'user').

    All user queries are validated before any is registered.
    """
    own = {checked_name(name): SavedQuery(None, checked_sql(sql)) for name, sql in (user_queries or {}).items()}
    register_tables(spark, root)
    register_builtin_views(spark, root)
    queries = saved_queries(spark, root) | own
    frames = {name: _run_saved(spark, root, queries, name) for name in queries}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    spark.conf.set(_SESSION, json.dumps(_session_queries(spark) | {name: query.sql for name, query in own.items()}))
    kinds = dict.fromkeys(BUILTIN_VIEWS, "builtin") | dict.fromkeys(queries, "user")
    return spark.createDataFrame(sorted(kinds.items()), "view_name string, kind string")


def adhoc_sql(spark: SparkSession, root: str, text: str,
              with_views: bool = True) -> DataFrame:
    """Run user SQL over the tables under ``root`` and the built-in and saved queries that it
    names (only those are planned)."""
    checked_sql(text)
    register_tables(spark, root)
    if with_views:
        register_mentioned(spark, root, text)
    return spark.sql(text)


def query_counts(spark: SparkSession, store: str) -> DataFrame:
    """``(name, description, sql, row_count)``: how many rows every query saved in ``store``
    returns over its present data."""
    saved = saved_queries(spark, store)
    register_tables(spark, store)
    counts = [_run_saved(spark, store, saved, name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"), F.lit(query.description).cast("string").alias("description"),
        F.lit(query.sql).alias("sql"), "row_count") for name, query in saved.items()]
    if not counts:
        return spark.createDataFrame([], "name string, description string, sql string, row_count bigint")
    return reduce(DataFrame.unionAll, counts)
