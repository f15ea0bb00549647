"""Clearing the personal data of customers who were deleted where the exports come from.

A resync never removes rows, so the store keeps what it knew about such customers. Here their
personal values are set to NULL, in the tables as they are now and in every older copy that the
store still holds. Rows stay, with all that fee reports read. Only months that hold such values
are written again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.store import fs, load, versions

#: Per table: the column that names whose row it is, personal columns, and where a card is.
PERSONAL = {
    "customers": ("id", ("email", "name", "description"), None),
    "charges": ("customer", ("description", "metadata"), "payment_method_details.card"),
    "payment_methods": ("customer", (), "card"),
    "balance_transactions": ("source", ("description",), None),
}
CARD_FIELDS = ("last4", "exp_month", "exp_year")
RAW = "_raw"  # the body of a loaded export line


def _folders(spark: SparkSession, store: str, name: str) -> list[str]:
    """Every folder that holds rows of a table: the present one first, then older copies."""
    old = [f for f in versions.replaced_folders(spark, store) if f.split("/")[-1] == f"{name}.parquet"]
    retired = [f"_retired/{run}/{name}.parquet" for run in fs.names(spark, f"{store}/_retired")]
    return [f for f in [versions.folder(spark, store, name), *[f"{store}/{f}" for f in old + retired]]
            if fs.exists(spark, f)]


def _read(spark: SparkSession, name: str, path: str) -> DataFrame:
    fields = SCHEMAS[name].fields + load.CARRIED.get(name, []) + [T.StructField(load.MONTH, T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def _held(name: str) -> Column:
    """Names of the personal values that a row holds, ascending."""
    _, columns, card = PERSONAL[name]
    places = {c: c for c in columns} | ({f: f"{card}.{f}" for f in CARD_FIELDS} if card else {})
    if name in load.CARRIED:
        places["raw"] = RAW
    return F.array_compact(F.array(*[
        F.when(F.col(place).isNotNull(), F.lit(shown)) for shown, place in sorted(places.items())]))


def _cleared(name: str, rows: DataFrame, when: Column) -> DataFrame:
    """``rows`` without personal values where ``when`` holds."""
    _, columns, card = PERSONAL[name]
    new = {c: F.lit(None) for c in (*columns, *([RAW] if name in load.CARRIED else []))}
    if card:
        outer, _, inner = card.partition(".")
        value = F.col(outer)
        for field in CARD_FIELDS:
            kind = "int" if field.startswith("exp") else "string"
            value = value.withField(f"{inner}.{field}" if inner else field, F.lit(None).cast(kind))
        new[outer] = value
    return rows.withColumns({c: F.when(when, value).otherwise(F.col(c)) for c, value in new.items()})


def _clear_folder(spark: SparkSession, name: str, path: str, owners: DataFrame, staging: str) -> DataFrame:
    """Clear the rows in ``path`` that belong to ``owners`` (owner); returns (table_name, id,
    cleared) of those that held anything."""
    rows, owner = _read(spark, name, path), F.col(PERSONAL[name][0]) == F.col("owner")
    found = f"{staging}/found"
    (rows.join(owners, owner, "left_semi").select(F.lit(name).alias("table_name"), "id", _held(name).alias("cleared"),
                                                  load.MONTH).where(F.size("cleared") > 0).write.parquet(found))
    lost = spark.read.parquet(found)
    months = [r[0] for r in lost.select(load.MONTH).distinct().collect()]
    if months:
        content = _cleared(name, rows.where(load._in_months(months)).join(owners, owner, "left"),
                           F.col("owner").isNotNull()).drop("owner")
        content.repartitionByRange(load.MONTH, "id").write.partitionBy(load.MONTH).parquet(f"{staging}/rows")
        load._write(_read(spark, name, f"{staging}/rows"), path, dynamic=True)
    return lost.drop(load.MONTH)


def purge_deleted_customers(spark: SparkSession, store: str, customers: DataFrame) -> DataFrame:
    """Clear the personal data of every customer whom the store names and ``customers``, the
    present export, lacks. Returns ``(table_name, id, cleared)`` for each stored row that lost a
    value, ``cleared`` being the names of the columns and card fields that held one.

    A run that was interrupted is completed by the next one. An older copy is cleared of the
    customers that it names itself. Rejected export lines kept in quarantine are not read.
    """
    store = store.rstrip("/")
    staging = f"{store}/_staging/{uuid.uuid4().hex}"
    report = scratch_path(spark, "purged")
    folders = {name: _folders(spark, store, name) for name in PERSONAL}
    named = [_read(spark, name, path).select(F.col(PERSONAL[name][0]).alias("owner"))
             for name in ("customers", "charges", "payment_methods") for path in folders[name]]
    lost = "table_name string, id string, cleared array<string>"
    if not named:
        return spark.createDataFrame([], lost)
    try:
        (reduce(DataFrame.unionAll, named).where("owner IS NOT NULL").distinct()
         .join(customers.select(F.col("id").alias("owner")), "owner", "left_anti").write.parquet(f"{staging}/customers"))
        gone = spark.read.parquet(f"{staging}/customers")
        none = spark.createDataFrame([], "owner string")
        charges = reduce(DataFrame.unionAll, [
            _read(spark, "charges", path).join(gone, F.col("customer") == F.col("owner"), "left_semi")
            .select(F.col("id").alias("owner")) for path in folders["charges"]], none)
        charges.distinct().write.parquet(f"{staging}/charges")
        for name, paths in folders.items():
            owners = spark.read.parquet(f"{staging}/charges") if name == "balance_transactions" else gone
            for i, path in reversed(list(enumerate(paths))):
                found = _clear_folder(spark, name, path, owners, f"{staging}/{name}-{i}")
                if i == 0:  # the table as readers see it, cleared last
                    found.write.parquet(f"{report}/part={name}")
        return spark.read.schema(lost).parquet(*[f"{report}/part={n}" for n, paths in folders.items() if paths])
    finally:
        fs.remove_own_folder(spark, staging)
