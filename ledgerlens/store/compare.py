"""Checking a store against a fresh export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import one_per_key, row_digest
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import SCHEMAS, empty_table, read_table
from ledgerlens.store import load


def table_differences(name: str, stored: DataFrame, exported: DataFrame) -> DataFrame:
    """``(table_name, id, difference, changed_columns)`` for every id on which two versions of a
    table disagree. Digests of the rows are compared first; whole rows are only read again, and
    compared column by column, for ids whose digests differ. NULLs are equal, and so are NaNs."""
    columns = [c for c in SCHEMAS[name].fieldNames() if c != "id"]
    stored, exported = load.conform(stored, name), load.conform(exported, name)
    digests = lambda rows, of: one_per_key(rows.select("id", row_digest(rows).alias(of)))
    pairs = digests(stored, "stored").join(digests(exported, "exported"), "id", "full")
    found = pairs.select("id", F.when(F.col("exported").isNull(), "only_stored").when(
        F.col("stored").isNull(), "only_exported").when(F.col("stored") != F.col("exported"), "changed").alias(
        "difference")).where("difference IS NOT NULL")
    # Written first, so that Spark knows how few ids are left when it plans how to find their rows.
    path = scratch_path(stored.sparkSession, "differences")
    found.write.parquet(path)
    found = stored.sparkSession.read.parquet(path)
    lone = found.where("difference <> 'changed'").withColumn("changed_columns", F.lit(None).cast("array<string>"))

    differing = found.where("difference = 'changed'").select("id").distinct()
    side = lambda rows, of: one_per_key(rows.join(differing, "id", "left_semi")).select(
        "id", F.struct(*columns).alias(of))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"exported.{c}")), F.lit(c)) for c in sorted(columns)]))
    changes = side(stored, "stored").join(side(exported, "exported"), "id").select(
        "id", F.lit("changed").alias("difference"), changed.alias("changed_columns")).where(
        F.size("changed_columns") > 0)
    return lone.unionByName(changes).select(F.lit(name).alias("table_name"), "id", "difference", "changed_columns")


def store_export_differences(spark: SparkSession, store: str, exports: dict[str, DataFrame]) -> DataFrame:
    """Every object on which ``store`` and the tables of ``exports`` disagree. A table that the
    store lacks counts as empty. The store is only read."""
    for name in exports:
        load.check_object(name)
    stored = {n: read_table(spark, store, n) if load.is_stored(spark, store, n) else empty_table(spark, n)
              for n in exports}
    return reduce(DataFrame.unionAll, [table_differences(n, stored[n], rows) for n, rows in exports.items()])
