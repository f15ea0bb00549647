"""Conform charge export lines continuously as new lines land.

Each micro-batch is classified with the same rules as the batch conformance
(:mod:`ledgerlens.sources.export_lines`):

* usable charge lines become typed rows kept in ``<out>/export_charges.parquet`` with
  their ``exported_at`` and ``line_no``; a row replaces the stored one for its id only
  when it is later in (exported_at, line_no) order, so a losing line that arrives late
  changes nothing. Lines of one charge may disagree on ``created`` (a key can be
  missing), so the replaced row is looked for in every month partition;
* rejected lines that are not ledger lines go to ``<out>/export_quarantine.parquet``,
  written per micro-batch under ``batch=<id>``, so a replayed batch overwrites its own
  output instead of duplicating it.

The stream source and its offsets are checkpointed; together with the idempotent
writes a restart neither loses nor duplicates lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.export_lines import (
    CHARGE, LEDGER, _rows_where, charges_of, classified)
from ledgerlens.sources.tables import EXPORT_LINES, table_path
from ledgerlens.store import fs
from ledgerlens.store.load import read_stored, upsert_by_id

TYPED = "export_charges"
QUARANTINE = "export_quarantine"

_PMD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("card", T.StructType([
        T.StructField("brand", T.StringType()),
        T.StructField("funding", T.StringType()),
        T.StructField("country", T.StringType())])),
])
TYPED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("customer", T.StringType()),
    T.StructField("amount", T.LongType()), T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("paid", T.BooleanType()),
    T.StructField("refunded", T.BooleanType()), T.StructField("created", T.LongType()),
    T.StructField("payment_method_details", _PMD), T.StructField("raw", T.StringType()),
    T.StructField("exported_at", T.TimestampType()), T.StructField("line_no", T.LongType()),
])
OUTPUT_COLUMNS = TYPED_SCHEMA.fieldNames()[:-2]


def apply_lines_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Conform one micro-batch of export lines into the typed table and quarantine."""
    c = classified(batch)
    rejected = _rows_where(c, F.col("reason").isNotNull()
                           & ~F.coalesce(F.col("_obj") == LEDGER, F.lit(False)))
    (rejected.select("line_no", "object", "reason", "body")
     .write.mode("overwrite").parquet(f"{table_path(out, QUARANTINE)}/batch={batch_id}"))

    usable = _rows_where(c, F.col("reason").isNull() & (F.col("_obj") == CHARGE))
    incoming = charges_of(usable)
    latest = (incoming.groupBy("id").agg(F.max_by(F.struct(*incoming.columns),
                                                  F.struct("exported_at", "line_no")).alias("_r"))
              .select("_r.*"))
    if fs.exists(spark, table_path(out, TYPED)):
        # The stored table holds each id once. Only rows of this batch's ids are kept of it,
        # which Spark does without a shuffle of the table where the batch is small.
        stored = read_stored(spark, out, TYPED, TYPED_SCHEMA).join(latest.select("id"), "id", "left_semi").select(
            "id", F.struct("exported_at", "line_no").alias("_stored_order"))
        latest = latest.join(stored, "id", "left").where(
            F.col("_stored_order").isNull()
            | (F.struct("exported_at", "line_no") > F.col("_stored_order"))).drop("_stored_order")
    upsert_by_id(spark, out, TYPED, latest, schema=TYPED_SCHEMA, count_kept=False,
                 ids_may_move=True)


def start_export_lines_conform(spark: SparkSession, lines_path: str, out: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Stream export-line files under ``lines_path`` into typed charges and a quarantine."""
    reader = spark.readStream.schema(EXPORT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(lines_path).writeStream
              .foreachBatch(lambda df, batch_id: apply_lines_batch(spark, out, df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_typed(spark: SparkSession, out: str) -> DataFrame:
    """The conformed charges so far, one row per id, in the batch conformance's columns."""
    return read_stored(spark, out, TYPED, TYPED_SCHEMA).select(*OUTPUT_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    schema = "line_no bigint, object string, reason string, body string"
    path = table_path(out, QUARANTINE)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("line_no", "object", "reason", "body")

