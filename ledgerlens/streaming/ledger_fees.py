"""Keep the monthly fee report current while ledger rows arrive as a stream.

The stream drops re-delivered rows with ``dropDuplicates(["id"])`` (per-id state in
the state store, so a verbatim repeat counts once even in a later micro-batch), then
keeps the fee profile's partial aggregates per month as streaming state. Every
measure is a sum, count, min or max, so late rows for any month simply revise that
month's state. In complete mode each micro-batch emits the whole updated report, which
overwrites the report table; both the state and the source offsets are checkpointed,
so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import utc_month
from ledgerlens.functions.money import fee_profile_aggs, fee_profile_columns
from ledgerlens.sources.tables import BALANCE_TRANSACTIONS


def monthly_fee_state(ledger_stream: DataFrame) -> DataFrame:
    """The streaming monthly fee report over a ledger stream (complete output mode)."""
    rows = (ledger_stream.where(F.col("type") == "charge")
            .select("id", "amount", "fee", "created")
            .dropDuplicates(["id"]))
    agg = rows.groupBy(utc_month(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), *fee_profile_aggs(F.col("amount"), F.col("fee")))
    return agg.select("month", "txns", *fee_profile_columns())


def start_monthly_fees_stream(spark: SparkSession, ledger_path: str, report_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Stream ledger files under ``ledger_path`` into the report table ``report_path``."""
    reader = spark.readStream.schema(BALANCE_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    report = monthly_fee_state(reader.parquet(ledger_path))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.orderBy(F.col("month").desc_nulls_first()).write.mode("overwrite").parquet(
            report_path)

    writer = (report.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.parquet(report_path).orderBy(F.col("month").desc_nulls_first())
