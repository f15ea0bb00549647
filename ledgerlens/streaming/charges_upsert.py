"""Apply charge changes continuously, keeping the stored charges current by id.

Changes are read as a file stream with a declared schema. Each micro-batch:

1. collapses to the newest version per id (verbatim repeats count once; two different
   rows sharing the newest ``updated`` fail the query);
2. compares those versions with the version already applied to each stored charge
   (its ``updated`` time and row fingerprint, kept in hidden columns of the stored
   charges), reading only the month partitions of the batch's charges;
3. keeps versions newer than the applied one, fails on a different row with the same
   ``updated``, and ignores older or identical ones;
4. upserts the survivors into the stored charges together with their version.

Progress is checkpointed by Structured Streaming. A replayed micro-batch finds its
versions already applied (or re-applies identical rows), so a restart neither loses
nor double-applies changes. After all changes are processed the stored charges equal a
one-shot :func:`ledgerlens.store.load.resync_charges` of the whole change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import CHARGE_UPDATES
from ledgerlens.store.load import apply_charge_versions, charge_versions

def apply_change_batch(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Apply one micro-batch of charge changes; returns the number of changed ids."""
    inserted, replaced, _ = apply_charge_versions(
        spark, store, charge_versions(batch, check=False), count_kept=False)
    return inserted + replaced


def start_charges_upsert(spark: SparkSession, store: str, changes_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream applying charge change files under ``changes_path`` to ``store``.

    With ``available_now`` the query processes what is there and stops; otherwise it
    keeps polling for new files.
    """
    reader = spark.readStream.schema(CHARGE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _batch_id: apply_change_batch(spark, store, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
