"""The store's run log: an append-only ``sync_runs`` table, one row per load of an object.

Rows are written once per object load, so the log stays small (it does not grow with
the data), and reading it back to find completed objects returns at most one name per
object table.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SYNC_RUNS, table_path
from ledgerlens.store import fs

RUN_LOG = "sync_runs"
# Appends to the log from concurrent table loads go one at a time: two jobs committing
# into one folder at once would share its temporary output.
_APPEND = threading.Lock()


def new_run_id() -> str:
    return f"run_{uuid.uuid4().hex}"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def append_runs(spark: SparkSession, store: str, runs: list[dict]) -> None:
    """Append run rows (keys as in the ``sync_runs`` schema; missing keys are NULL)."""
    rows = [tuple(r.get(f) for f in SYNC_RUNS.fieldNames()) for r in runs]
    with _APPEND:
        spark.createDataFrame(rows, SYNC_RUNS).coalesce(1).write.mode("append").parquet(
            table_path(store, RUN_LOG))


def log_run(spark: SparkSession, store: str, run_id: str, object_name: str, load_mode: str,
            status: str, started_at: dt.datetime, rows_written: int | None = None,
            error_message: str | None = None) -> None:
    append_runs(spark, store, [{
        "run_id": run_id, "object_name": object_name, "load_mode": load_mode,
        "status": status, "started_at": started_at,
        "finished_at": None if status == "running" else now(),
        "rows_written": rows_written, "error_message": error_message,
    }])


def completed_objects(spark: SparkSession, store: str) -> set[str]:
    """Names of objects whose latest full load is complete. An object whose reload failed
    is not among them: it still holds its earlier rows, and is due again."""
    path = table_path(store, RUN_LOG)
    if not fs.exists(spark, path):
        return set()
    loads = spark.read.schema(SYNC_RUNS).parquet(path).where(
        F.col("load_mode").isin("backfill", "object", "rebuild") & (F.col("status") != "running"))
    latest = loads.groupBy("object_name").agg(
        F.max_by("status", F.struct("started_at", "finished_at")).alias("status"))
    return {r[0] for r in latest.where(F.col("status") == "complete").collect()}
