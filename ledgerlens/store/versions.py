"""Which folder holds each table of a store.

The first load of a table writes ``<store>/<name>.parquet``. Whatever replaces a whole
table later writes a folder of its own below ``<store>/_versions`` and then adds a pointer:
a small numbered file in ``<store>/_tables`` that names the present folder of every table
replaced so far. Readers follow the latest pointer. A pointer appears by one rename, so all
tables of a rebuild change together, and a job that fails at any step before has changed
nothing that a reader sees.

Replaced folders stay, as readers may still be at work in them; :func:`replaced_folders`
lists them for whoever clears the store.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession

from ledgerlens.store import fs

POINTERS, VERSIONS = "_tables", "_versions"
# Tables loaded at the same time by one job add their pointers one after another.
_SWITCH = threading.Lock()


def _latest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """Number of the latest pointer (0 if there is none) and the folder names it holds."""
    numbers = [int(name) for name in fs.names(spark, f"{store}/{POINTERS}") if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(fs.read_text(spark, f"{store}/{POINTERS}/{max(numbers):09d}"))


def folder(spark: SparkSession, store: str, name: str) -> str:
    """Where table ``name`` of ``store`` is now (also where its first load belongs)."""
    store = store.rstrip("/")
    return f"{store}/{_latest(spark, store)[1].get(name, f'{name}.parquet')}"


def new_folder(store: str, run_id: str, name: str) -> str:
    """A folder for a new version of a table, which no reader sees before ``switch``."""
    return f"{store.rstrip('/')}/{VERSIONS}/{run_id}/{name}.parquet"


def switch(spark: SparkSession, store: str, run_id: str, names: list[str]) -> None:
    """Let readers see the versions of ``names`` that ``run_id`` has written, all at once."""
    store = store.rstrip("/")
    with _SWITCH:
        number, tables = _latest(spark, store)
        tables |= {name: f"{VERSIONS}/{run_id}/{name}.parquet" for name in names}
        fs.write_new_text(spark, f"{store}/{POINTERS}/{number + 1:09d}", json.dumps(tables, indent=1))


def replaced_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders of tables that newer versions have replaced, below ``store``."""
    store = store.rstrip("/")
    number, tables = _latest(spark, store)
    seen = {f"{name}.parquet" for name in tables}
    for i in range(1, number):
        seen |= set(json.loads(fs.read_text(spark, f"{store}/{POINTERS}/{i:09d}")).values())
    return sorted(f for f in seen - set(tables.values()) if fs.exists(spark, f"{store}/{f}"))
