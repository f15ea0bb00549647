"""Replacing stored tables: readers see all of the old store or all of the new one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.tables import PRICES, PRODUCTS, read_table
from ledgerlens.store import fs, load, runlog, versions


@pytest.fixture()
def sources(spark):
    """Two small tables made up for the test."""
    return {"products": spark.createDataFrame([("prod_1", "Pen", True, None, 5)], PRODUCTS),
            "prices": spark.createDataFrame(
                [("price_1", "prod_1", True, "usd", 7, None, "one_time", None)], PRICES)}


def ids(spark, store):
    return {n: sorted(r.id for r in read_table(spark, store, n).collect()) for n in ("products", "prices")}


def renamed(sources):
    return {n: df.withColumn("id", F.concat("id", F.lit("_new"))) for n, df in sources.items()}


@pytest.mark.parametrize("step", ["write_new_text", "rename", "exists"])
def test_a_rebuild_that_fails_at_the_switch_changes_nothing(spark, tmp_store, sources, monkeypatch, step):
    load.backfill_all(spark, tmp_store, sources)
    before = ids(spark, tmp_store)
    real = getattr(fs, step)

    def fails(spark_, path, *rest):
        if versions.POINTERS in path:
            raise OSError("the disk is full")
        return real(spark_, path, *rest)

    monkeypatch.setattr(fs, step, fails)
    with pytest.raises(OSError):
        load.rebuild_store(spark, tmp_store, renamed(sources))
    monkeypatch.undo()
    assert ids(spark, tmp_store) == before
    load.rebuild_store(spark, tmp_store, renamed(sources))
    assert ids(spark, tmp_store) == {"products": ["prod_1_new"], "prices": ["price_1_new"]}


def test_a_failed_reload_keeps_the_table_and_is_due_again(spark, tmp_store, sources):
    load.backfill_all(spark, tmp_store, sources)
    broken = sources["products"].withColumn("name", F.raise_error(F.lit("export broke")).cast("string"))
    with pytest.raises(Exception, match="export broke"):
        load.backfill_object(spark, tmp_store, "products", broken)
    assert ids(spark, tmp_store)["products"] == ["prod_1"]
    assert runlog.completed_objects(spark, tmp_store) == {"prices"}
    out = load.sync_entry(spark, tmp_store, renamed(sources), "auto", "products").collect()
    assert [tuple(r) for r in out] == [("products", "loaded", 1)]
    assert ids(spark, tmp_store) == {"products": ["prod_1_new"], "prices": ["price_1"]}


def test_upserts_follow_the_current_version(spark, tmp_store, sources):
    load.backfill_all(spark, tmp_store, sources)
    load.rebuild_store(spark, tmp_store, renamed(sources))
    load.resync_table(spark, tmp_store, "products", sources["products"])
    assert ids(spark, tmp_store)["products"] == ["prod_1", "prod_1_new"]
    assert versions.replaced_folders(spark, tmp_store) == ["prices.parquet", "products.parquet"]
    load.backfill_object(spark, tmp_store, "products", sources["products"])
    assert ids(spark, tmp_store)["products"] == ["prod_1"]
    assert len(versions.replaced_folders(spark, tmp_store)) == 3
