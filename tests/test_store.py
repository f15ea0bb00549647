"""Store jobs on small tables built here (made up for the test, odd rows included)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import ConflictingVersions
from ledgerlens.sources.tables import (
    CHARGE_UPDATES, CHARGES, CUSTOMERS, EXPORT_LINES, OBJECT_TABLES, SYNC_RUNS, read_table, table_path)
from ledgerlens.store import export_load, load

JAN, FEB, MAR = 1704067200, 1706745600, 1709251200


def _charge(id_, created, amount=100, status="succeeded", customer="cus_1"):
    return (id_, customer, amount, 0, "usd", status, status == "succeeded", False, True,
            created, "Zahlung für Café", "pi_" + id_, "txn_" + id_, None,
            ("card", ("visa", "credit", "US", "4242", 1, 2030)), '{"k": "v"}')


def _update(id_, created, amount, updated, status="succeeded"):
    return (id_, "cus_1", amount, 0, "usd", status, True, False, True, created, "changed",
            ("card", ("visa", "credit", "US", "4242", 1, 2030)), updated)


@pytest.fixture()
def charges(spark):
    rows = [_charge("ch_1", JAN), _charge("ch_2", FEB), _charge("ch_3", MAR),
            _charge("ch_4", None), _charge("ch_5", JAN, 0, "failed", None)]
    df = spark.createDataFrame(rows, CHARGES)
    return df.unionByName(df.where("id = 'ch_2'"))          # a verbatim repeat


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame(
        [("cus_1", " A@x.test ", "Ana", JAN, "usd", None),
         ("cus_2", "a@x.test", "Ånä", None, "eur", "x" * 5000)], CUSTOMERS)


def _files(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(base, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _runs(spark, store):
    return spark.read.schema(SYNC_RUNS).parquet(table_path(store, "sync_runs"))


def test_backfill_round_trip_and_layout(spark, tmp_store, charges, customers):
    report = load.backfill_all(spark, tmp_store, {"charges": charges, "customers": customers})
    assert sorted(map(tuple, report.collect())) == [("charges", 5), ("customers", 2)]
    stored = read_table(spark, tmp_store, "charges")
    assert stored.columns == CHARGES.fieldNames()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, charges.distinct().collect()))
    months = sorted(os.listdir(table_path(tmp_store, "charges")))
    assert "created_month=2024-01" in months and \
        "created_month=__HIVE_DEFAULT_PARTITION__" in months
    runs = _runs(spark, tmp_store).collect()
    assert {(r.object_name, r.status, r.rows_written) for r in runs} == {
        ("charges", "complete", 5), ("customers", "complete", 2)}


def test_backfill_skips_loaded_objects(spark, tmp_store, charges):
    load.backfill_all(spark, tmp_store, {"charges": charges})
    assert load.backfill_all(spark, tmp_store, {"charges": charges}).count() == 0
    assert load.backfill_all(spark, tmp_store, {"charges": charges}, skip_loaded=False).count() == 1


def test_failing_table_is_logged_and_stops_the_job(spark, tmp_store, charges, customers):
    broken = customers.withColumn("name", F.raise_error(F.lit("export broke")).cast("string"))
    with pytest.raises(Exception):
        load.backfill_all(spark, tmp_store, {"charges": charges, "customers": broken})
    runs = {(r.object_name, r.status) for r in _runs(spark, tmp_store).collect()}
    assert ("charges", "complete") in runs and ("customers", "error") in runs
    assert read_table(spark, tmp_store, "charges").count() == 5


def test_backfill_object_rejects_unknown_names_and_keeps_other_tables(
        spark, tmp_store, charges, customers):
    load.backfill_object(spark, tmp_store, "customers", customers)
    before = _files(table_path(tmp_store, "customers"))
    with pytest.raises(load.UnknownObject):
        load.backfill_object(spark, tmp_store, "Charges", charges)
    assert not os.path.exists(table_path(tmp_store, "charges"))
    load.backfill_object(spark, tmp_store, "charges", charges)
    assert _files(table_path(tmp_store, "customers")) == before


def test_resync_charges_newest_wins_and_touches_only_its_months(spark, tmp_store, charges):
    load.backfill_object(spark, tmp_store, "charges", charges)
    untouched = _files(os.path.join(table_path(tmp_store, "charges"), "created_month=2024-03"))
    updates = spark.createDataFrame([
        _update("ch_1", JAN, 111, 20), _update("ch_1", JAN, 999, 10),   # later listed first
        _update("ch_1", JAN, 111, 20),                                   # verbatim repeat
        _update("ch_new", FEB, 7, 5)], CHARGE_UPDATES)
    out = load.resync_charges(spark, tmp_store, updates).first()
    assert (out.inserted, out.replaced, out.kept) == (1, 1, 4)
    stored = {r.id: r for r in read_table(spark, tmp_store, "charges").collect()}
    assert len(stored) == 6
    assert stored["ch_1"].amount == 111 and stored["ch_1"].metadata == '{"k": "v"}'
    assert stored["ch_new"].payment_intent is None and stored["ch_new"].amount == 7
    assert _files(os.path.join(table_path(tmp_store, "charges"), "created_month=2024-03")) == \
        untouched
    snapshot = sorted(map(tuple, read_table(spark, tmp_store, "charges").collect()))
    load.resync_charges(spark, tmp_store, updates)
    assert sorted(map(tuple, read_table(spark, tmp_store, "charges").collect())) == snapshot


def test_resync_charges_fails_on_tied_versions(spark, tmp_store, charges):
    load.backfill_object(spark, tmp_store, "charges", charges)
    before = sorted(map(tuple, read_table(spark, tmp_store, "charges").collect()))
    tied = spark.createDataFrame([_update("ch_1", JAN, 1, 9), _update("ch_1", JAN, 2, 9)],
                                 CHARGE_UPDATES)
    with pytest.raises(ConflictingVersions):
        load.resync_charges(spark, tmp_store, tied)
    assert sorted(map(tuple, read_table(spark, tmp_store, "charges").collect())) == before


def test_resync_all_counts_and_never_deletes(spark, tmp_store, charges, customers):
    load.backfill_all(spark, tmp_store, {"charges": charges})
    fresh = charges.where("id <> 'ch_3'").unionByName(
        charges.where("id = 'ch_1'").withColumn("id", F.lit("ch_9")))
    rows = {r.table_name: r for r in load.resync_all(
        spark, tmp_store, {"charges": fresh, "customers": customers}).collect()}
    assert tuple(rows["charges"])[1:] == (1, 4, 1, 6)
    assert tuple(rows["customers"])[1:] == (2, 0, 0, 2)
    again = {r.table_name: r for r in load.resync_all(
        spark, tmp_store, {"charges": fresh, "customers": customers}).collect()}
    assert again["charges"].inserted == 0 and again["charges"].stored_rows == 6


def test_resync_all_rejects_two_rows_for_one_id(spark, tmp_store, charges):
    clash = charges.unionByName(charges.where("id = 'ch_1'").withColumn("amount", F.lit(5)))
    with pytest.raises(load.DuplicateIds):
        load.resync_all(spark, tmp_store, {"charges": clash})


def test_rebuild_drops_rows_absent_from_the_sources(spark, tmp_store, charges):
    load.backfill_object(spark, tmp_store, "charges", charges)
    load.resync_charges(spark, tmp_store, spark.createDataFrame(
        [_update("ch_new", FEB, 7, 5)], CHARGE_UPDATES))
    assert read_table(spark, tmp_store, "charges").count() == 6
    load.rebuild_store(spark, tmp_store, {"charges": charges})
    assert sorted(r.id for r in read_table(spark, tmp_store, "charges").collect()) == \
        ["ch_1", "ch_2", "ch_3", "ch_4", "ch_5"]
    assert {r.status for r in _runs(spark, tmp_store).where("load_mode = 'rebuild'").collect()} \
        == {"complete"}


def test_failed_rebuild_keeps_the_previous_store(spark, tmp_store, charges, customers):
    load.backfill_all(spark, tmp_store, {"charges": charges, "customers": customers})
    broken = customers.withColumn("name", F.raise_error(F.lit("export broke")).cast("string"))
    with pytest.raises(Exception):
        load.rebuild_store(spark, tmp_store, {"charges": charges.limit(1), "customers": broken})
    assert read_table(spark, tmp_store, "charges").count() == 5
    assert read_table(spark, tmp_store, "customers").count() == 2
    errors = _runs(spark, tmp_store).where("load_mode = 'rebuild'").collect()
    assert [r.status for r in errors] == ["error"]


def test_restart_equals_an_uninterrupted_backfill(spark, tmp_path, charges, customers):
    sources = {"charges": charges, "customers": customers}
    whole, resumed = str(tmp_path / "whole"), str(tmp_path / "resumed")
    load.backfill_all(spark, whole, sources)
    load.backfill_all(spark, resumed, {"customers": customers})
    half = load.layout(load.conform(charges, "charges")).limit(2)
    half.write.partitionBy(load.MONTH).parquet(table_path(resumed, "charges"))
    out = sorted(map(tuple, load.restart_backfill(spark, resumed, sources).collect()))
    assert out == [("charges", 5), ("customers", 2)]
    for name in sources:
        assert sorted(map(tuple, read_table(spark, resumed, name).collect())) == \
            sorted(map(tuple, read_table(spark, whole, name).collect()))


def test_sync_entry_validates_before_writing(spark, tmp_store, charges):
    with pytest.raises(ValueError):
        load.sync_entry(spark, tmp_store, {"charges": charges}, mode="nuke")
    with pytest.raises(load.UnknownObject):
        load.sync_entry(spark, tmp_store, {"charges": charges}, object_name="refunds")
    assert not os.path.exists(tmp_store)
    out = load.sync_entry(spark, tmp_store, {"charges": charges}, "auto", "charges").collect()
    assert [tuple(r) for r in out] == [("charges", "loaded", 5)]
    out = load.sync_entry(spark, tmp_store, {"charges": charges}, "auto", "charges").collect()
    assert [tuple(r) for r in out] == [("charges", "skipped", 5)]
    assert set(OBJECT_TABLES) >= {"charges"}


def test_export_lines_upsert_into_the_store_and_quarantine_the_rest(spark, tmp_store, charges):
    import datetime as dt

    from ledgerlens.sources.tables import EXPORT_LINES
    from ledgerlens.store import export_load

    load.backfill_object(spark, tmp_store, "charges", charges)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Export lines made up for the test: an update of a stored charge, a new charge,
    # a ledger row, and two lines that cannot be loaded.
    lines = spark.createDataFrame([
        (1, "charge", t0, '{"id": "ch_1", "object": "charge", "amount": "250", '
                          '"created": 1704067200, "payment_method_details": '
                          '{"type": "card", "card": {"brand": "amex"}}}'),
        (2, "charge", t0, '{"id": "ch_x", "object": "charge", "amount": 9, "created": 1706745600}'),
        (3, "balance_transaction", t0, '{"id": "txn_x", "object": "balance_transaction", '
                                       '"type": "charge", "source": "ch_x", "amount": 9, '
                                       '"fee": 1, "net": 8, "created": 1706745600, '
                                       '"fee_details": [{"amount": 1, "description": "p"}]}'),
        (4, None, t0, '{"id": "ch_y", "object": "charge", "amount": 1.5}'),
        (5, None, t0, None),
    ], EXPORT_LINES)
    report = {r.table_name: r for r in export_load.load_export_lines(
        spark, tmp_store, lines).collect()}
    assert tuple(report["charges"])[1:] == (1, 1, 4, 6)
    assert report["export_quarantine"].inserted == 2
    stored = {r.id: r for r in read_table(spark, tmp_store, "charges").collect()}
    assert stored["ch_1"].amount == 250 and stored["ch_1"].metadata == '{"k": "v"}'
    assert stored["ch_1"].payment_method_details.card.brand == "amex"
    assert stored["ch_1"].payment_method_details.card.last4 == "4242"
    assert stored["ch_x"].payment_intent is None
    ledger = read_table(spark, tmp_store, "balance_transactions").collect()
    assert [(r.id, r.fee, r.fee_details[0].description) for r in ledger] == [("txn_x", 1, "p")]
    export_load.load_export_lines(spark, tmp_store, lines)
    quarantined = export_load.read_quarantine(spark, tmp_store).collect()
    assert sorted((r.line_no, r.reason) for r in quarantined) == [(4, "bad_value"),
                                                                  (5, "null_body")]
    assert read_table(spark, tmp_store, "charges").count() == 6


def test_empty_exports_load_and_count_as_zero(spark, tmp_store, charges):
    from ledgerlens.plans import quality
    from ledgerlens.sources.tables import empty_table

    load.backfill_all(spark, tmp_store, {"charges": charges,
                                         "products": empty_table(spark, "products")})
    out = load.resync_all(spark, tmp_store, {"products": empty_table(spark, "products")})
    assert tuple(out.first())[1:] == (0, 0, 0, 0)
    census = quality.table_row_counts({n: read_table(spark, tmp_store, n)
                                       for n in ("charges", "products")}).collect()
    assert [tuple(r) for r in census] == [("billing.charges", 5), ("billing.products", 0)]


def test_charge_changes_that_move_months_leave_one_row(spark, tmp_store, charges):
    load.backfill_object(spark, tmp_store, "charges", charges)
    # Made-up change batches: an older version of ch_1 dated in March, then the newest
    # back in January, then a stale version that must change nothing.
    for batch in ([_update("ch_1", MAR, 5, 10)], [_update("ch_1", JAN, 7, 20)],
                  [_update("ch_1", MAR, 9, 15)]):
        load.resync_charges(spark, tmp_store, spark.createDataFrame(batch, CHARGE_UPDATES))
    rows = [r for r in read_table(spark, tmp_store, "charges").collect() if r.id == "ch_1"]
    assert [(r.amount, r.created) for r in rows] == [(7, JAN)]
    assert read_table(spark, tmp_store, "charges").count() == 5


def _moving_charge(spark, created, amount):
    """One made-up charge with the id ``ch_moves``."""
    from ledgerlens.sources.tables import CHARGES

    row = {f.name: None for f in CHARGES.fields} | {
        "id": "ch_moves", "created": created, "amount": amount, "amount_refunded": 0,
        "currency": "usd", "status": "succeeded", "paid": True, "refunded": False, "captured": True}
    return spark.createDataFrame([tuple(row[f.name] for f in CHARGES.fields)], CHARGES)


def test_resync_leaves_one_row_when_created_moves(spark, tmp_store):
    load.resync_table(spark, tmp_store, "charges", _moving_charge(spark, 1_700_000_000, 5))
    inserted, replaced, _, _ = load.resync_table(
        spark, tmp_store, "charges", _moving_charge(spark, 1_710_000_000, 6))
    rows = read_table(spark, tmp_store, "charges").collect()
    assert (inserted, replaced) == (0, 1) and [(r.id, r.amount) for r in rows] == [("ch_moves", 6)]


def test_a_batch_applied_again_wins_over_an_export(spark, tmp_store):
    from pyspark.sql import functions as F

    batch = (_moving_charge(spark, 1_700_000_000, 7).drop(*load.CHARGE_ONLY_COLUMNS)
             .withColumn("updated", F.lit(1_700_000_100).cast("long")))
    load.resync_table(spark, tmp_store, "charges", _moving_charge(spark, 1_700_000_000, 5))
    load.resync_charges(spark, tmp_store, batch)
    load.resync_table(spark, tmp_store, "charges", _moving_charge(spark, 1_700_000_000, 5))
    load.resync_charges(spark, tmp_store, batch)
    assert [r.amount for r in read_table(spark, tmp_store, "charges").collect()] == [7]


def test_an_upsert_writes_changed_months_once(spark, tmp_store, charges, monkeypatch):
    load.backfill_object(spark, tmp_store, "charges", charges)
    written, write = [], load._write
    monkeypatch.setattr(load, "_write", lambda *args, **kw: written.append(write(*args, **kw)))
    changed = charges.withColumn("amount", F.col("amount") + F.when(F.col("id") == "ch_1", 1).otherwise(0))
    assert load.resync_table(spark, tmp_store, "charges", changed)[:2] == (0, 5)
    assert written == [2]                                    # ch_1 and ch_5, both of January
    assert {r.id: r.amount for r in read_table(spark, tmp_store, "charges").collect()} == {
        "ch_1": 101, "ch_2": 100, "ch_3": 100, "ch_4": 100, "ch_5": 0}


def test_an_upsert_joins_only_stored_rows_that_may_change(spark, tmp_store, monkeypatch):
    rows = [_charge(f"ch_{i}", JAN if i % 2 else FEB, amount=i) for i in range(3000)]
    load.backfill_object(spark, tmp_store, "charges", spark.createDataFrame(rows, CHARGES))
    joined = []
    find = load.perhaps_among

    def counted(stored, marked):
        joined.append(find(stored, marked).count())
        return find(stored, marked)

    monkeypatch.setattr(load, "perhaps_among", counted)
    changes = [_update("ch_1", JAN, 7, 10), _update("ch_2", MAR, 8, 10), _update("ch_new", JAN, 9, 10)]
    load.resync_charges(spark, tmp_store, spark.createDataFrame(changes, CHARGE_UPDATES))
    assert joined and max(joined) < 10
    amounts = {r.id: r.amount for r in read_table(spark, tmp_store, "charges").collect()}
    assert amounts == {f"ch_{i}": i for i in range(3000)} | {"ch_1": 7, "ch_2": 8, "ch_new": 9}


def test_a_load_computes_each_row_once_and_keeps_one_of_its_copies(spark, tmp_store, monkeypatch):
    monkeypatch.setattr(load, "ROWS_PER_FILE", 50)
    computed = spark.sparkContext.accumulator(0)

    def described(text):
        computed.add(1)
        return text

    rows = [_charge(f"ch_{i % 200}", JAN) for i in range(400)] + [_charge("ch_none", None)] * 2
    source = spark.createDataFrame(rows, CHARGES).withColumn("description", F.udf(described)("description"))
    report = load.backfill_object(spark, tmp_store, "charges", source)
    assert report.first()["rows_written"] == 201
    assert computed.value == 402
    assert read_table(spark, tmp_store, "charges").select("id").distinct().count() == 201


def test_export_lines_are_parsed_once(spark, tmp_store, charges, monkeypatch):
    load.backfill_object(spark, tmp_store, "charges", charges)
    parsed = spark.sparkContext.accumulator(0)

    def read(body):
        parsed.add(1)
        return body

    # Made up for the test.
    bodies = ['{"object": "charge", "id": "ch_1", "amount": 5}', '{"object": "balance_transaction", "id": "txn_1"}', "{"]
    lines = spark.createDataFrame([(i, "charge", None, b) for i, b in enumerate(bodies)], EXPORT_LINES)
    report = export_load.load_export_lines(spark, tmp_store, lines.withColumn("body", F.udf(read)("body")))
    assert [r.inserted + r.replaced for r in report.collect()] == [1, 1, 1]
    assert parsed.value == 3
