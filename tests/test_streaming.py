"""Streaming jobs end in the same state as their batch counterparts, over several
micro-batches in arbitrary order, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import time

import pytest

from ledgerlens.plans import fees
from ledgerlens.sources import export_lines as X
from ledgerlens.sources.tables import read_table
from ledgerlens.store import load
from ledgerlens.streaming import charges_upsert, export_lines, ledger_fees


def _split(spark, root, name, folder, pieces=3):
    df = read_table(spark, root, name)
    df.repartition(pieces).write.parquet(folder)
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_monthly_fee_stream_matches_batch_and_survives_restart(spark, tmp_path, root):
    src = _split(spark, root, "balance_transactions", str(tmp_path / "in"))
    # The same rows again, as a late re-delivery in a later file.
    read_table(spark, root, "balance_transactions").limit(50).write.mode("append").parquet(src)
    report, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    ledger_fees.start_monthly_fees_stream(spark, src, report, ck,
                                          max_files_per_trigger=1).awaitTermination()
    expected = fees.monthly_fees(read_table(spark, root, "balance_transactions"))
    assert _same(ledger_fees.read_report(spark, report), expected)
    ledger_fees.start_monthly_fees_stream(spark, src, report, ck).awaitTermination()
    assert _same(ledger_fees.read_report(spark, report), expected)


def test_charge_upsert_stream_equals_one_shot_resync(spark, tmp_path, root):
    once, streamed = str(tmp_path / "once"), str(tmp_path / "streamed")
    for store in (once, streamed):
        load.backfill_object(spark, store, "charges", read_table(spark, root, "charges"))
    load.resync_charges(spark, once, read_table(spark, root, "charge_updates"))
    src = _split(spark, root, "charge_updates", str(tmp_path / "in"), pieces=4)
    ck = str(tmp_path / "ck")
    charges_upsert.start_charges_upsert(spark, streamed, src, ck,
                                        max_files_per_trigger=1).awaitTermination()
    assert _same(read_table(spark, streamed, "charges"), read_table(spark, once, "charges"))
    charges_upsert.start_charges_upsert(spark, streamed, src, ck).awaitTermination()
    assert _same(read_table(spark, streamed, "charges"), read_table(spark, once, "charges"))


def test_export_line_stream_equals_batch_conformance(spark, tmp_path, root):
    src = _split(spark, root, "export_lines", str(tmp_path / "in"))
    out = str(tmp_path / "out")
    export_lines.start_export_lines_conform(spark, src, out, str(tmp_path / "ck"),
                                            max_files_per_trigger=1).awaitTermination()
    lines = read_table(spark, root, "export_lines")
    assert _same(export_lines.read_typed(spark, out), X.conform_export_charges(lines))
    expected_q = X.rejected_lines(lines).where("coalesce(body_object, '') <> "
                                               "'balance_transaction'")
    got_q = export_lines.read_quarantine(spark, out).select("line_no", "reason")
    assert _same(got_q, expected_q.select("line_no", "reason"))


def test_charge_upsert_stream_stopped_midway_resumes_from_checkpoint(spark, tmp_path, root):
    once, streamed = str(tmp_path / "once"), str(tmp_path / "streamed")
    for store in (once, streamed):
        load.backfill_object(spark, store, "charges", read_table(spark, root, "charges"))
    load.resync_charges(spark, once, read_table(spark, root, "charge_updates"))
    src = _split(spark, root, "charge_updates", str(tmp_path / "in"), pieces=4)
    ck = str(tmp_path / "ck")
    query = charges_upsert.start_charges_upsert(spark, streamed, src, ck,
                                                max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 300
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 1:
            break
        time.sleep(0.5)
    query.stop()
    charges_upsert.start_charges_upsert(spark, streamed, src, ck,
                                        max_files_per_trigger=1).awaitTermination()
    assert _same(read_table(spark, streamed, "charges"), read_table(spark, once, "charges"))


def test_monthly_fee_stream_stopped_midway_resumes_from_checkpoint(spark, tmp_path, root):
    src = _split(spark, root, "balance_transactions", str(tmp_path / "in"), pieces=4)
    report, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    query = ledger_fees.start_monthly_fees_stream(spark, src, report, ck,
                                                  max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 300
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 1:
            break
        time.sleep(0.5)
    query.stop()
    ledger_fees.start_monthly_fees_stream(spark, src, report, ck,
                                          max_files_per_trigger=1).awaitTermination()
    expected = fees.monthly_fees(read_table(spark, root, "balance_transactions"))
    assert _same(ledger_fees.read_report(spark, report), expected)


def test_export_line_stream_keeps_one_row_when_created_moves(spark, tmp_path):
    import datetime as dt

    from ledgerlens.sources.tables import EXPORT_LINES

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Export lines made up for the test: one charge exported three times, its created
    # time present, then missing, then in another month.
    batches = [
        [(1, "charge", t0, '{"id": "ch_m", "object": "charge", "amount": 1, '
                           '"created": 1704067200}')],
        [(2, "charge", t0 + dt.timedelta(hours=1), '{"id": "ch_m", "object": "charge", '
                                                   '"amount": 2}')],
        [(3, "charge", t0 + dt.timedelta(hours=2), '{"id": "ch_m", "object": "charge", '
                                                   '"amount": 3, "created": 1709251200}')],
    ]
    src = str(tmp_path / "in")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EXPORT_LINES).coalesce(1).write.parquet(f"{src}/{i}")
    out = str(tmp_path / "out")
    export_lines.start_export_lines_conform(spark, f"{src}/*", out, str(tmp_path / "ck"),
                                            max_files_per_trigger=1).awaitTermination()
    rows = export_lines.read_typed(spark, out).collect()
    assert [(r.id, r.amount, r.created) for r in rows] == [("ch_m", 3, 1709251200)]
