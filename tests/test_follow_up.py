"""Follow-up reports, and checking and purging a store, on rows made up for the test."""

from __future__ import annotations

import pathlib
import random

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import fees, follow_up
from ledgerlens.sources.tables import SCHEMAS, read_table
from ledgerlens.store import compare, load
from ledgerlens.store.compare import store_export_differences
from ledgerlens.store.purge import purge_deleted_customers

RNG = random.Random(3)
DAY = 86400


def table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


@pytest.mark.parametrize("window", [1, 40, 5000])
def test_recovered_payments_equal_brute_force_with_one_hot_customer(spark, window):
    charges = [{"id": f"ch_{i:04}", "customer": RNG.choice(["hot", f"cus_{i % 40}", f"cus_{i % 60}"]),
                "amount": RNG.choice([0, 500, 500, 900]), "currency": "usd", "created": RNG.randrange(4000),
                "status": RNG.choice(["failed", "failed", "succeeded", "pending"]),
                "failure_code": RNG.choice([None, "card_declined", "expired_card"])} for i in range(1200)]
    payments, last = [], {}
    for c in sorted(charges, key=lambda c: (c["created"], c["id"])):
        if c["status"] == "pending" or not c["amount"]:
            continue
        key = c["customer"], c["amount"]
        before = last.get(key)
        if before and before[-1]["status"] == "failed" and c["created"] - before[-1]["created"] <= window:
            before.append(c)
        else:
            last[key] = [c]
            payments.append(last[key])
    want = {}
    for p in payments:
        if p[0]["status"] == "failed":
            paid = p[-1]["status"] == "succeeded"
            row = want.setdefault(p[0]["failure_code"], [0] * 5)
            for i, n in enumerate((1, len(p), p[0]["amount"], paid, paid * p[0]["amount"])):
                row[i] += n
    got = follow_up.failed_payment_recovery(table(spark, "charges", charges + charges[:9]), window).collect()
    assert {r.failure_code: list(r[2:]) for r in got} == want


def test_a_card_can_be_charged_until_its_month_ends(spark):
    renewal = 1767225600  # 2026-01-01 UTC
    card = lambda customer, year, month: {"id": f"pm_{customer}_{year}_{month}", "customer": customer, "type": "card",
                                          "card": (None, None, None, None, month, year)}
    methods = [card("old", 2025, 12), card("old", 2024, 12), card("same", 2026, 1), card("unknown", None, 3),
               card("other", 2020, 1), {"id": "pm_x", "customer": "other", "type": "sepa_debit"}]
    subscriptions = [{"id": c, "customer": c, "status": "active", "cancel_at_period_end": False, "quantity": 2,
                      "current_period_end": renewal, "price": "p" if c == "old" else "gone"}
                     for c in ("old", "same", "unknown", "other", "none")]
    got = follow_up.renewals_at_risk(table(spark, "subscriptions", subscriptions), table(spark, "payment_methods", methods),
                                     table(spark, "prices", [{"id": "p", "currency": "usd", "unit_amount": 700}]))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("none", "none", renewal, "no_method", None, None, None, None),
        ("old", "old", renewal, "expired", 2025, 12, "usd", 1400)]


@pytest.fixture()
def exports(spark):
    """Made-up customers, of whom cus_2 will be deleted, with their charges."""
    card = lambda last4: ("card", ("visa", "credit", "US", last4, 5, 2030))
    charges = [{"id": f"ch_{i}", "customer": f"cus_{i}", "amount": 1000 * i, "currency": "usd", "status": "succeeded",
                "created": i * 40 * DAY, "description": f"for person-{i}", "payment_method_details": card(f"888{i}")}
               for i in (1, 2, 3)]
    ledger = [{"id": f"txn_{i}", "type": "charge", "source": f"ch_{i}", "amount": 1000 * i, "fee": 30 * i,
               "net": 970 * i, "currency": "usd", "created": i * 40 * DAY, "description": f"from person-{i}"}
              for i in (1, 2, 3)]
    return {
        "customers": table(spark, "customers", [
            {"id": f"cus_{i}", "name": f"person-{i}", "email": "", "created": DAY} for i in (1, 2, 3)]),
        "charges": table(spark, "charges", charges),
        "balance_transactions": table(spark, "balance_transactions", ledger),
        "payment_methods": table(spark, "payment_methods", [
            {"id": "pm_2", "customer": "cus_2", "type": "card", "created": DAY, "card": card("8882")[1]}])}


def test_differences_between_store_and_export(spark, tmp_store, exports):
    load.backfill_all(spark, tmp_store, exports)
    assert store_export_differences(spark, tmp_store, exports).isEmpty()
    changed = exports["charges"].where("id <> 'ch_1'").selectExpr(
        "* except (amount, description)", "amount + int(id = 'ch_2') as amount",
        "if(id = 'ch_2', null, description) as description")
    new = {**exports, "charges": changed, "products": table(spark, "products", [{"id": "prod_1"}])}
    got = store_export_differences(spark, tmp_store, new).collect()
    assert sorted(tuple(r) for r in got) == [
        ("charges", "ch_1", "only_stored", None), ("charges", "ch_2", "changed", ["amount", "description"]),
        ("products", "prod_1", "only_exported", None)]


def test_equal_tables_are_compared_without_moving_whole_rows(spark, exports, monkeypatch):
    moved, once = [], compare.one_per_key
    monkeypatch.setattr(compare, "one_per_key", lambda rows: moved.append(rows) or once(rows))
    assert compare.table_differences("charges", exports["charges"], exports["charges"]).isEmpty()
    assert all(len(rows.columns) == 2 or rows.isEmpty() for rows in moved)


def values_on_disk(folder):
    files = [p for p in pathlib.Path(folder).rglob("*.parquet") if p.is_file() and "sync_runs" not in str(p)]
    return " ".join(str(pq.ParquetFile(p).read().to_pylist()) for p in files)


def test_purge_clears_deleted_customers_in_every_copy(spark, tmp_store, exports):
    load.backfill_all(spark, tmp_store, exports)
    load.rebuild_store(spark, tmp_store, exports)  # leaves the replaced tables in the store
    report = lambda: fees.fees_by_card_type(read_table(spark, tmp_store, "charges"),
                                            read_table(spark, tmp_store, "balance_transactions")).collect()
    before, left = report(), exports["customers"].where("id <> 'cus_2'")
    assert "person-2" in values_on_disk(tmp_store) and "8882" in values_on_disk(tmp_store)
    got = purge_deleted_customers(spark, tmp_store, left).collect()
    assert sorted((r.table_name, r.id, r.cleared) for r in got) == [
        ("balance_transactions", "txn_2", ["description"]),
        ("charges", "ch_2", ["description", "exp_month", "exp_year", "last4"]),
        ("customers", "cus_2", ["email", "name"]),
        ("payment_methods", "pm_2", ["exp_month", "exp_year", "last4"])]
    on_disk = values_on_disk(tmp_store)
    assert "person-2" not in on_disk and "8882" not in on_disk
    assert on_disk.count("for person-1") == 2 and on_disk.count("8883") == 2
    assert report() == before and read_table(spark, tmp_store, "customers").count() == 3
    assert purge_deleted_customers(spark, tmp_store, left).isEmpty()
