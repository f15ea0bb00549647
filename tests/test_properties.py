"""Invariants of the fee reports over generated tables (rows made up by hypothesis)."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.plans import fees
from ledgerlens.sources.tables import BALANCE_TRANSACTIONS, CHARGES

METHODS = st.sampled_from([None, "card", "unknown", "sepa_debit"])
BRANDS = st.sampled_from([None, "visa", "amex"])
COUNTRIES = st.sampled_from([None, "US", "DE", "EU"])
CURRENCIES = st.sampled_from(["usd", "eur", "gbp", None])
CREATED = st.one_of(st.none(), st.integers(1609459200, 1798761599))


@st.composite
def tables(draw):
    n = draw(st.integers(1, 25))
    charges, ledger = [], []
    for i in range(n):
        method = draw(METHODS)
        card = None if method != "card" or draw(st.booleans()) else (
            draw(BRANDS), draw(st.sampled_from([None, "credit", "debit"])), draw(COUNTRIES),
            None, None, None)
        pmd = None if method is None else (method, card)
        status = draw(st.sampled_from(["succeeded", "succeeded", "failed"]))
        amount = draw(st.integers(0, 100_000))
        charges.append((f"ch_{i}", None, amount, 0, "usd", status, True, False, True,
                        draw(CREATED), None, None, None, None, pmd, None))
        for j in range(draw(st.integers(0, 2))):
            fee = draw(st.one_of(st.none(), st.integers(0, 5_000)))
            t_amount = draw(st.integers(-1_000, 100_000))
            ledger.append((f"txn_{i}_{j}", draw(st.sampled_from(["charge", "charge", "refund"])),
                           t_amount, fee, None if fee is None else t_amount - fee,
                           draw(CURRENCIES), None, f"ch_{i}", draw(CREATED), 0, "available",
                           "charge", None, [(fee, "usd", "processing", "fee")] if fee else None))
    repeats = draw(st.integers(0, 3))
    return charges + charges[:repeats], ledger + ledger[:repeats]


def _frames(spark, data, partitions=1):
    charges, ledger = data
    return (spark.createDataFrame(charges, CHARGES).repartition(partitions),
            spark.createDataFrame(ledger, BALANCE_TRANSACTIONS).repartition(partitions))


SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(tables())
def test_profile_bounds_hold(spark, data):
    charges, ledger = _frames(spark, data)
    for row in fees.monthly_fees(ledger).collect() + fees.card_origin_fees(charges,
                                                                           ledger).collect():
        if row.avg_fee is not None:
            assert row.min_fee <= row.avg_fee <= row.max_fee
        if row.avg_fee_pct is not None:
            assert row.min_fee_pct <= row.avg_fee_pct <= row.max_fee_pct


@SETTINGS
@given(tables())
def test_ledger_by_type_counts_every_distinct_row(spark, data):
    _, ledger = _frames(spark, data)
    total = sum(r["count"] for r in fees.ledger_by_type(ledger).collect())
    assert total == len({row[0] for row in data[1]})


@SETTINGS
@given(tables())
def test_card_splits_agree_on_totals(spark, data):
    charges, ledger = _frames(spark, data)

    def total(df, col):
        return sum((r[col] or Decimal(0)) for r in df.collect())

    by_type = fees.fees_by_card_type(charges, ledger)
    by_origin = fees.card_origin_fees(charges, ledger)
    assert total(by_type, "total_fees") == total(by_origin, "total_fees")
    assert total(by_type, "charges") == total(by_origin, "charges")


REPORTS = {
    "payment_method_split": lambda charges, ledger: fees.payment_method_split(charges, ledger),
    "card_type_split": lambda charges, ledger: fees.card_type_split(charges),
    "fee_summary": lambda charges, ledger: fees.fee_summary(ledger),
}


@SETTINGS
@given(tables(), st.integers(2, 7))
def test_partitioning_changes_nothing(spark, data, partitions):
    one = _frames(spark, data, 1)
    many = _frames(spark, data, partitions)
    for make in REPORTS.values():
        assert sorted(map(tuple, make(*one).collect()), key=repr) == \
            sorted(map(tuple, make(*many).collect()), key=repr)
