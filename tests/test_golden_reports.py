"""Golden results of the eight core fee reports on nine charges and eleven ledger rows.

The rows are made up for the test; each one exercises one edge case (noted inline).
Expected values were worked out by hand with exact fractions, rows in report order.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerlens.plans import fees, listings
from ledgerlens.sources.tables import BALANCE_TRANSACTIONS, CHARGES, empty_table


def _charge(id_, amount, status, method, brand=None, funding=None, country=None):
    card = None if brand is None and funding is None and country is None else (
        brand, funding, country, None, None, None)
    pmd = None if method is None else (method, card)
    return (id_, None, amount, 0, "usd", status, status == "succeeded", False, True,
            1704067200, None, None, None, None, pmd, None)


def _ledger(id_, type_, source, amount, fee, currency, created, details):
    net = None if fee is None else amount - fee
    return (id_, type_, amount, fee, net, currency, None, source, created, 0, "available",
            "charge", None,
            None if details is None else [(a, currency, d, "fee") for d, a in details])


@pytest.fixture(scope="module")
def golden(spark):
    charges = spark.createDataFrame([
        _charge("ch_1", 10000, "succeeded", "card", "visa", "credit", "US"),   # plain domestic
        _charge("ch_2", 4000, "succeeded", "card", "visa", "credit", "DE"),    # euro: never domestic
        _charge("ch_3", 0, "succeeded", "card", "amex", "debit", "GB"),        # zero amount
        _charge("ch_4", 2500, "succeeded", "card"),                            # NULL card
        _charge("ch_5", 1000, "succeeded", None),                              # NULL details
        _charge("ch_6", 2000, "succeeded", "unknown"),                         # literal unknown
        _charge("ch_7", 7000, "failed", "card", "visa", "credit", "US"),       # not succeeded
        _charge("ch_8", 500, "succeeded", "card", "mastercard", "debit", "US"),  # no ledger row
        _charge("ch_9", 3000, "succeeded", "card", "visa", "debit", "US"),     # two ledger rows
    ], CHARGES)
    ledger = spark.createDataFrame([
        _ledger("txn_01", "charge", "ch_1", 10000, 320, "usd", 1706745599, [("processing", 320)]),
        _ledger("txn_02", "charge", "ch_2", 4000, 9, "eur", 1706745600,
                [("processing", 5), ("conversion", 4)]),
        _ledger("txn_03", "charge", "ch_3", 0, 30, "gbp", 1709251200, [("processing", 30)]),
        _ledger("txn_04", "charge", "ch_4", 2500, 103, "usd", 1704067200,
                [("processing", 100), (None, 3)]),
        _ledger("txn_05", "charge", "ch_5", 1000, 59, "usd", 1706832000, []),
        _ledger("txn_06", "charge", "ch_6", 2000, 88, "usd", None, None),
        _ledger("txn_07", "charge", "ch_7", 7000, 233, "usd", 1706918400, [("processing", 233)]),
        _ledger("txn_08", "charge", "ch_9", 1800, 82, "usd", 1707004800, [("processing", 82)]),
        _ledger("txn_09", "charge", "ch_9", 1200, 65, "usd", 1707004800, [("processing", 65)]),
        _ledger("txn_10", "refund", "ch_1", -10000, 0, "usd", 1707091200, []),
        _ledger("txn_11", "payout", None, -5000, None, "usd", 1707177600, None),
    ], BALANCE_TRANSACTIONS)
    # A verbatim repeat of one ledger row and one charge must change nothing.
    return charges.unionByName(charges.where("id = 'ch_1'")), \
        ledger.unionByName(ledger.where("id = 'txn_01'"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_fee_summary(golden):
    _, ledger = golden
    assert _rows(fees.fee_summary(ledger)) == [
        (8, D("295.00"), D("9.59"), D("0.09"), D("1.20"), D("3.20"), D("0.23"), D("3.89"),
         D("5.90"))]


def test_fee_summary_empty_input_gives_one_row(spark):
    out = _rows(fees.fee_summary(empty_table(spark, "balance_transactions")))
    assert out == [(0, None, None, None, None, None, None, None, None)]


def test_monthly_fees(golden):
    _, ledger = golden
    assert _rows(fees.monthly_fees(ledger)) == [
        (None, 1, D("20.00"), D("0.88"), D("0.88"), D("0.88"), D("0.88"), D("4.40"), D("4.40"),
         D("4.40")),
        ("2024-03", 1, D("0.00"), D("0.30"), D("0.30"), D("0.30"), D("0.30"), None, None, None),
        ("2024-02", 5, D("150.00"), D("4.48"), D("0.09"), D("0.90"), D("2.33"), D("0.23"),
         D("3.89"), D("5.90")),
        ("2024-01", 2, D("125.00"), D("4.23"), D("1.03"), D("2.12"), D("3.20"), D("3.20"),
         D("3.66"), D("4.12")),
    ]


def test_payment_method_split_keeps_two_unknown_groups(golden):
    charges, ledger = golden
    assert _rows(fees.payment_method_split(charges, ledger)) == [
        ("card", 6, D("225.00"), D("6.09"), D("0.09"), D("1.02"), D("3.20"), D("0.23"),
         D("2.49"), D("4.12")),
        ("unknown", 1, D("20.00"), D("0.88"), D("0.88"), D("0.88"), D("0.88"), D("4.40"),
         D("4.40"), D("4.40")),
        ("unknown", 1, D("10.00"), D("0.59"), D("0.59"), D("0.59"), D("0.59"), D("5.90"),
         D("5.90"), D("5.90")),
    ]


def test_card_type_split(golden):
    charges, _ = golden
    assert _rows(fees.card_type_split(charges)) == [
        ("visa", "credit", 2, D("140.00"), D("70.00"), D("70.0")),
        ("visa", "debit", 1, D("30.00"), D("30.00"), D("15.0")),
        ("unknown", "", 1, D("25.00"), D("25.00"), D("12.5")),
        ("mastercard", "debit", 1, D("5.00"), D("5.00"), D("2.5")),
        ("amex", "debit", 1, D("0.00"), D("0.00"), D("0.0")),
    ]


def test_card_type_split_zero_total_share_is_null(golden):
    charges, _ = golden
    out = _rows(fees.card_type_split(charges.where("id = 'ch_3'")))
    assert out == [("amex", "debit", 1, D("0.00"), D("0.00"), None)]


def test_fees_by_card_type(golden):
    charges, ledger = golden
    assert _rows(fees.fees_by_card_type(charges, ledger)) == [
        ("visa", "credit", 2, D("140.00"), D("3.29"), D("0.09"), D("1.65"), D("3.20"),
         D("0.23"), D("1.71"), D("3.20")),
        ("visa", "debit", 2, D("60.00"), D("1.47"), D("0.65"), D("0.74"), D("0.82"), D("2.17"),
         D("2.45"), D("2.73")),
        ("unknown", "", 1, D("25.00"), D("1.03"), D("1.03"), D("1.03"), D("1.03"), D("4.12"),
         D("4.12"), D("4.12")),
        ("amex", "debit", 1, D("0.00"), D("0.30"), D("0.30"), D("0.30"), D("0.30"), None, None,
         None),
    ]


def test_fee_components(golden):
    _, ledger = golden
    assert _rows(fees.fee_components(ledger)) == [
        ("processing", 7, D("8.35"), D("1.19"), D("0.05"), D("3.20"), D("99.2")),
        ("conversion", 1, D("0.04"), D("0.04"), D("0.04"), D("0.04"), D("0.5")),
        (None, 1, D("0.03"), D("0.03"), D("0.03"), D("0.03"), D("0.4")),
    ]


def test_card_origin_fees(golden):
    charges, ledger = golden
    assert _rows(fees.card_origin_fees(charges, ledger)) == [
        ("domestic", 4, D("160.00"), D("4.97"), D("0.30"), D("1.24"), D("3.20"), D("2.17"),
         D("2.70"), D("3.20")),
        ("unknown", 1, D("25.00"), D("1.03"), D("1.03"), D("1.03"), D("1.03"), D("4.12"),
         D("4.12"), D("4.12")),
        ("international (DE)", 1, D("40.00"), D("0.09"), D("0.09"), D("0.09"), D("0.09"),
         D("0.23"), D("0.23"), D("0.23")),
    ]


def test_ledger_by_type(golden):
    _, ledger = golden
    assert _rows(fees.ledger_by_type(ledger)) == [
        ("payout", 1, D("-50.00"), None, None, None),
        ("charge", 9, D("295.00"), D("9.89"), D("285.11"), D("1.10")),
        ("refund", 1, D("-100.00"), D("0.00"), D("-100.00"), D("0.00")),
    ]


def test_recent_ledger_null_first_and_ties_by_id(golden):
    _, ledger = golden
    ids = [r.id for r in listings.recent_ledger(ledger, 5).collect()]
    assert ids == ["txn_06", "txn_03", "txn_11", "txn_10", "txn_08"]


def test_listing_with_many_copies_of_the_newest_row(spark, golden):
    """Copies crowding the top of the order still give n distinct rows."""
    _, ledger = golden
    newest = ledger.where("id = 'txn_06'")
    crowded = ledger
    for _ in range(7):
        crowded = crowded.unionByName(crowded.where("id = 'txn_06'"))
    assert crowded.where("id = 'txn_06'").count() == 128
    ids = [r.id for r in listings.recent_ledger(crowded.unionByName(newest), 3).collect()]
    assert ids == ["txn_06", "txn_03", "txn_11"]
