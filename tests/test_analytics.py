"""Approximate and statistical queries against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.frequent import heavy_hitters
from ledgerlens.plans import analytics, billing
from ledgerlens.sources.tables import read_table


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in ("charges", "balance_transactions"):
        c.execute(f"CREATE VIEW {t} AS SELECT DISTINCT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


def test_heavy_hitter_guarantees(spark, sf001, con):
    exact = dict(con.execute(
        "SELECT customer, count(*) FROM charges WHERE status = 'succeeded' "
        "AND customer IS NOT NULL GROUP BY customer").fetchall())
    n = sum(exact.values())
    got = {r.customer: r.est_charges
           for r in analytics.heavy_hitter_customers(read_table(spark, sf001, "charges")).collect()}
    assert got == {c: k for c, k in exact.items() if k >= 0.01 * n}


def test_heavy_hitters_of_a_skewed_column(spark):
    """One value holds a third of the rows, spread over many partitions."""
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(16)
    assert [tuple(r) for r in heavy_hitters(df, "c", 0.05).collect()] == [("hot", 3000)]


def test_fee_rate_quantiles_within_rank_error(spark, sf001, con):
    pairs = con.execute("""
        SELECT coalesce(c.payment_method_details.type, 'unknown'), t.fee * 100.0 / c.amount
        FROM balance_transactions t JOIN charges c ON t.source = c.id
        WHERE t.type = 'charge' AND c.status = 'succeeded' AND c.amount > 0
          AND t.fee IS NOT NULL""").fetchall()
    groups: dict[str, list[float]] = {}
    for m, r in pairs:
        groups.setdefault(m, []).append(r)
    out = analytics.approx_fee_rate_quantiles(read_table(spark, sf001, "charges"),
                                              read_table(spark, sf001, "balance_transactions"))
    for row in out.collect():
        rates = sorted(groups[row.payment_method])
        n = len(rates)
        assert row.pairs == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, r in enumerate(rates) if math.isclose(r, v, rel_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_customers_within_five_percent(spark, sf001, con):
    exact = {m: (n, d) for m, n, d in con.execute("""
        SELECT strftime(make_timestamp(created * 1000000), '%Y-%m'), count(*),
               count(DISTINCT customer)
        FROM charges WHERE status = 'succeeded' GROUP BY 1""").fetchall()}
    for r in billing.approx_distinct_customers_by_month(read_table(spark, sf001, "charges")).collect():
        n, d = exact[r.month]
        assert r.charges == n
        assert abs(r.customers_est - d) <= 0.05 * d


def test_fee_schedule_fit_matches_least_squares(spark, sf001):
    charges = read_table(spark, sf001, "charges")
    ledger = read_table(spark, sf001, "balance_transactions")
    fit = {(r.payment_method, r.card_origin, r.currency): r
           for r in analytics.fee_schedule_fit(charges, ledger).collect()}
    from ledgerlens.operators.matching import matched_pairs
    pairs = matched_pairs(charges, ledger).where(
        (F.col("charge_amount") > 0) & F.col("txn_fee").isNotNull()
        & (F.col("txn_currency") == F.col("charge_currency"))).where(
        F.col("charge_method") == "card").select(
        "charge_amount", "txn_fee", "txn_currency",
        F.col("charge_country").alias("country")).collect()
    usd_domestic = [(p.charge_amount, p.txn_fee) for p in pairs
                    if p.txn_currency == "usd" and p.country == "US"]
    x = np.array([a for a, _ in usd_domestic], dtype=float)
    y = np.array([f for _, f in usd_domestic], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    r = fit[("card", "domestic", "usd")]
    assert r.pairs == len(x)
    assert math.isclose(r.pct_rate, slope * 100, rel_tol=1e-6)
    assert math.isclose(r.fixed_fee, intercept, rel_tol=1e-6, abs_tol=1e-6)
    assert 0 <= r.r2 <= 1
