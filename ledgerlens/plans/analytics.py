"""Approximate and statistical analyses of charges and their fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import cards
from ledgerlens.operators.dedup import one_per_key
from ledgerlens.operators.matching import matched_pairs
from ledgerlens.operators.frequent import heavy_hitters


def approx_fee_rate_quantiles(charges: DataFrame, ledger: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the fee rate per payment method.

    Rates are fee ÷ amount × 100 over matched pairs with amount > 0 and a fee.
    ``percentile_approx`` keeps a mergeable quantile summary per group with rank error
    at most n / ``accuracy`` (1/10,000 of the group by default), and every value it
    returns is one of the group's rates.
    """
    pairs = matched_pairs(charges, ledger, ("amount", "method"), ("fee",)).where(
        (F.col("charge_amount") > 0) & F.col("txn_fee").isNotNull())
    rate = F.col("txn_fee").cast("double") * F.lit(100.0) / F.col("charge_amount").cast("double")
    q = F.percentile_approx(rate, [0.5, 0.9, 0.99], accuracy)
    out = pairs.groupBy(F.coalesce(F.col("charge_method"), F.lit(cards.UNKNOWN))
                        .alias("payment_method")).agg(F.count(F.lit(1)).alias("pairs"),
                                                      q.alias("_q"))
    return out.select("payment_method", "pairs", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
                      ).orderBy(F.col("pairs").desc(), "payment_method")


def heavy_hitter_customers(charges: DataFrame, phi: float = 0.01) -> DataFrame:
    """Customers holding at least ``phi`` of succeeded charges (with non-NULL customer),
    counted exactly: each task counts its own rows first, so a hot customer costs one row
    per task."""
    rows = one_per_key(charges.where(
        (F.col("status") == "succeeded") & F.col("customer").isNotNull()).select("id", "customer"))
    found = heavy_hitters(rows, "customer", phi)
    return found.select("customer", F.col("n").alias("est_charges")).orderBy(
        F.col("est_charges").desc(), "customer")


def fee_schedule_fit(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Effective pricing, percentage plus fixed fee, per payment method, card origin and
    currency, fitted by ordinary least squares of fee on amount (minor units).

    Uses matched pairs with amount > 0, a fee, and the same currency on both sides.
    The fit comes from Spark's ``regr_*`` aggregates, which merge partial moments
    (numerically stable, one pass, map-side combine). Segments need two distinct
    amounts; ``r2`` is NULL when the fee is constant.
    """
    pairs = matched_pairs(charges, ledger, ("amount", "currency", "method", "country"),
                          ("fee", "currency")).where(
        (F.col("charge_amount") > 0) & F.col("txn_fee").isNotNull()
        & (F.col("txn_currency") == F.col("charge_currency")))
    method = F.coalesce(F.col("charge_method"), F.lit(cards.UNKNOWN))
    origin = F.when(method != F.lit("card"), F.lit("n/a")).otherwise(cards.card_origin(
        F.col("charge_country"), F.col("txn_currency"), with_country=False))
    x = F.col("charge_amount").cast("double")
    y = F.col("txn_fee").cast("double")
    agg = pairs.groupBy(method.alias("payment_method"), origin.alias("card_origin"),
                        F.col("txn_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.min("charge_amount").alias("_min_x"), F.max("charge_amount").alias("_max_x"),
        F.min("txn_fee").alias("_min_y"), F.max("txn_fee").alias("_max_y"))
    return agg.where(F.col("_min_x") < F.col("_max_x")).select(
        "payment_method", "card_origin", "currency", "pairs",
        (F.col("_slope") * F.lit(100.0)).alias("pct_rate"),
        F.col("_intercept").alias("fixed_fee"),
        F.when(F.col("_min_y") < F.col("_max_y"), F.col("_r2")).alias("r2"),
    ).orderBy(F.col("pairs").desc(), "payment_method", "card_origin", "currency")
