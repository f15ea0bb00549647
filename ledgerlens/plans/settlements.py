"""How refunds and payouts relate to the ledger rows behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_ratio, round_money
from ledgerlens.operators.dedup import one_per_key


def refund_lag(charges: DataFrame, ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """Whole days from a charge to its refunds in the ledger, per payment method, with exact
    quantiles. These are read off the running count of refunds per number of days, so single
    refunds never gather in one task."""
    rows = one_per_key(ledger.where((F.col("type") == "refund") & F.col("created").isNotNull()).select(
        "id", F.col("source").alias("refund"), F.col("created").alias("refunded_at")), "id")
    sources = one_per_key(refunds.select(F.col("id").alias("refund"), "charge"), "refund")
    charged = one_per_key(charges.select(
        F.col("id").alias("charge"), "created",
        F.coalesce("payment_method_details.type", F.lit("unknown")).alias("payment_method")), "charge")
    days = F.floor((F.col("refunded_at") - F.col("created")) / 86400)
    counts = (rows.join(sources, "refund").join(charged, "charge")
              .groupBy("payment_method", days.alias("days")).agg(F.count(F.lit(1)).alias("n")))
    method = Window.partitionBy("payment_method")
    ranked = counts.withColumn("up_to", F.sum("n").over(method.orderBy("days"))).withColumn(
        "total", F.sum("n").over(method))
    quantiles = [F.min(F.when(F.col("up_to") * 100 >= F.col("total") * q, F.col("days"))).alias(f"p{q}_days")
                 for q in (50, 90, 99)]
    mean = exact_ratio(F.sum(F.col("days") * F.col("n")), F.sum("n"))
    return ranked.groupBy("payment_method").agg(
        F.sum("n").alias("refunds"), F.min("days").alias("min_days"), round_money(mean).alias("avg_days"),
        *quantiles, F.max("days").alias("max_days")).orderBy("payment_method")


def payout_reconciliation(ledger: DataFrame, payout_items: DataFrame) -> DataFrame:
    """What each payout paid out, what the ledger rows it settles add up to, and the
    difference, per currency in minor units.

    Payouts and items become rows of one shape that are summed together, so a payout without
    items, items without a payout and a missing currency all keep their row.
    """
    ledger = one_per_key(ledger.select("id", "type", "source", "currency", "amount", "net"), "id")
    none = F.lit(0).cast("bigint")
    paid = ledger.where(F.col("type") == "payout").select(
        F.col("source").alias("payout"), "currency", (-F.col("amount")).alias("paid_out"), none.alias("items"),
        none.alias("items_without_net"), none.alias("settled_net"))
    settling = ledger.select(F.col("id").alias("balance_transaction"), "currency", "net")
    settled = payout_items.distinct().join(settling, "balance_transaction", "left").select(
        "payout", "currency", none.alias("paid_out"), F.lit(1).cast("bigint").alias("items"),
        F.when(F.col("net").isNull(), 1).otherwise(0).cast("bigint").alias("items_without_net"),
        F.coalesce("net", none).alias("settled_net"))
    sums = ["paid_out", "items", "items_without_net", "settled_net"]
    return paid.unionByName(settled).groupBy("payout", "currency").agg(*[F.sum(c).alias(c) for c in sums]).withColumn(
        "unexplained", F.col("paid_out") - F.col("settled_net"))
