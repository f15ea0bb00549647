"""Lists and counts of what needs following up: payments that failed, renewals that will fail
and fees that look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cards
from ledgerlens.functions.calendar import utc_day
from ledgerlens.operators.dedup import one_per_key
from ledgerlens.operators.matching import matched_pairs

RENEWING = ("active", "trialing", "past_due")


def failed_payment_recovery(charges: DataFrame, window: int = 1209600) -> DataFrame:
    """Per failure code and currency, how many payments that first failed were collected by a
    later attempt, and their amounts.

    A charge is a further attempt at the payment of the charge before it (same customer, amount
    and currency) if that one failed at most ``window`` seconds earlier.

    Attempts are put together within spans of ``window`` seconds, into which the last charge of
    the span before is carried. Only the first and last payment of a span can reach beyond it,
    so only these are put in order over all spans; a customer with very many charges is never
    sorted in one task.
    """
    alike = ["customer", "amount", "currency"]
    rows = one_per_key(charges.where(F.col("status").isin("failed", "succeeded") & F.col("customer").isNotNull()
                                     & (F.col("amount") > 0)).select("id", *alike, "created", "status", "failure_code"))
    rows = rows.withColumn("span", F.floor(F.col("created") / F.lit(max(window, 1))))
    last = rows.groupBy(*alike, "span").agg(F.max(F.struct("created", "id", "status")).alias("last"))
    carried = last.select("last.id", *alike, "last.created", "last.status", F.lit(None).cast("string").alias(
        "failure_code"), (F.col("span") + 1).alias("span"), F.lit(True).alias("carried"))
    in_order = Window.partitionBy(*alike, "span").orderBy("created", "id")
    before = F.lag(F.struct("created", "status")).over(in_order)
    continues = (F.col("before.status") == "failed") & (F.col("created") - F.col("before.created") <= window)
    parts = (rows.withColumn("carried", F.lit(False)).unionByName(carried)
             .withColumn("before", before)
             .withColumn("begins", F.when(F.col("carried") | F.coalesce(continues, F.lit(False)), 0).otherwise(1))
             .withColumn("part", F.sum("begins").over(in_order)).where(~F.col("carried"))
             .groupBy(*alike, "span", "part").agg(
                 F.count(F.lit(1)).alias("attempts"),
                 F.min(F.struct("created", "id", "status", "failure_code")).alias("first"),
                 F.max(F.struct("created", "id", "status")).alias("last")))
    # Part 0 continues a payment of an earlier span, and the last part may go on in the next.
    at_edge = (F.col("part") == 0) | (F.col("part") == F.max("part").over(Window.partitionBy(*alike, "span")))
    lanes = parts.withColumn("lane", F.when(~at_edge, F.col("span")))
    begun = F.sum(F.when(F.col("part") > 0, 1).otherwise(0)).over(
        Window.partitionBy(*alike, "lane").orderBy("span", "part"))
    payments = lanes.withColumn("payment", begun).groupBy(*alike, "lane", "payment").agg(
        F.sum("attempts").alias("attempts"), F.min("first").alias("first"), F.max("last").alias("last"))
    recovered = F.col("last.status") == "succeeded"
    return (payments.where(F.col("first.status") == "failed")
            .groupBy(F.col("first.failure_code").alias("failure_code"), "currency").agg(
                F.count(F.lit(1)).alias("payments"), F.sum("attempts").alias("attempts"),
                F.sum("amount").alias("amount"), F.count_if(recovered).alias("recovered"),
                F.sum(F.when(recovered, F.col("amount")).otherwise(0)).alias("recovered_amount"))
            .orderBy("failure_code", "currency"))


def renewals_at_risk(subscriptions: DataFrame, methods: DataFrame, prices: DataFrame) -> DataFrame:
    """Subscriptions that will renew although their customer has no payment method that can be
    charged then, with the amount at stake.

    A card can be charged until the end of the month in which it expires (UTC); one without a
    known expiry, and any other kind of method, always. Methods are reduced to one row per
    customer before they are joined.
    """
    year, month = F.col("card.exp_year"), F.col("card.exp_month")
    expires = (F.col("type") == "card") & year.isNotNull() & month.isNotNull()
    saved = methods.where("customer IS NOT NULL").groupBy("customer").agg(
        F.max(~expires).alias("always"), F.max(F.when(expires, F.struct(year, month))).alias("latest"))
    renewal = utc_day(F.col("current_period_end"))
    chargeable = F.col("always") | (
        F.col("latest") >= F.struct(F.year(renewal).alias("exp_year"), F.month(renewal).alias("exp_month")))
    priced = prices.select(F.col("id").alias("price"), "currency", "unit_amount")
    return (subscriptions.where(F.col("status").isin(*RENEWING) & ~F.col("cancel_at_period_end"))
            .join(saved, "customer", "left").where(~F.coalesce(chargeable, F.lit(False)))
            .join(priced, "price", "left").select(
                "id", "customer", "current_period_end",
                F.when(F.col("always").isNull(), "no_method").otherwise("expired").alias("reason"),
                F.col("latest.exp_year").alias("last_exp_year"), F.col("latest.exp_month").alias("last_exp_month"),
                "currency", (F.col("unit_amount") * F.col("quantity")).alias("amount")))


def unusual_fees(charges: DataFrame, ledger: DataFrame, k: float = 3.0) -> DataFrame:
    """Ledger rows whose fee is further than ``k`` times the usual spread, and at least one minor
    unit, from what the pricing of their payment method, card origin, brand and currency gives.

    The pricing is a straight line of fee on amount, fitted by least squares. Its spread comes
    from the same aggregation, so the pairs are read for the fit and once more for the list.
    """
    pairs = matched_pairs(charges, ledger, ("amount", "currency", "method", "brand", "country"),
                          ("fee", "currency")).where(
        (F.col("charge_amount") > 0) & F.col("txn_fee").isNotNull()
        & (F.col("txn_currency") == F.col("charge_currency")))
    method = F.coalesce(F.col("charge_method"), F.lit(cards.UNKNOWN))
    of_card = lambda value: F.when(method != "card", F.lit("n/a")).otherwise(value)
    segment = ["payment_method", "card_origin", "card_brand", "currency"]
    pairs = pairs.select(
        F.col("txn_id").alias("ledger_id"), "charge_id", method.alias("payment_method"),
        of_card(cards.card_origin(F.col("charge_country"), F.col("txn_currency"), with_country=False)).alias(
            "card_origin"),
        of_card(F.coalesce(F.col("charge_brand"), F.lit(cards.UNKNOWN))).alias("card_brand"),
        F.col("txn_currency").alias("currency"), F.col("charge_amount").alias("amount"), F.col("txn_fee").alias("fee"))
    x, y = F.col("amount").cast("double"), F.col("fee").cast("double")
    fits = pairs.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.min("amount").alias("least"), F.max("amount").alias("most")).where("least < most")
    left_over = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    fits = fits.select(*segment, "slope", "intercept", F.sqrt(left_over / F.col("n")).alias("spread"))
    expected = F.col("intercept") + F.col("slope") * x
    return (pairs.join(fits, segment).withColumn("expected_fee", expected)
            .withColumn("difference", y - F.col("expected_fee"))
            .where((F.abs("difference") > k * F.col("spread")) & (F.abs("difference") >= 1))
            .select("ledger_id", "charge_id", *segment, "amount", "fee", "expected_fee", "difference"))
