"""Reports that follow charges, balances and subscriptions through time.

Running totals are taken over sums per day or month, whose number does not grow with the
data. Where single rows have to be compared with their neighbours in time, they are split
into spans of time first, so that no customer's rows gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_day
from ledgerlens.functions.json_fields import text_field, with_json_object
from ledgerlens.functions.money import exact_ratio, round_money
from ledgerlens.operators.dedup import one_per_key

#: Billing periods of one interval in months, as numerator and denominator.
PERIODS = {"year": (12, 1), "month": (1, 1), "week": (12, 52), "day": (12, 365)}
NOT_YET_PAYING = ("trialing", "incomplete", "incomplete_expired")


def _month_number(epoch_seconds: Column) -> Column:
    """Months since year 0 of the UTC month of an epoch-seconds column."""
    day = utc_day(epoch_seconds)
    return F.year(day) * 12 + F.month(day) - 1


def _month_text(number: Column) -> Column:
    return F.date_format(F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)),
                         "yyyy-MM")


def charge_version_history(charges: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every charge with the time it was valid, in epoch seconds.

    The exported charge is the first version at its ``created``; each change follows at its
    ``updated``. Two different changes of one charge at one time fail the query.
    """
    seen = ["amount", "amount_refunded", "currency", "status", "refunded"]
    first = one_per_key(charges.select("id", F.col("created").alias("valid_from"), *seen), "id")
    # Changes count as the same only if they agree in every column, also those left out here.
    later = one_per_key(updates, "id").select("id", F.col("updated").alias("valid_from"), *seen)
    versions = first.withColumn("change", F.lit(False)).unionByName(later.withColumn("change", F.lit(True)))
    in_order = Window.partitionBy("id").orderBy("valid_from", "change")
    tied = F.col("change") & F.lag("change").over(in_order) & (
        F.col("valid_from") == F.lag("valid_from").over(in_order))
    message = F.concat(F.lit("different versions of charge "), "id", F.lit(" have the same updated time"))
    return versions.select(
        "id", F.row_number().over(in_order).cast("bigint").alias("version"),
        F.when(tied, F.raise_error(message).cast("bigint")).otherwise(F.col("valid_from")).alias("valid_from"),
        F.lead("valid_from").over(in_order).alias("valid_to"), *seen)


def suspected_double_charges(charges: DataFrame, window: int = 86400) -> DataFrame:
    """Succeeded charges that come at most ``window`` seconds after one of the same customer,
    amount and currency, with that earlier charge.

    Charges are compared within spans of ``window`` seconds. The last charge of each span is
    carried into the next one, where it can be the earlier charge of the first.
    """
    alike = ["customer", "amount", "currency"]
    rows = one_per_key(charges.where((F.col("status") == "succeeded") & F.col("customer").isNotNull()
                                     & (F.col("amount") > 0)).select("id", *alike, "created", "refunded"), "id")
    span = F.floor(F.col("created") / F.lit(max(window, 1)))
    rows = rows.withColumn("span", span)
    last = rows.groupBy(*alike, "span").agg(F.max(F.struct("created", "id", "refunded")).alias("last"))
    carried = last.select("last.id", *alike, "last.created", "last.refunded", (F.col("span") + 1).alias("span"))
    in_order = Window.partitionBy(*alike, "span").orderBy("created", "id")
    earlier = F.lag(F.struct("id", "created", "refunded")).over(in_order)
    compared = (rows.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
                .withColumn("earlier", earlier).where(~F.col("carried")))
    apart = F.col("created") - F.col("earlier.created")
    return compared.where(apart <= window).select(
        "id", F.col("earlier.id").alias("earlier_id"), *alike, apart.alias("seconds_apart"),
        (F.col("refunded") | F.col("earlier.refunded")).alias("refunded"))


def monthly_recurring_revenue(subscriptions: DataFrame, prices: DataFrame,
                              last_month: str = "2026-12") -> DataFrame:
    """Subscriptions that run at the end of each month up to ``last_month``, and what they
    bring in a month, per price currency in minor units.

    A subscription is an event where it starts and one where it is canceled; months are
    filled in after the events are summed. Money is summed as whole numbers per billing
    period and divided at the end.
    """
    year, month = map(int, last_month.split("-"))
    last = F.lit(year * 12 + month - 1)
    recurring = F.col("_recurring")
    count = F.try_variant_get(recurring, "$.interval_count", "variant")
    terms = with_json_object(prices, "recurring", "_recurring").select(
        F.col("id").alias("price"), "currency", "unit_amount", text_field(recurring, "interval").alias("interval"),
        F.when(F.schema_of_variant(count) == "BIGINT", F.try_variant_get(count, "$", "bigint")).alias("intervals"),
    ).where(F.col("interval").isin(*PERIODS) & (F.col("intervals") > 0) & F.col("unit_amount").isNotNull())
    canceled = F.col("status") == "canceled"
    paying = subscriptions.where(~F.col("status").isin(*NOT_YET_PAYING)
                                 & (~canceled | F.col("canceled_at").isNotNull()))
    spans = paying.join(terms, "price").select(
        "currency", "interval", "intervals", (F.col("quantity") * F.col("unit_amount")).alias("value"),
        _month_number(F.col("created")).alias("start"),
        F.when(canceled, _month_number(F.col("canceled_at"))).alias("end"))
    events = spans.where(F.col("end").isNull() | (F.col("end") > F.col("start"))).select(
        "currency", "interval", "intervals", F.explode(F.array(
            F.struct(F.col("start").alias("month"), F.lit(1).alias("n"), F.col("value").alias("value")),
            F.struct(F.col("end").alias("month"), F.lit(-1).alias("n"), (-F.col("value")).alias("value")))).alias("e"))
    terms_of = ["currency", "interval", "intervals"]
    changes = (events.where(F.col("e.month") <= last).groupBy(*terms_of, F.col("e.month").alias("month"))
               .agg(F.sum("e.n").alias("n"), F.sum("e.value").alias("value")))
    in_order = Window.partitionBy(*terms_of).orderBy("month")
    running = changes.select(
        *terms_of, "month", F.coalesce(F.lead("month").over(in_order) - 1, last).alias("until"),
        F.sum("n").over(in_order).alias("n"), F.sum("value").over(in_order).alias("value")).withColumn(
        "month", F.explode(F.sequence("month", "until")))
    months = F.coalesce(*[F.when(F.col("interval") == name, F.lit(a / b)) for name, (a, b) in PERIODS.items()])
    return (running.groupBy("month", "currency")
            .agg(F.sum("n").alias("subscriptions"), F.sum(F.col("value") / (F.col("intervals") * months)).alias("mrr"))
            .where(F.col("subscriptions") > 0)
            .select(_month_text(F.col("month")).alias("month"), "currency", "subscriptions", "mrr")
            .orderBy("month", "currency"))


def daily_available_balance(ledger: DataFrame) -> DataFrame:
    """Balance per currency at the end of every UTC day on which funds become available or
    leave, in minor units, starting from 0."""
    rows = one_per_key(ledger.where(F.col("net").isNotNull()).select("id", "currency", "available_on", "net"), "id")
    changes = rows.groupBy("currency", utc_day(F.col("available_on")).alias("day")).agg(F.sum("net").alias("change"))
    so_far = Window.partitionBy("currency").orderBy("day")
    return changes.select("currency", "day", "change", F.sum("change").over(so_far).alias("balance")).orderBy(
        "currency", "day")


def customer_cohort_retention(charges: DataFrame) -> DataFrame:
    """How many of the customers who first paid in one month paid again in each later one.

    A customer's charges shrink to the set of months that hold any before they are shuffled.
    """
    paid = charges.where((F.col("status") == "succeeded") & F.col("customer").isNotNull())
    customers = paid.groupBy("customer").agg(F.collect_set(_month_number(F.col("created"))).alias("months")).select(
        F.array_min("months").alias("first"), "months")
    active = customers.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("active"))
    # Every customer is active in the first month, so that month's count is the cohort's size.
    cohort = F.max(F.when(F.col("month") == F.col("first"), F.col("active"))).over(Window.partitionBy("first"))
    return active.select(
        _month_text(F.col("first")).alias("cohort"), (F.col("month") - F.col("first")).alias("months_since"),
        cohort.alias("cohort_customers"), F.col("active").alias("active_customers"),
        round_money(exact_ratio(F.col("active"), cohort), 4).alias("retention")).orderBy("cohort", "months_since")
