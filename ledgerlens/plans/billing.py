"""Subscription, catalogue, invoice, payment-intent, payment-method and charge reports.

Money stays in integer minor units here, and months are UTC 'yyyy-MM' text of epoch
seconds. Tables that may repeat rows verbatim are deduplicated by id first.

Joins to the catalogue (prices, products) carry no broadcast hints: Spark broadcasts
a side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(and AQE re-checks at run time), and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_month
from ledgerlens.functions.json_fields import integer_field, text_field, with_json_object
from ledgerlens.functions.money import exact_ratio, round_money
from ledgerlens.operators.dedup import one_per_key

DAY = 86400
# Default "as of" instant of the invoice aging report: 2027-01-01 00:00:00 UTC.
DEFAULT_AS_OF = 1798761600


def subscription_status_counts(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions per status, with those set to end and canceled ones lacking a date."""
    return subscriptions.groupBy("status").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("cancel_at_period_end")).alias("ending"),
        F.count_if((F.col("status") == "canceled") & F.col("canceled_at").isNull())
        .alias("canceled_without_date"),
    ).orderBy(F.col("subscriptions").desc(), F.col("status").asc_nulls_first())


def monthly_subscription_flow(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions started and canceled per UTC month, and the net change.

    Starts and cancellations are stacked into one column of events and counted in a
    single aggregation, instead of joining two aggregates. A canceled subscription
    without ``canceled_at``, or a future cancel date on an active one, counts nowhere.
    """
    started = subscriptions.select(utc_month(F.col("created")).alias("month"),
                                   F.lit(1).alias("s"), F.lit(0).alias("c"))
    canceled = subscriptions.where(
        (F.col("status") == "canceled") & F.col("canceled_at").isNotNull()).select(
        utc_month(F.col("canceled_at")).alias("month"), F.lit(0).alias("s"), F.lit(1).alias("c"))
    events = started.unionByName(canceled).where(F.col("month").isNotNull())
    return events.groupBy("month").agg(
        F.sum("s").cast("bigint").alias("started"), F.sum("c").cast("bigint").alias("canceled"),
    ).withColumn("net", F.col("started") - F.col("canceled")).orderBy(F.col("month").desc())


def _recurring(prices: DataFrame) -> DataFrame:
    return with_json_object(prices, "recurring", "_recurring")


def subscription_price_details(subscriptions: DataFrame, prices: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Every subscription with its price terms and product name (NULL when missing)."""
    p = _recurring(prices).select(
        F.col("id").alias("_price_id"), "currency", "unit_amount", "type",
        text_field(F.col("_recurring"), "interval").alias("interval"), "product")
    prod = products.select(F.col("id").alias("_product_id"), F.col("name").alias("product_name"))
    s = subscriptions.select("id", "customer", "status", "quantity", "price")
    joined = (s.join(p, s["price"] == p["_price_id"], "left")
              .join(prod, F.col("product") == prod["_product_id"], "left"))
    return joined.select("id", "customer", "status", "quantity", "price", "currency",
                         "unit_amount", "type", "interval", "product", "product_name")


def prices_with_products(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Every price with its product's name and active flag (NULL when there is none)."""
    prod = products.select(F.col("id").alias("_product_id"),
                           F.col("name").alias("product_name"),
                           F.col("active").alias("product_active"))
    p = prices.select("id", "product", "active", "currency", "unit_amount", "recurring",
                      "type", "created")
    return p.join(prod, p["product"] == prod["_product_id"], "left").drop("_product_id")


def recurring_interval_split(prices: DataFrame) -> DataFrame:
    """Prices per billing type, interval and interval count, with the unit-amount range."""
    p = _recurring(prices).select(
        "type", text_field(F.col("_recurring"), "interval").alias("interval"),
        integer_field(F.col("_recurring"), "interval_count").alias("interval_count"),
        "active", "unit_amount")
    return p.groupBy("type", "interval", "interval_count").agg(
        F.count(F.lit(1)).alias("prices"),
        F.count_if(F.col("active")).alias("active"),
        F.min("unit_amount").alias("min_unit_amount"),
        F.max("unit_amount").alias("max_unit_amount"),
    ).orderBy("type", "interval", "interval_count")


def invoice_aging(invoices: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Open invoice balances by how long they are overdue at ``as_of``, per currency.

    Days overdue round up: one second past the due date is day 1.
    """
    open_ = invoices.where((F.col("status") == "open") & (F.col("amount_remaining") > 0))
    overdue = F.lit(as_of) - F.col("due_date")
    days = F.floor((overdue + F.lit(DAY - 1)) / F.lit(DAY))
    bucket = (F.when(F.col("due_date").isNull(), "no_due_date")
              .when(F.col("due_date") >= F.lit(as_of), "current")
              .when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
              .otherwise("90+"))
    return open_.groupBy(bucket.alias("bucket"), "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount_remaining").alias("amount_remaining"),
    ).orderBy("bucket", "currency")


INVOICE_STATUSES = ("paid", "open", "void", "uncollectible", "draft")


def invoice_collection_by_month(invoices: DataFrame) -> DataFrame:
    """Billed, collected and outstanding amounts per invoice month and currency."""
    return invoices.groupBy(utc_month(F.col("created")).alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount_due").alias("amount_due"),
        F.sum("amount_paid").alias("amount_paid"),
        F.sum("amount_remaining").alias("amount_remaining"),
        *[F.count_if(F.col("status") == s).alias(s) for s in INVOICE_STATUSES],
    ).orderBy(F.col("month").desc_nulls_first(), "currency")


def payment_intent_outcomes_by_month(intents: DataFrame) -> DataFrame:
    """Payment intents and their amounts per UTC month, currency and status."""
    rows = one_per_key(intents.select("id", "created", "currency", "status", "amount"))
    return rows.groupBy(utc_month(F.col("created")).alias("month"), "currency", "status").agg(
        F.count(F.lit(1)).alias("intents"), F.sum("amount").alias("amount"),
    ).orderBy(F.col("month").desc_nulls_first(), "currency", "status")


def payment_method_mix(methods: DataFrame) -> DataFrame:
    """Saved payment methods per type and card brand, with holders and detached ones."""
    return methods.groupBy("type", F.col("card.brand").alias("card_brand")).agg(
        F.count(F.lit(1)).alias("methods"),
        F.count_distinct("customer").alias("customers"),
        F.count_if(F.col("customer").isNull()).alias("detached"),
    ).orderBy(F.col("methods").desc(), "type", "card_brand")


def charge_failure_codes(charges: DataFrame) -> DataFrame:
    """Failed charges per failure code and payment method type, with affected customers."""
    rows = one_per_key(charges.where(F.col("status") == "failed").select(
        "id", "failure_code", F.col("payment_method_details.type").alias("payment_method_type"),
        "amount", "customer"))
    return rows.groupBy("failure_code", "payment_method_type").agg(
        F.count(F.lit(1)).alias("failures"), F.sum("amount").alias("amount"),
        F.count_distinct("customer").alias("customers"),
    ).orderBy(F.col("failures").desc(), "failure_code", "payment_method_type")


def refund_rate_by_month(charges: DataFrame) -> DataFrame:
    """Share of succeeded charges fully refunded, and partly refunded ones, per month."""
    rows = one_per_key(charges.where(F.col("status") == "succeeded").select(
        "id", "created", "refunded", "amount_refunded"))
    agg = rows.groupBy(utc_month(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("succeeded"),
        F.count_if(F.col("refunded")).alias("refunded"),
        F.count_if(~F.col("refunded") & (F.col("amount_refunded") > 0))
        .alias("partially_refunded"))
    return agg.withColumn(
        "refund_rate", round_money(exact_ratio(F.col("refunded"), F.col("succeeded")), 4),
    ).orderBy(F.col("month").desc_nulls_first())


def charge_status_by_month(charges: DataFrame) -> DataFrame:
    """Count and amount of charges per UTC month, currency and status."""
    rows = one_per_key(charges.select("id", "created", "currency", "status", "amount"))
    return rows.groupBy(utc_month(F.col("created")).alias("month"), "currency", "status").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("amount"),
    ).orderBy(F.col("month").desc_nulls_first(), "currency", "status")


def top_customers_by_volume(charges: DataFrame, customers: DataFrame,
                            n: int = 100) -> DataFrame:
    """The ``n`` customers with the most succeeded charges, ties by customer id.

    Counting per customer is a partial aggregation, so the settlement account's rows
    are combined in every task before the shuffle. The top n is taken before the
    customer lookup; the lookup side is then at most n rows, a bounded broadcast.
    """
    rows = one_per_key(charges.where(
        (F.col("status") == "succeeded") & F.col("customer").isNotNull()).select(
        "id", "customer", "amount", "amount_refunded"))
    per_customer = rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("succeeded_charges"),
        F.sum("amount").alias("gross_amount"),
        F.sum("amount_refunded").alias("refunded_amount"))
    order = [F.col("succeeded_charges").desc(), F.col("customer").asc()]
    top = per_customer.orderBy(*order).limit(n)
    people = customers.select(F.col("id").alias("_cid"), "email", "name")
    people = people.join(F.broadcast(top.select(F.col("customer").alias("_cid"))), "_cid",
                         "left_semi")
    people = one_per_key(people, "_cid")
    out = top.join(F.broadcast(people), top["customer"] == people["_cid"], "left")
    return out.select("customer", "email", "name", "succeeded_charges", "gross_amount",
                      "refunded_amount").orderBy(*order)


def approx_distinct_customers_by_month(charges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact succeeded-charge count and a HyperLogLog++ estimate of distinct paying
    customers per UTC month. ``rsd`` 0.01 keeps estimates well inside 5%."""
    rows = one_per_key(charges.where(F.col("status") == "succeeded").select(
        "id", "created", "customer"))
    return rows.groupBy(utc_month(F.col("created")).alias("month")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.approx_count_distinct("customer", rsd).alias("customers_est"),
    ).orderBy(F.col("month").desc_nulls_first())

