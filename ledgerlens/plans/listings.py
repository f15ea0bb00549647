"""Newest-first listings of the billing tables.

Each listing keeps the ``n`` rows with the greatest ``created`` (NULL first), ties by
id ascending in byte order, with values exactly as stored: money in minor units and
times in epoch seconds. Verbatim repeated rows count once. See
:mod:`ledgerlens.operators.topk` for how the top-k avoids shuffling the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.topk import newest_first

LEDGER_COLUMNS = ["id", "type", "amount", "fee", "net", "currency", "description", "source",
                  "created"]
CUSTOMER_COLUMNS = ["id", "email", "name", "created", "currency"]
SUBSCRIPTION_COLUMNS = ["id", "customer", "status", "current_period_start",
                        "current_period_end", "created", "canceled_at"]
ACTIVE_SUBSCRIPTION_COLUMNS = SUBSCRIPTION_COLUMNS[:-1]
PRODUCT_COLUMNS = ["id", "name", "active", "description", "created"]
PRICE_COLUMNS = ["id", "product", "active", "currency", "unit_amount", "recurring", "type",
                 "created"]
INVOICE_COLUMNS = ["id", "customer", "status", "currency", "amount_due", "amount_paid",
                   "amount_remaining", "created", "due_date"]
CHARGE_COLUMNS = ["id", "customer", "amount", "currency", "status", "paid", "refunded",
                  "created"]
INTENT_COLUMNS = ["id", "customer", "amount", "currency", "status", "created"]
METHOD_COLUMNS = ["id", "customer", "type", "created"]


def recent_ledger(ledger: DataFrame, n: int = 200) -> DataFrame:
    """Latest ledger rows of every type."""
    return newest_first(ledger, LEDGER_COLUMNS, n)


def recent_customers(customers: DataFrame, n: int = 200) -> DataFrame:
    """Latest customers; emails and names are shown as stored, not normalised."""
    return newest_first(customers, CUSTOMER_COLUMNS, n)


def recent_subscriptions(subscriptions: DataFrame, n: int = 200) -> DataFrame:
    """Latest subscriptions of every status."""
    return newest_first(subscriptions, SUBSCRIPTION_COLUMNS, n, may_repeat=False)


def active_subscriptions(subscriptions: DataFrame, n: int = 200) -> DataFrame:
    """Latest subscriptions with status exactly 'active' (trialing and past_due excluded)."""
    return newest_first(subscriptions.where(F.col("status") == "active"),
                        ACTIVE_SUBSCRIPTION_COLUMNS, n, may_repeat=False)


def recent_products(products: DataFrame, n: int = 200) -> DataFrame:
    """Latest products, inactive ones included."""
    return newest_first(products, PRODUCT_COLUMNS, n, may_repeat=False)


def recent_prices(prices: DataFrame, n: int = 200) -> DataFrame:
    """Latest prices; ``recurring`` stays JSON text and no product columns are added."""
    return newest_first(prices, PRICE_COLUMNS, n, may_repeat=False)


def recent_invoices(invoices: DataFrame, n: int = 200) -> DataFrame:
    """Latest invoices of every status."""
    return newest_first(invoices, INVOICE_COLUMNS, n, may_repeat=False)


def recent_charges(charges: DataFrame, n: int = 200) -> DataFrame:
    """Latest charges of every status."""
    return newest_first(charges, CHARGE_COLUMNS, n)


def recent_payment_intents(intents: DataFrame, n: int = 200) -> DataFrame:
    """Latest payment intents."""
    return newest_first(intents, INTENT_COLUMNS, n)


def recent_payment_methods(methods: DataFrame, n: int = 200) -> DataFrame:
    """Latest saved payment methods."""
    return newest_first(methods, METHOD_COLUMNS, n, may_repeat=False)


def recent_sync_runs(runs: DataFrame, n: int = 20) -> DataFrame:
    """Latest load runs by ``started_at`` (NULL first), ties by run_id, all columns."""
    return newest_first(runs, runs.columns, n, time_col="started_at", key_col="run_id",
                        may_repeat=False)
