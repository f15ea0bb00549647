"""Reference SQL for the newest-first listings, for DuckDB over the raw tables."""

from __future__ import annotations


def _newest(table: str, cols: str, n: int = 200, where: str = "", time_col: str = "created",
            key: str = "id") -> str:
    return (f"SELECT {cols} FROM (SELECT DISTINCT * FROM {table}) t {where} "
            f"ORDER BY {time_col} DESC NULLS FIRST, {key} ASC LIMIT {n}")


RECENT_LEDGER_SQL = _newest(
    "balance_transactions", "id, type, amount, fee, net, currency, description, source, created")
RECENT_CUSTOMERS_SQL = _newest("customers", "id, email, name, created, currency")
RECENT_SUBSCRIPTIONS_SQL = _newest(
    "subscriptions",
    "id, customer, status, current_period_start, current_period_end, created, canceled_at")
ACTIVE_SUBSCRIPTIONS_SQL = _newest(
    "subscriptions", "id, customer, status, current_period_start, current_period_end, created",
    where="WHERE status = 'active'")
RECENT_PRODUCTS_SQL = _newest("products", "id, name, active, description, created")
RECENT_PRICES_SQL = _newest(
    "prices", "id, product, active, currency, unit_amount, recurring, type, created")
RECENT_INVOICES_SQL = _newest(
    "invoices", "id, customer, status, currency, amount_due, amount_paid, amount_remaining, "
    "created, due_date")
RECENT_CHARGES_SQL = _newest(
    "charges", "id, customer, amount, currency, status, paid, refunded, created")
RECENT_PAYMENT_INTENTS_SQL = _newest(
    "payment_intents", "id, customer, amount, currency, status, created")
RECENT_PAYMENT_METHODS_SQL = _newest("payment_methods", "id, customer, type, created")
RECENT_SYNC_RUNS_SQL = _newest("sync_runs", "*", n=20, time_col="started_at", key="run_id")
