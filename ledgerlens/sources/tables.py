"""Declared schemas of the billing tables and a reader that applies them.

Every table is read with its schema declared up front: no inference pass over file
footers, stable types across export versions, and Parquet column pruning and filter
pushdown reach the scan because the plan names only the columns a query uses.

A table named ``charges`` lives at ``<root>/charges.parquet``, either a single file or
a directory of files (the store writes directories partitioned by ``created_month``).
Tables that a store has replaced since lie where its latest pointer says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.store import versions

CARD = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("funding", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("last4", T.StringType()),
    T.StructField("exp_month", T.IntegerType()),
    T.StructField("exp_year", T.IntegerType()),
])

PAYMENT_METHOD_DETAILS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("card", CARD),
])

FEE_DETAIL = T.StructType([
    T.StructField("amount", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("type", T.StringType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


S, L, B, I, TS, D = (T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType(),
                     T.TimestampType(), T.DoubleType())

CHARGES = _schema(
    ("id", S), ("customer", S), ("amount", L), ("amount_refunded", L), ("currency", S),
    ("status", S), ("paid", B), ("refunded", B), ("captured", B), ("created", L),
    ("description", S), ("payment_intent", S), ("balance_transaction", S),
    ("failure_code", S), ("payment_method_details", PAYMENT_METHOD_DETAILS), ("metadata", S))

BALANCE_TRANSACTIONS = _schema(
    ("id", S), ("type", S), ("amount", L), ("fee", L), ("net", L), ("currency", S),
    ("description", S), ("source", S), ("created", L), ("available_on", L), ("status", S),
    ("reporting_category", S), ("exchange_rate", D), ("fee_details", T.ArrayType(FEE_DETAIL)))

CUSTOMERS = _schema(
    ("id", S), ("email", S), ("name", S), ("created", L), ("currency", S), ("description", S))

PAYMENT_INTENTS = _schema(
    ("id", S), ("customer", S), ("amount", L), ("currency", S), ("status", S), ("created", L))

PAYMENT_METHODS = _schema(
    ("id", S), ("customer", S), ("type", S), ("created", L), ("card", CARD))

SUBSCRIPTIONS = _schema(
    ("id", S), ("customer", S), ("status", S), ("current_period_start", L),
    ("current_period_end", L), ("created", L), ("canceled_at", L),
    ("cancel_at_period_end", B), ("price", S), ("quantity", L))

INVOICES = _schema(
    ("id", S), ("customer", S), ("subscription", S), ("status", S), ("currency", S),
    ("amount_due", L), ("amount_paid", L), ("amount_remaining", L), ("created", L),
    ("due_date", L))

PRODUCTS = _schema(
    ("id", S), ("name", S), ("active", B), ("description", S), ("created", L))

PRICES = _schema(
    ("id", S), ("product", S), ("active", B), ("currency", S), ("unit_amount", L),
    ("recurring", S), ("type", S), ("created", L))

SYNC_RUNS = _schema(
    ("run_id", S), ("object_name", S), ("load_mode", S), ("status", S),
    ("started_at", TS), ("finished_at", TS), ("rows_written", L), ("error_message", S))

CHARGE_UPDATES = _schema(
    ("id", S), ("customer", S), ("amount", L), ("amount_refunded", L), ("currency", S),
    ("status", S), ("paid", B), ("refunded", B), ("captured", B), ("created", L),
    ("description", S), ("payment_method_details", PAYMENT_METHOD_DETAILS), ("updated", L))

EXPORT_LINES = _schema(
    ("line_no", L), ("object", S), ("exported_at", TS), ("body", S))

REFUNDS = _schema(
    ("id", S), ("charge", S), ("amount", L), ("currency", S), ("status", S), ("reason", S),
    ("created", L))

PAYOUT_ITEMS = _schema(("balance_transaction", S), ("payout", S))

SCHEMAS: dict[str, T.StructType] = {
    "charges": CHARGES,
    "balance_transactions": BALANCE_TRANSACTIONS,
    "customers": CUSTOMERS,
    "payment_intents": PAYMENT_INTENTS,
    "payment_methods": PAYMENT_METHODS,
    "subscriptions": SUBSCRIPTIONS,
    "invoices": INVOICES,
    "products": PRODUCTS,
    "prices": PRICES,
    "sync_runs": SYNC_RUNS,
    "charge_updates": CHARGE_UPDATES,
    "export_lines": EXPORT_LINES,
    "refunds": REFUNDS,
    "payout_items": PAYOUT_ITEMS,
}

# The nine object tables a load copies into the store, in load order.
OBJECT_TABLES = (
    "charges", "balance_transactions", "customers", "subscriptions", "products",
    "prices", "invoices", "payment_intents", "payment_methods",
)

# Every table a store can hold, the order used by the table census.
STORE_TABLES = (
    "charges", "balance_transactions", "customers", "subscriptions", "products",
    "prices", "invoices", "payment_intents", "payment_methods", "sync_runs",
    "charge_updates", "export_lines",
)

# Tables whose exports may repeat a row verbatim. For them the export promises that
# rows sharing an id are copies, so keeping one row per id removes exactly the
# verbatim repeats. The other tables carry each id once.
REPEATING_TABLES = frozenset({"charges", "balance_transactions", "customers", "payment_intents"})


def table_path(root: str, name: str) -> str:
    """Where an export, or the first load of a stored table, lies."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Store directories carry a ``created_month`` partition column; it is dropped so a
    stored table reads back with exactly its own columns.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(versions.folder(spark, root, name))
    return df.select(*schema.fieldNames())


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
