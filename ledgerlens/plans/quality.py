"""Data-quality checks: the gaps and inconsistencies that silently skew fee reports.

The row-level checks return their findings unsorted: they can grow with the data, and a
global sort would add a sampling pass and a full shuffle for no reader benefit.

Joins here are anti/semi/left joins on ids (no hot keys). Where a table is joined on
its ``customer`` column, which the settlement account dominates, rows are first
aggregated per customer so the join sees one row per customer, not one per charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import one_per_key, row_fingerprint
from ledgerlens.sources.tables import REPEATING_TABLES


def unmatched_succeeded_charges(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Succeeded charges with no ledger row of type 'charge' pointing at them."""
    c = one_per_key(charges.where(F.col("status") == "succeeded").select(
        "id", "customer", "amount", "currency", "created",
        F.col("payment_method_details.type").alias("payment_method_type")))
    sources = ledger.where(F.col("type") == "charge").select(F.col("source").alias("_src"))
    return c.join(sources, c["id"] == sources["_src"], "left_anti")


def orphan_ledger_charges(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger charge rows whose source is NULL or names no charge of any status."""
    t = one_per_key(ledger.where(F.col("type") == "charge").select(
        "id", "source", "amount", "fee", "currency", "created"))
    ids = charges.select(F.col("id").alias("_cid"))
    return t.join(ids, t["source"] == ids["_cid"], "left_anti")


def multi_row_charges(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Charges (any status) that are the source of two or more ledger charge rows."""
    t = one_per_key(ledger.where((F.col("type") == "charge") & F.col("source").isNotNull())
                    .select("id", "source", "amount", "fee"))
    per_source = t.groupBy("source").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("amount").alias("ledger_amount"), F.sum("fee").alias("ledger_fee"),
    ).where(F.col("ledger_rows") >= 2)
    c = one_per_key(charges.select("id", "status", F.col("amount").alias("charge_amount")))
    return per_source.join(c, per_source["source"] == c["id"], "inner").select(
        F.col("id").alias("charge_id"), "status", "charge_amount", "ledger_rows",
        "ledger_amount", "ledger_fee")


def ledger_net_mismatches(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose fee or net is missing, or whose net is not amount − fee."""
    t = one_per_key(ledger.select("id", "type", "amount", "fee", "net"))
    reason = (F.when(F.col("fee").isNull(), "fee_missing")
              .when(F.col("net").isNull(), "net_missing")
              .when(F.col("net") != F.col("amount") - F.col("fee"), "net_differs"))
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull())


def fee_details_total(details: str = "fee_details"):
    """Sum of the non-NULL element amounts; NULL for a NULL or empty array (or when no
    element has an amount)."""
    amounts = F.filter(F.transform(F.col(details), lambda e: e["amount"]),
                       lambda a: a.isNotNull())
    return F.when(F.size(amounts) > 0,
                  F.aggregate(amounts, F.lit(0).cast("bigint"), lambda acc, a: acc + a))


def fee_details_mismatches(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a fee whose components are missing or do not add up to it."""
    t = one_per_key(ledger.where(F.col("fee").isNotNull()).select(
        "id", "type", "fee", "fee_details"))
    t = t.withColumn("details_total", fee_details_total())
    reason = (F.when(F.col("details_total").isNull() & (F.col("fee") != 0), "no_details")
              .when(F.col("details_total").isNotNull()
                    & (F.col("details_total") != F.col("fee")), "sum_differs"))
    return (t.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "type", "fee", "details_total", "reason"))


def charge_intent_mismatches(charges: DataFrame, intents: DataFrame) -> DataFrame:
    """Charges whose payment intent is missing or disagrees on amount, currency or success."""
    c = one_per_key(charges.where(F.col("payment_intent").isNotNull()).select(
        "id", "payment_intent", "amount", "currency", "status"))
    pi = one_per_key(intents.select(F.col("id").alias("_pi"), F.col("amount").alias("_amount"),
                                    F.col("currency").alias("_currency"),
                                    F.col("status").alias("_status")), "_pi")
    j = c.join(pi, c["payment_intent"] == pi["_pi"], "left")
    reason = (F.when(F.col("_pi").isNull(), "missing_intent")
              .when(F.col("amount") != F.col("_amount"), "amount_differs")
              .when(F.col("currency") != F.col("_currency"), "currency_differs")
              .when((F.col("status") == "succeeded") & (F.col("_status") != "succeeded"),
                    "status_conflict"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("id").alias("charge_id"), "payment_intent", "reason"))


def normalized_email(email: str = "email"):
    """Email without surrounding Unicode white space, lower-cased by Unicode case mapping."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Normalised email addresses held by two or more distinct customer ids.

    Counting runs first, as a partial aggregation; ids are collected only for the
    addresses that turn out to be shared.
    """
    c = one_per_key(customers.select("id", "email")).select(
        "id", normalized_email().alias("email_norm")).where(
        F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    shared = c.groupBy("email_norm").agg(F.count(F.lit(1)).alias("customers")).where(
        F.col("customers") >= 2)
    ids = c.join(shared.select("email_norm"), "email_norm", "left_semi").groupBy(
        "email_norm").agg(F.sort_array(F.collect_list("id")).alias("customer_ids"))
    return shared.join(ids, "email_norm").select("email_norm", "customers", "customer_ids")


CUSTOMER_REFERRERS = ("charges", "invoices", "subscriptions", "payment_intents",
                      "payment_methods")


def dangling_customer_refs(customers: DataFrame, referrers: dict[str, DataFrame]) -> DataFrame:
    """Customer ids referenced by other tables but absent from the customers export.

    Each referring table is reduced to (customer, references) first, so the hot
    settlement account becomes a single row before the anti join.
    """
    known = customers.select(F.col("id").alias("_cid"))
    parts = []
    for name, df in referrers.items():
        rows = df.select("id", "customer").where(F.col("customer").isNotNull())
        if name in REPEATING_TABLES:
            rows = one_per_key(rows)
        per_customer = rows.groupBy("customer").agg(F.count(F.lit(1)).alias("references"))
        missing = per_customer.join(known, per_customer["customer"] == known["_cid"], "left_anti")
        parts.append(missing.select(F.lit(name).alias("table_name"), "customer", "references"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_row_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows left after removing verbatim repeats (every column, nested
    values included, NULL equal to NULL), distinct non-NULL first-column values, and
    first-column values carried by two or more different rows.

    Rows are compared by a 256-bit fingerprint of all their columns rather than by the
    columns themselves, so the shuffle moves a key and a digest per row, not whole rows
    with kilobytes of metadata (a collision is vanishingly unlikely). Each table is
    grouped once by (first column, fingerprint), counting copies, and once more by its
    first column; the union of the per-table summaries is one row per table.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        keyed = df.select(F.col(key), row_fingerprint(df).alias("_fp"))
        copies = keyed.groupBy(key, "_fp").agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                          F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_versions") >= 2))
            .alias("conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def table_row_counts(tables: dict[str, DataFrame], schema_name: str = "billing") -> DataFrame:
    """Exact row count of every table, largest first, named '<schema>.<table>'.

    A count over Parquet reads only row-group metadata, never column data.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("estimated_rows"))
             .select(F.lit(f"{schema_name}.{name}").alias("table_name"), "estimated_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("estimated_rows").desc(), F.col("table_name").asc())


def sync_run_health(runs: DataFrame) -> DataFrame:
    """Per loaded object: runs, errors, running loads, the latest run's status, and the
    latest successful load (its finish time and rows written)."""
    latest = F.struct("started_at", "run_id")
    complete = F.col("status") == "complete"
    return runs.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.max("started_at").alias("last_started"),
        F.max_by("status", latest).alias("last_status"),
        F.max(F.when(complete, F.col("finished_at"))).alias("last_complete_finished"),
        F.max_by(F.when(complete, F.col("rows_written")), F.when(complete, latest))
        .alias("rows_last_complete"),
    ).orderBy("object_name")
