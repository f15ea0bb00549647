"""Loading raw JSON export lines into the store.

Usable charge and balance-transaction lines are conformed (see
:mod:`ledgerlens.sources.export_lines`) and upserted by id into the stored ``charges``
and ``balance_transactions``: an export line is a newer copy of its object, so it
replaces the stored row. Keys the line format does not carry (for charges: refunds,
capture flag, description, intent, balance transaction, failure code, metadata and the
card's last digits and expiry; for the ledger: description, availability, status,
reporting category and exchange rate) keep their stored values for known ids and are
NULL for new ones. Each row also keeps the whole body of its line (:func:`stored_documents`),
with the keys that no column models. Rejected lines are written, with their reason and original body, to
``<store>/export_quarantine.parquet`` under ``run=<id>``; readers see each line once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.lookup import marks, perhaps_among
from ledgerlens.sources import export_lines as lines_
from ledgerlens.sources.tables import BALANCE_TRANSACTIONS, CHARGES, SCHEMAS, table_path
from ledgerlens.store import fs
from ledgerlens.store.load import CARRIED, DOCUMENT, is_stored, read_stored, upsert_by_id
from ledgerlens.store.runlog import log_run, new_run_id, now

QUARANTINE = "export_quarantine"
QUARANTINE_SCHEMA = "line_no bigint, object string, reason string, body string, " \
                    "body_object string"


def _stored_extras(spark: SparkSession, store: str, name: str, ids: DataFrame,
                   columns: list[str]) -> DataFrame | None:
    """Stored values of ``columns`` for the ids in ``ids`` (and perhaps a few more), whatever month
    they are stored in."""
    if not is_stored(spark, store, name):
        return None
    return perhaps_among(read_stored(spark, store, name).select("id", *columns), marks(ids))


def _typed(joined: DataFrame, schema: T.StructType) -> DataFrame:
    """The table's columns and the line's document."""
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                         F.col("raw").alias("_raw"), F.col("exported_at").alias("_exported_at"))


def _null(name: str, dtype) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def charge_rows(spark: SparkSession, store: str, typed: DataFrame) -> DataFrame:
    """Full stored-charge rows from conformed export charges."""
    keep = ["amount_refunded", "captured", "description", "payment_intent",
            "balance_transaction", "failure_code", "metadata"]
    extras = _stored_extras(spark, store, "charges", typed.select("id"),
                            keep + ["payment_method_details"])
    if extras is None:
        joined = typed.select("*", *[_null(c, CHARGES[c].dataType) for c in keep],
                              _null("_stored_pmd", CHARGES["payment_method_details"].dataType))
    else:
        joined = typed.join(extras.withColumnRenamed("payment_method_details", "_stored_pmd"),
                            "id", "left")
    pmd, old_card = F.col("payment_method_details"), F.col("_stored_pmd.card")
    card = F.when(pmd["card"].isNotNull(), F.struct(
        pmd["card"]["brand"].alias("brand"), pmd["card"]["funding"].alias("funding"),
        pmd["card"]["country"].alias("country"), old_card["last4"].alias("last4"),
        old_card["exp_month"].alias("exp_month"), old_card["exp_year"].alias("exp_year")))
    full_pmd = F.when(pmd.isNotNull(), F.struct(pmd["type"].alias("type"), card.alias("card")))
    joined = joined.withColumn("payment_method_details", full_pmd)
    return _typed(joined, CHARGES)


def ledger_rows(spark: SparkSession, store: str, typed: DataFrame) -> DataFrame:
    """Full stored-ledger rows from conformed export balance transactions."""
    keep = ["description", "available_on", "status", "reporting_category", "exchange_rate"]
    extras = _stored_extras(spark, store, "balance_transactions",
                            typed.select("id"), keep)
    if extras is None:
        joined = typed.select("*", *[_null(c, BALANCE_TRANSACTIONS[c].dataType) for c in keep])
    else:
        joined = typed.join(extras, "id", "left")
    return _typed(joined, BALANCE_TRANSACTIONS)


def load_export_lines(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Upsert the usable lines into the stored charges and ledger, quarantine the rest.

    Returns one row per target: (table_name, inserted, replaced, kept, stored_rows), the
    quarantine reporting its rejected lines as ``inserted``.
    """
    run_id = new_run_id()
    started = now()
    report = []
    staging = f"{store.rstrip('/')}/_staging/{run_id}-lines"

    def staged(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{staging}/{name}.parquet")
        return spark.read.schema(rows.schema).parquet(f"{staging}/{name}.parquet")

    try:
        # Each body is parsed once, for the quarantine and both tables.
        classified = staged(lines_.classified(lines), "classified")
        quarantine = lines_.rejected(classified)
        # Run folders sort by start time, so the latest load of a line is the greatest.
        stamp = f"{int(started.timestamp() * 1000):015d}-{run_id}"
        path = f"{table_path(store, QUARANTINE)}/run={stamp}"
        quarantine.write.mode("overwrite").parquet(path)
        rejected = spark.read.parquet(path).count()
        for name, latest, build in (
                ("charges", lines_.latest_charges, charge_rows),
                ("balance_transactions", lines_.latest_ledger, ledger_rows)):
            rows = build(spark, store, staged(latest(classified, with_time=True), name))
            inserted, replaced, kept = upsert_by_id(
                spark, store, name, rows, run_id, schema=T.StructType(SCHEMAS[name].fields + DOCUMENT),
                carry=CARRIED[name], ids_may_move=True)
            report.append((name, inserted, replaced, kept, inserted + replaced + kept))
    except Exception as exc:
        log_run(spark, store, run_id, "export_lines", "object", "error", started,
                error_message=str(exc))
        raise
    finally:
        fs.remove_own_folder(spark, staging)
    log_run(spark, store, run_id, "export_lines", "object", "complete", started,
            rows_written=sum(r[1] + r[2] for r in report))
    report.append((QUARANTINE, rejected, 0, 0, read_quarantine(spark, store).count()))
    schema = ("table_name string, inserted bigint, replaced bigint, kept bigint, "
              "stored_rows bigint")
    return spark.createDataFrame(report, schema)


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every stored charge and ledger row with the export line it was loaded from:
    ``(table_name, id, amount, currency, created, status, description, raw, exported_at)``,
    the last two NULL for rows that came another way."""
    tables = [read_stored(spark, store, name, T.StructType(SCHEMAS[name].fields + DOCUMENT)).select(
        F.lit(name).alias("table_name"), "id", "amount", "currency", "created", "status", "description",
        F.col("_raw").alias("raw"), F.col("_exported_at").alias("exported_at"))
        for name in ("charges", "balance_transactions") if is_stored(spark, store, name)]
    return reduce(DataFrame.unionAll, tables)


def loaded_objects(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The stored rows of ``name`` ('charges' or 'balance_transactions') that export lines
    have loaded, in the columns that the lines carry, with ``raw``."""
    rows = read_stored(spark, store, name, T.StructType(SCHEMAS[name].fields + DOCUMENT)).where(
        F.col("_raw").isNotNull()).withColumn("raw", F.col("_raw"))
    if name == "balance_transactions":
        return rows.select("id", "type", "amount", "fee", "net", "currency", "source", "created", "fee_details", "raw")
    details = F.col("payment_method_details")
    card = F.when(details["card"].isNotNull(), F.struct(*[
        details["card"][c].alias(c) for c in ("brand", "funding", "country")]))
    return rows.select("id", "customer", "amount", "currency", "status", "paid", "refunded", "created", F.when(
        details.isNotNull(), F.struct(details["type"].alias("type"), card.alias("card"))).alias(
        "payment_method_details"), "raw")


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every quarantined line once (the latest load's reason wins for a line loaded twice)."""
    path = table_path(store, QUARANTINE)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    rows = spark.read.parquet(path)
    latest = rows.groupBy("line_no").agg(
        F.max_by(F.struct(*[F.col(c) for c in ("object", "reason", "body", "body_object")]),
                 F.col("run")).alias("_r"))
    return latest.select("line_no", "_r.*")
