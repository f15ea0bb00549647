"""Matching succeeded charges to their ledger charge rows.

A *pair* is a ledger row of type 'charge' joined to the 'succeeded' charge whose id
equals the row's ``source``. Unmatched rows drop, and a charge with two ledger charge
rows forms two pairs (the fee reports count it twice, by design). Amount comes from
the charge and fee from the ledger row.

Plan shape, one shuffle per side:

* charges are filtered to 'succeeded', projected, and deduplicated by id; the
  aggregate leaves them hash-partitioned by id, which the join reuses;
* ledger rows are filtered to 'charge', projected and shuffled by ``source``;
* after the sort-merge join, repeated ledger rows are removed with a ``distinct`` of the
  joined rows. Its grouping includes ``source``, so the join's partitioning already
  satisfies it and the dedup adds no exchange. (A ledger id names one row, so its
  copies share the source and join to the same charge.)

Both filters and both projections reach the Parquet scans. The join key is a charge
id, so it has no hot values; AQE may still pick a broadcast when a side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import one_per_key

LEDGER_FIELDS = ("amount", "fee", "currency", "created", "exchange_rate")

# Charge columns carried into the pairs. The payment-method struct is reduced to the
# four leaves the reports group by, so the scan reads and the shuffle moves only those.
CHARGE_COLUMNS = {
    "customer": "customer",
    "amount": "amount",
    "currency": "currency",
    "created": "created",
    "method": "payment_method_details.type",
    "brand": "payment_method_details.card.brand",
    "funding": "payment_method_details.card.funding",
    "country": "payment_method_details.card.country",
}
CHARGE_FIELDS = tuple(CHARGE_COLUMNS)


def succeeded_charges(charges: DataFrame, fields=CHARGE_FIELDS) -> DataFrame:
    cols = [F.col(CHARGE_COLUMNS[f]).alias(f) for f in fields]
    return one_per_key(charges.where(F.col("status") == "succeeded").select("id", *cols), "id")


def ledger_charge_rows(ledger: DataFrame, fields=("source",) + LEDGER_FIELDS) -> DataFrame:
    return ledger.where(F.col("type") == "charge").select("id", *fields)


def matched_pairs(charges: DataFrame, ledger: DataFrame,
                  charge_fields=CHARGE_FIELDS, ledger_fields=LEDGER_FIELDS) -> DataFrame:
    """One row per (succeeded charge, ledger charge row) pair.

    Charge columns are prefixed ``charge_`` and ledger columns ``txn_``; ``charge_id``
    and ``txn_id`` name the two rows.
    """
    c = succeeded_charges(charges, charge_fields)
    c = c.select(F.col("id").alias("charge_id"),
                 *[F.col(f).alias(f"charge_{f}") for f in charge_fields])
    t = ledger_charge_rows(ledger, ("source",) + tuple(ledger_fields))
    t = t.select(F.col("id").alias("txn_id"), F.col("source").alias("txn_source"),
                 *[F.col(f).alias(f"txn_{f}") for f in ledger_fields])
    joined = c.join(t, c["charge_id"] == t["txn_source"], "inner")
    return joined.distinct().drop("txn_source")
