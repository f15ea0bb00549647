"""Reference SQL for the data-quality checks and the table census, for DuckDB over the
raw tables."""

from __future__ import annotations

from ledgerlens.sources.tables import STORE_TABLES

_CHARGES = "(SELECT DISTINCT * FROM charges)"
_LEDGER = "(SELECT DISTINCT * FROM balance_transactions)"

UNMATCHED_SUCCEEDED_CHARGES_SQL = f"""
SELECT id, customer, amount, currency, created,
       payment_method_details.type AS payment_method_type
FROM {_CHARGES} c
WHERE status = 'succeeded'
  AND NOT EXISTS (SELECT 1 FROM balance_transactions t
                  WHERE t.type = 'charge' AND t.source = c.id)
"""

ORPHAN_LEDGER_CHARGES_SQL = f"""
SELECT id, source, amount, fee, currency, created FROM {_LEDGER} t
WHERE type = 'charge'
  AND (source IS NULL OR NOT EXISTS (SELECT 1 FROM charges c WHERE c.id = t.source))
"""

MULTI_ROW_CHARGES_SQL = f"""
WITH g AS (SELECT source, count(*) AS ledger_rows, CAST(sum(amount) AS BIGINT) AS ledger_amount,
                  CAST(sum(fee) AS BIGINT) AS ledger_fee
           FROM {_LEDGER} t WHERE type = 'charge' AND source IS NOT NULL GROUP BY source
           HAVING count(*) >= 2)
SELECT c.id AS charge_id, c.status, c.amount AS charge_amount, g.ledger_rows, g.ledger_amount,
       g.ledger_fee
FROM g JOIN {_CHARGES} c ON c.id = g.source
"""

LEDGER_NET_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT id, type, amount, fee, net,
         CASE WHEN fee IS NULL THEN 'fee_missing' WHEN net IS NULL THEN 'net_missing'
              WHEN net <> amount - fee THEN 'net_differs' END AS reason
  FROM {_LEDGER} t) WHERE reason IS NOT NULL
"""

FEE_DETAILS_MISMATCHES_SQL = f"""
WITH d AS (
  SELECT id, type, fee,
         CAST((SELECT sum(x.amount) FROM (SELECT unnest(fee_details) AS x)) AS BIGINT)
           AS details_total
  FROM {_LEDGER} t WHERE fee IS NOT NULL)
SELECT id, type, fee, details_total,
       CASE WHEN details_total IS NULL AND fee <> 0 THEN 'no_details'
            WHEN details_total IS NOT NULL AND details_total <> fee THEN 'sum_differs' END
         AS reason
FROM d
WHERE (details_total IS NULL AND fee <> 0)
   OR (details_total IS NOT NULL AND details_total <> fee)
"""

CHARGE_INTENT_MISMATCHES_SQL = f"""
WITH c AS (SELECT * FROM {_CHARGES} WHERE payment_intent IS NOT NULL),
p AS (SELECT DISTINCT * FROM payment_intents),
j AS (
  SELECT c.id AS charge_id, c.payment_intent,
         CASE WHEN p.id IS NULL THEN 'missing_intent'
              WHEN c.amount <> p.amount THEN 'amount_differs'
              WHEN c.currency <> p.currency THEN 'currency_differs'
              WHEN c.status = 'succeeded' AND p.status <> 'succeeded' THEN 'status_conflict'
         END AS reason
  FROM c LEFT JOIN p ON p.id = c.payment_intent)
SELECT * FROM j WHERE reason IS NOT NULL
"""

CUSTOMER_EMAIL_DUPLICATES_SQL = """
WITH c AS (SELECT DISTINCT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm
           FROM customers)
SELECT email_norm, count(DISTINCT id) AS customers, list_sort(list(DISTINCT id)) AS customer_ids
FROM c WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(DISTINCT id) >= 2
"""

DANGLING_CUSTOMER_REFS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, customer, count(*) AS "references"
        FROM (SELECT DISTINCT * FROM {name}) t
        WHERE customer IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers k WHERE k.id = t.customer)
        GROUP BY customer"""
    for name in ("charges", "invoices", "subscriptions", "payment_intents", "payment_methods"))


def _census(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name,
  (SELECT count(*) FROM {name}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
  (SELECT count(DISTINCT {key}) FROM {name}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name})
                         WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
    AS conflicting_keys"""


_KEYS = {name: "id" for name in STORE_TABLES}
_KEYS.update({"sync_runs": "run_id", "export_lines": "line_no"})

REPEATED_ROW_CENSUS_SQL = " UNION ALL ".join(_census(n, _KEYS[n]) for n in STORE_TABLES)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT 'billing.{name}' AS table_name, count(*) AS estimated_rows FROM {name}"
    for name in STORE_TABLES)

SYNC_RUN_HEALTH_SQL = """
SELECT object_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'running') AS running,
       max(started_at) AS last_started,
       arg_max(status, (started_at, run_id)) AS last_status,
       max(finished_at) FILTER (WHERE status = 'complete') AS last_complete_finished,
       arg_max(rows_written, (started_at, run_id)) FILTER (WHERE status = 'complete')
         AS rows_last_complete
FROM sync_runs GROUP BY object_name
"""
