"""Reference SQL for the subscription, catalogue, invoice, intent, method and charge
reports, for DuckDB over the raw tables."""

from __future__ import annotations

_MONTH = "strftime(make_timestamp(CAST({c} AS BIGINT) * 1000000), '%Y-%m')"
_CHARGES = "(SELECT DISTINCT * FROM charges)"

SUBSCRIPTION_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS subscriptions,
       count(*) FILTER (WHERE cancel_at_period_end) AS ending,
       count(*) FILTER (WHERE status = 'canceled' AND canceled_at IS NULL)
         AS canceled_without_date
FROM subscriptions GROUP BY status
"""

MONTHLY_SUBSCRIPTION_FLOW_SQL = f"""
WITH s AS (SELECT {_MONTH.format(c='created')} AS month, count(*) AS n FROM subscriptions
           GROUP BY 1),
c AS (SELECT {_MONTH.format(c='canceled_at')} AS month, count(*) AS n FROM subscriptions
      WHERE status = 'canceled' AND canceled_at IS NOT NULL GROUP BY 1)
SELECT coalesce(s.month, c.month) AS month, coalesce(s.n, 0) AS started,
       coalesce(c.n, 0) AS canceled, coalesce(s.n, 0) - coalesce(c.n, 0) AS net
FROM s FULL JOIN c ON s.month = c.month
WHERE coalesce(s.month, c.month) IS NOT NULL
"""

# interval is read only from recurring text that is a single JSON object.
_INTERVAL = ("CASE WHEN json_valid(recurring) AND json_type(recurring) = 'OBJECT' "
             "THEN recurring ->> '$.interval' END")
_INTERVAL_COUNT = ("CASE WHEN json_valid(recurring) AND json_type(recurring) = 'OBJECT' "
                   "THEN TRY_CAST(recurring ->> '$.interval_count' AS BIGINT) END")

SUBSCRIPTION_PRICE_DETAILS_SQL = f"""
SELECT s.id, s.customer, s.status, s.quantity, s.price, p.currency, p.unit_amount, p.type,
       {_INTERVAL.replace('recurring', 'p.recurring')} AS interval, p.product,
       pr.name AS product_name
FROM subscriptions s LEFT JOIN prices p ON p.id = s.price
LEFT JOIN products pr ON pr.id = p.product
"""

PRICES_WITH_PRODUCTS_SQL = """
SELECT p.id, p.product, p.active, p.currency, p.unit_amount, p.recurring, p.type, p.created,
       pr.name AS product_name, pr.active AS product_active
FROM prices p LEFT JOIN products pr ON pr.id = p.product
"""

RECURRING_INTERVAL_SPLIT_SQL = f"""
SELECT type, {_INTERVAL} AS interval, {_INTERVAL_COUNT} AS interval_count,
       count(*) AS prices, count(*) FILTER (WHERE active) AS active,
       min(unit_amount) AS min_unit_amount, max(unit_amount) AS max_unit_amount
FROM prices GROUP BY 1, 2, 3
"""

INVOICE_AGING_SQL = """
WITH o AS (
  SELECT currency, amount_remaining,
         CASE WHEN due_date IS NULL THEN 'no_due_date'
              WHEN due_date >= 1798761600 THEN 'current'
              WHEN (1798761600 - due_date + 86399) // 86400 <= 30 THEN '1-30'
              WHEN (1798761600 - due_date + 86399) // 86400 <= 60 THEN '31-60'
              WHEN (1798761600 - due_date + 86399) // 86400 <= 90 THEN '61-90'
              ELSE '90+' END AS bucket
  FROM invoices WHERE status = 'open' AND amount_remaining > 0)
SELECT bucket, currency, count(*) AS invoices, CAST(sum(amount_remaining) AS BIGINT)
       AS amount_remaining
FROM o GROUP BY bucket, currency
"""

INVOICE_COLLECTION_BY_MONTH_SQL = f"""
SELECT {_MONTH.format(c='created')} AS month, currency, count(*) AS invoices,
       CAST(sum(amount_due) AS BIGINT) AS amount_due,
       CAST(sum(amount_paid) AS BIGINT) AS amount_paid,
       CAST(sum(amount_remaining) AS BIGINT) AS amount_remaining,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'void') AS void,
       count(*) FILTER (WHERE status = 'uncollectible') AS uncollectible,
       count(*) FILTER (WHERE status = 'draft') AS draft
FROM invoices GROUP BY 1, 2
"""

PAYMENT_INTENT_OUTCOMES_BY_MONTH_SQL = f"""
SELECT {_MONTH.format(c='created')} AS month, currency, status, count(*) AS intents,
       CAST(sum(amount) AS BIGINT) AS amount
FROM (SELECT DISTINCT * FROM payment_intents) GROUP BY 1, 2, 3
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT type, card.brand AS card_brand, count(*) AS methods,
       count(DISTINCT customer) AS customers,
       count(*) FILTER (WHERE customer IS NULL) AS detached
FROM payment_methods GROUP BY 1, 2
"""

CHARGE_FAILURE_CODES_SQL = f"""
SELECT failure_code, payment_method_details.type AS payment_method_type, count(*) AS failures,
       CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT customer) AS customers
FROM {_CHARGES} WHERE status = 'failed' GROUP BY 1, 2
"""

REFUND_RATE_BY_MONTH_SQL = f"""
WITH g AS (
  SELECT {_MONTH.format(c='created')} AS month, count(*) AS succeeded,
         count(*) FILTER (WHERE refunded) AS refunded,
         count(*) FILTER (WHERE NOT refunded AND amount_refunded > 0) AS partially_refunded
  FROM {_CHARGES} WHERE status = 'succeeded' GROUP BY 1)
SELECT month, succeeded, refunded, partially_refunded,
       CAST(CAST((2 * CAST(refunded AS HUGEINT) * 10000 + succeeded) // (2 * succeeded)
            AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS refund_rate
FROM g
"""

CHARGE_STATUS_BY_MONTH_SQL = f"""
SELECT {_MONTH.format(c='created')} AS month, currency, status, count(*) AS charges,
       CAST(sum(amount) AS BIGINT) AS amount
FROM {_CHARGES} GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_BY_VOLUME_SQL = f"""
WITH g AS (
  SELECT customer, count(*) AS succeeded_charges, CAST(sum(amount) AS BIGINT) AS gross_amount,
         CAST(sum(amount_refunded) AS BIGINT) AS refunded_amount
  FROM {_CHARGES} WHERE status = 'succeeded' AND customer IS NOT NULL GROUP BY customer
  ORDER BY succeeded_charges DESC, customer ASC LIMIT 100)
SELECT g.customer, c.email, c.name, g.succeeded_charges, g.gross_amount, g.refunded_amount
FROM g LEFT JOIN (SELECT DISTINCT id, email, name FROM customers) c ON c.id = g.customer
"""
