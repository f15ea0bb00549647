"""Reference SQL for the reports through time and on settlements, for DuckDB over the raw
tables."""

from __future__ import annotations

CHARGE_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT id, created AS valid_from, 0 AS change, amount, amount_refunded, currency, status, refunded
  FROM charges
  UNION ALL
  SELECT id, updated, 1, amount, amount_refunded, currency, status, refunded
  FROM (SELECT DISTINCT * FROM charge_updates))
SELECT id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       amount, amount_refunded, currency, status, refunded
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from, change)
"""

SUSPECTED_DOUBLE_CHARGES_SQL = """
WITH c AS (SELECT DISTINCT id, customer, amount, currency, created, refunded FROM charges
           WHERE status = 'succeeded' AND customer IS NOT NULL AND amount > 0),
n AS (SELECT *, lag(id) OVER w AS earlier_id, created - lag(created) OVER w AS seconds_apart,
             lag(refunded) OVER w AS earlier_refunded
      FROM c WINDOW w AS (PARTITION BY customer, amount, currency ORDER BY created, id))
SELECT id, earlier_id, customer, amount, currency, seconds_apart, refunded OR earlier_refunded AS refunded
FROM n WHERE seconds_apart <= 86400
"""

MONTHLY_RECURRING_REVENUE_SQL = """
WITH p AS (
  SELECT id, currency, unit_amount, recurring ->> '$.interval' AS interval,
         CASE WHEN json_type(recurring, '$.interval_count') IN ('BIGINT', 'UBIGINT')
              THEN CAST(recurring ->> '$.interval_count' AS BIGINT) END AS intervals
  FROM prices WHERE json_valid(recurring) AND unit_amount IS NOT NULL),
s AS (
  SELECT s.*, p.currency, s.quantity * p.unit_amount / (p.intervals * CASE p.interval
           WHEN 'year' THEN 12.0::DOUBLE WHEN 'month' THEN 1.0::DOUBLE
           WHEN 'week' THEN 12.0::DOUBLE / 52 ELSE 12.0::DOUBLE / 365 END) AS value
  FROM subscriptions s JOIN p ON p.id = s.price
  WHERE p.interval IN ('year', 'month', 'week', 'day') AND p.intervals > 0
    AND s.status NOT IN ('trialing', 'incomplete', 'incomplete_expired')
    AND (s.status <> 'canceled' OR s.canceled_at IS NOT NULL)),
m AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS month)
SELECT strftime(m.month, '%Y-%m') AS month, s.currency, count(*) AS subscriptions, sum(s.value) AS mrr
FROM s JOIN m ON s.created < epoch(m.month + INTERVAL 1 MONTH)
  AND (s.status <> 'canceled' OR s.canceled_at >= epoch(m.month + INTERVAL 1 MONTH))
GROUP BY 1, 2
"""

DAILY_AVAILABLE_BALANCE_SQL = """
WITH d AS (
  SELECT currency, CAST(make_timestamp(available_on * 1000000) AS DATE) AS day, CAST(sum(net) AS BIGINT) AS change
  FROM (SELECT DISTINCT id, currency, available_on, net FROM balance_transactions WHERE net IS NOT NULL)
  GROUP BY 1, 2)
SELECT currency, day, change,
       CAST(sum(change) OVER (PARTITION BY currency ORDER BY day) AS BIGINT) AS balance
FROM d
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT customer, date_trunc('month', make_timestamp(created * 1000000)) AS month FROM charges
           WHERE status = 'succeeded' AND customer IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY customer) AS first FROM c),
n AS (SELECT first, count(DISTINCT customer) AS customers FROM f GROUP BY 1)
SELECT strftime(f.first, '%Y-%m') AS cohort, CAST(date_diff('month', f.first, month) AS INT) AS months_since,
       any_value(n.customers) AS cohort_customers, count(*) AS active_customers,
       CAST(((count(*) * 20000 + any_value(n.customers)) // (2 * any_value(n.customers))) / 10000
            AS DECIMAL(38,4)) AS retention
FROM f JOIN n ON n.first = f.first GROUP BY f.first, month
"""

REFUND_LAG_SQL = """
WITH l AS (SELECT DISTINCT id, source, created FROM balance_transactions
           WHERE type = 'refund' AND created IS NOT NULL),
r AS (SELECT DISTINCT id, charge FROM refunds),
c AS (SELECT DISTINCT id, created, coalesce(payment_method_details.type, 'unknown') AS payment_method FROM charges),
d AS (SELECT payment_method, CAST(floor((l.created - c.created) / 86400) AS BIGINT) AS days
      FROM l JOIN r ON r.id = l.source JOIN c ON c.id = r.charge),
s AS (SELECT payment_method, list(days ORDER BY days) AS v, count(*) AS n, CAST(sum(days) AS BIGINT) AS total
      FROM d GROUP BY 1)
SELECT payment_method, n AS refunds, v[1] AS min_days,
       CAST(sign(total) * ((abs(total) * 200 + n) // (2 * n)) / 100 AS DECIMAL(38,2)) AS avg_days,
       v[(n * 50 + 99) // 100] AS p50_days, v[(n * 90 + 99) // 100] AS p90_days,
       v[(n * 99 + 99) // 100] AS p99_days, v[n] AS max_days
FROM s
"""

PAYOUT_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT id, type, source, currency, amount, net FROM balance_transactions),
o AS (SELECT source AS payout, currency, -sum(amount) AS paid_out FROM l WHERE type = 'payout' GROUP BY 1, 2),
i AS (SELECT p.payout, l.currency, count(*) AS items, count(*) - count(l.net) AS items_without_net,
             coalesce(sum(l.net), 0) AS settled_net
      FROM (SELECT DISTINCT * FROM payout_items) p LEFT JOIN l ON l.id = p.balance_transaction GROUP BY 1, 2)
SELECT coalesce(o.payout, i.payout) AS payout, coalesce(o.currency, i.currency) AS currency,
       CAST(coalesce(paid_out, 0) AS BIGINT) AS paid_out, coalesce(items, 0) AS items,
       coalesce(items_without_net, 0) AS items_without_net, CAST(coalesce(settled_net, 0) AS BIGINT) AS settled_net,
       CAST(coalesce(paid_out, 0) - coalesce(settled_net, 0) AS BIGINT) AS unexplained
FROM o FULL JOIN i ON o.payout IS NOT DISTINCT FROM i.payout AND o.currency IS NOT DISTINCT FROM i.currency
"""
