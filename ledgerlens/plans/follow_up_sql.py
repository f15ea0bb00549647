"""Reference SQL for the follow-up reports, for DuckDB over the raw tables."""

from __future__ import annotations

FAILED_PAYMENT_RECOVERY_SQL = """
WITH c AS (SELECT DISTINCT id, customer, amount, currency, created, status, failure_code FROM charges
           WHERE status IN ('failed', 'succeeded') AND customer IS NOT NULL AND amount > 0),
s AS (SELECT *, CASE WHEN lag(status) OVER w = 'failed' AND created - lag(created) OVER w <= 1209600
                     THEN 0 ELSE 1 END AS begins
      FROM c WINDOW w AS (PARTITION BY customer, amount, currency ORDER BY created, id)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY customer, amount, currency ORDER BY created, id) AS payment FROM s),
p AS (SELECT currency, amount, count(*) AS attempts, first(status ORDER BY created, id) AS first_status,
             last(status ORDER BY created, id) AS last_status,
             arg_min(struct_pack(code := failure_code), (created, id)).code AS failure_code
      FROM n GROUP BY customer, amount, currency, payment)
SELECT failure_code, currency, count(*) AS payments, sum(attempts) AS attempts, sum(amount) AS amount,
       count(*) FILTER (last_status = 'succeeded') AS recovered,
       coalesce(sum(amount) FILTER (last_status = 'succeeded'), 0) AS recovered_amount
FROM p WHERE first_status = 'failed' GROUP BY failure_code, currency
"""

RENEWALS_AT_RISK_SQL = """
WITH s AS (SELECT *, year(to_timestamp(current_period_end) AT TIME ZONE 'UTC') * 12
                     + month(to_timestamp(current_period_end) AT TIME ZONE 'UTC') AS renewal
           FROM subscriptions
           WHERE status IN ('active', 'trialing', 'past_due') AND NOT cancel_at_period_end),
m AS (SELECT customer, type, card.exp_year * 12 + card.exp_month AS expiry FROM payment_methods)
SELECT s.id, s.customer, s.current_period_end,
       CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.customer = s.customer) THEN 'expired' ELSE 'no_method' END AS reason,
       (l.latest - 1) // 12 AS last_exp_year, (l.latest - 1) % 12 + 1 AS last_exp_month,
       p.currency, p.unit_amount * s.quantity AS amount
FROM s LEFT JOIN prices p ON p.id = s.price
LEFT JOIN (SELECT customer, max(expiry) AS latest FROM m GROUP BY customer) l ON l.customer = s.customer
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.customer = s.customer
                  AND (m.type <> 'card' OR m.expiry IS NULL OR m.expiry >= s.renewal))
"""

UNUSUAL_FEES_SQL = """
WITH c AS (SELECT DISTINCT id, amount, currency, payment_method_details AS d FROM charges WHERE status = 'succeeded'),
t AS (SELECT DISTINCT id, source, fee, currency FROM balance_transactions WHERE type = 'charge' AND fee IS NOT NULL),
j AS (SELECT t.id AS ledger_id, c.id AS charge_id, coalesce(c.d.type, 'unknown') AS payment_method,
             c.d.card.country AS country, c.d.card.brand AS brand, t.currency, c.amount, t.fee
      FROM c JOIN t ON t.source = c.id AND t.currency = c.currency WHERE c.amount > 0),
q AS (SELECT ledger_id, charge_id, payment_method,
             CASE WHEN payment_method <> 'card' THEN 'n/a' WHEN country IS NULL THEN 'unknown'
                  WHEN country = upper(left(currency, 2)) THEN 'domestic' ELSE 'international' END AS card_origin,
             CASE WHEN payment_method <> 'card' THEN 'n/a' ELSE coalesce(brand, 'unknown') END AS card_brand,
             currency, amount, fee FROM j),
f AS (SELECT payment_method, card_origin, card_brand, currency, regr_slope(fee, amount) AS slope,
             regr_intercept(fee, amount) AS base
      FROM q GROUP BY ALL HAVING min(amount) < max(amount)),
e AS (SELECT q.*, base + slope * amount AS expected_fee, fee - (base + slope * amount) AS difference
      FROM q JOIN f USING (payment_method, card_origin, card_brand, currency)),
w AS (SELECT *, sqrt(avg(difference * difference) OVER (
        PARTITION BY payment_method, card_origin, card_brand, currency)) AS spread FROM e)
SELECT ledger_id, charge_id, payment_method, card_origin, card_brand, currency, amount, fee, expected_fee, difference
FROM w WHERE abs(difference) > 3 * spread AND abs(difference) >= 1
"""
