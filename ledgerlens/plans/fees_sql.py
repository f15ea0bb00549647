"""Reference SQL for the fee reports, for DuckDB over the raw tables (views named after
the tables). Used by the tests as an independent statement of each report.

DuckDB divides decimals in floating point, so every rounded value is computed in
integers instead: ``n ÷ d`` rounded half away from zero is ``(2n + d) div 2d`` for
n >= 0 (mirrored for n < 0). Amounts are cents; a rate rounded to 2 places is
``round(10000·fee ÷ amount)`` hundredths of a percent; the mean rate sums per-row rates
held to 18 places (as integers scaled by 10^18) and rounds the mean once.
"""

from __future__ import annotations


def _r(n: str, d: str) -> str:
    """n ÷ d rounded half away from zero, as a HUGEINT; d must be positive."""
    n, d = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    return (f"(CASE WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) "
            f"ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END)")


def _cents(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


def _tenths(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1))"


def _share(part: str, total: str) -> str:
    """part ÷ total × 100 to 1 place; NULL when total is 0 or NULL."""
    rounded = _r(f"1000 * CAST({part} AS HUGEINT) * sign({total})", f"abs({total})")
    return f"CASE WHEN {total} IS NULL OR {total} = 0 THEN NULL ELSE {_tenths(rounded)} END"


_E20 = "CAST('100000000000000000000' AS HUGEINT)"
_E16 = "CAST('10000000000000000' AS HUGEINT)"

# Per-row rates of a row with amount ``a`` and fee ``f``.
RATES = (f"CASE WHEN a > 0 THEN {_r('10000 * CAST(f AS HUGEINT)', 'a')} END AS r2, "
         f"CASE WHEN a > 0 THEN {_r(f'CAST(f AS HUGEINT) * {_E20}', 'a')} END AS r18")

# The fee profile over rows carrying a, f, r2 and r18.
PROFILE = ", ".join([
    f"{_cents('sum(a)')} AS total_amount",
    f"{_cents('sum(f)')} AS total_fees",
    f"{_cents('min(f)')} AS min_fee",
    f"CASE WHEN count(f) > 0 THEN {_cents(_r('sum(f)', 'count(f)'))} END AS avg_fee",
    f"{_cents('max(f)')} AS max_fee",
    f"{_cents('min(r2)')} AS min_fee_pct",
    f"CASE WHEN count(r18) > 0 THEN {_cents(_r('sum(r18)', f'count(r18) * {_E16}'))} END "
    "AS avg_fee_pct",
    f"{_cents('max(r2)')} AS max_fee_pct",
])

_MONTH = "strftime(make_timestamp(CAST({c} AS BIGINT) * 1000000), '%Y-%m')"
_LEDGER = "(SELECT DISTINCT * FROM balance_transactions)"
_CHARGES = "(SELECT DISTINCT * FROM charges)"

# Matched pairs: ledger charge rows joined to succeeded charges by source = id.
_PAIRS = f"""pairs AS (
  SELECT c.id AS charge_id, c.customer, c.currency AS charge_currency,
         c.payment_method_details AS pmd, c.amount AS a, t.fee AS f, t.amount AS txn_amount,
         t.currency AS txn_currency, t.created AS txn_created, t.exchange_rate
  FROM {_LEDGER} t JOIN {_CHARGES} c ON t.source = c.id
  WHERE t.type = 'charge' AND c.status = 'succeeded')"""

_ORIGIN = ("CASE WHEN pmd.card.country IS NULL THEN 'unknown' "
           "WHEN pmd.card.country = upper(left(txn_currency, 2)) THEN 'domestic' "
           "ELSE 'international (' || pmd.card.country || ')' END")

FEE_SUMMARY_SQL = f"""
WITH p AS (SELECT amount AS a, fee AS f, {RATES} FROM {_LEDGER} t
           WHERE type = 'charge' AND amount > 0)
SELECT count(*) AS transactions, {PROFILE} FROM p
"""

MONTHLY_FEES_SQL = f"""
WITH p AS (SELECT {_MONTH.format(c='created')} AS month, amount AS a, fee AS f, {RATES}
           FROM {_LEDGER} t WHERE type = 'charge')
SELECT month, count(*) AS txns, {PROFILE} FROM p GROUP BY month
ORDER BY month DESC NULLS FIRST
"""

FEE_SUMMARY_BY_CURRENCY_SQL = f"""
WITH p AS (SELECT currency, amount AS a, fee AS f, {RATES} FROM {_LEDGER} t
           WHERE type = 'charge' AND amount > 0)
SELECT currency, count(*) AS transactions, {PROFILE} FROM p GROUP BY currency
ORDER BY currency
"""

MONTHLY_FEES_BY_CURRENCY_SQL = f"""
WITH p AS (SELECT {_MONTH.format(c='created')} AS month, currency, amount AS a, fee AS f,
                  {RATES}
           FROM {_LEDGER} t WHERE type = 'charge')
SELECT month, currency, count(*) AS txns, {PROFILE} FROM p GROUP BY month, currency
"""

PAYMENT_METHOD_SPLIT_SQL = f"""
WITH {_PAIRS},
p AS (SELECT pmd.type AS method, a, f, {RATES} FROM pairs),
g AS (SELECT method, count(*) AS charges, {PROFILE} FROM p GROUP BY method)
SELECT coalesce(method, 'unknown') AS payment_method, charges, total_amount, total_fees,
       min_fee, avg_fee, max_fee, min_fee_pct, avg_fee_pct, max_fee_pct
FROM g ORDER BY total_amount DESC NULLS FIRST
"""

CARD_TYPE_SPLIT_SQL = f"""
WITH p AS (SELECT coalesce(payment_method_details.card.brand, 'unknown') AS card_brand,
                  coalesce(payment_method_details.card.funding, '') AS funding, amount
           FROM {_CHARGES} c
           WHERE status = 'succeeded' AND payment_method_details.type = 'card'),
g AS (SELECT card_brand, funding, count(*) AS charge_count, sum(amount) AS s,
             count(amount) AS n FROM p GROUP BY card_brand, funding)
SELECT card_brand, funding, charge_count, {_cents('s')} AS total_amount,
       CASE WHEN n > 0 THEN {_cents(_r('s', 'n'))} END AS avg_amount,
       {_share('s', '(sum(s) OVER ())')} AS pct_of_volume
FROM g ORDER BY total_amount DESC NULLS FIRST
"""

FEES_BY_CARD_TYPE_SQL = f"""
WITH {_PAIRS},
p AS (SELECT coalesce(pmd.card.brand, 'unknown') AS card_brand,
             coalesce(pmd.card.funding, '') AS funding, a, f, {RATES}
      FROM pairs WHERE pmd.type = 'card')
SELECT card_brand, funding, count(*) AS charges, {PROFILE} FROM p
GROUP BY card_brand, funding ORDER BY total_fees DESC NULLS FIRST
"""

CARD_ORIGIN_FEES_SQL = f"""
WITH {_PAIRS},
p AS (SELECT {_ORIGIN} AS card_origin, a, f, {RATES} FROM pairs WHERE pmd.type = 'card')
SELECT card_origin, count(*) AS charges, {PROFILE} FROM p GROUP BY card_origin
ORDER BY total_fees DESC NULLS FIRST
"""

MONTHLY_PAYMENT_METHOD_FEES_SQL = f"""
WITH {_PAIRS},
p AS (SELECT {_MONTH.format(c='txn_created')} AS month,
             coalesce(pmd.type, 'unknown') AS payment_method, a, f, {RATES} FROM pairs)
SELECT month, payment_method, count(*) AS charges, {PROFILE} FROM p
GROUP BY month, payment_method
"""

MONTHLY_CARD_ORIGIN_FEES_SQL = f"""
WITH {_PAIRS},
p AS (SELECT {_MONTH.format(c='txn_created')} AS month, {_ORIGIN} AS card_origin, a, f,
             {RATES}
      FROM pairs WHERE pmd.type = 'card')
SELECT month, card_origin, count(*) AS charges, {PROFILE} FROM p GROUP BY month, card_origin
"""

CUSTOMER_FEE_PROFILE_SQL = f"""
WITH {_PAIRS},
p AS (SELECT customer, a, f, {RATES} FROM pairs)
SELECT customer, count(*) AS charges, {_cents('sum(a)')} AS total_amount,
       {_cents('sum(f)')} AS total_fees,
       CASE WHEN count(r18) > 0 THEN {_cents(_r('sum(r18)', f'count(r18) * {_E16}'))} END
         AS avg_fee_pct
FROM p GROUP BY customer
"""

CONVERTED_SETTLEMENTS_SQL = f"""
WITH {_PAIRS}
SELECT {_MONTH.format(c='txn_created')} AS month, charge_currency,
       txn_currency AS settlement_currency, count(*) AS pairs,
       CAST(sum(a) AS BIGINT) AS charge_amount, CAST(sum(txn_amount) AS BIGINT) AS settled_amount,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM pairs WHERE txn_currency <> charge_currency
GROUP BY 1, 2, 3
"""

_ELEMENTS = f"""e AS (
  SELECT created, unnest(fee_details) AS el FROM {_LEDGER} t WHERE type = 'charge')"""

FEE_COMPONENTS_SQL = f"""
WITH {_ELEMENTS},
g AS (SELECT el.description AS fee_component, count(*) AS occurrences,
             sum(el.amount) AS s, count(el.amount) AS n, min(el.amount) AS lo,
             max(el.amount) AS hi
      FROM e GROUP BY el.description)
SELECT fee_component, occurrences, {_cents('s')} AS total_amount,
       CASE WHEN n > 0 THEN {_cents(_r('s', 'n'))} END AS avg_amount,
       {_cents('lo')} AS min_amount, {_cents('hi')} AS max_amount,
       {_share('s', '(sum(s) OVER ())')} AS pct_of_total_fees
FROM g ORDER BY total_amount DESC NULLS FIRST
"""

FEE_COMPONENTS_BY_MONTH_SQL = f"""
WITH {_ELEMENTS},
g AS (SELECT {_MONTH.format(c='created')} AS month, el.description AS fee_component,
             count(*) AS occurrences, sum(el.amount) AS s
      FROM e GROUP BY 1, 2)
SELECT month, fee_component, occurrences, {_cents('s')} AS total_amount,
       {_share('s', '(sum(s) OVER (PARTITION BY month))')} AS pct_of_month
FROM g
"""

LEDGER_BY_TYPE_SQL = f"""
SELECT type, count(*) AS count, {_cents('sum(amount)')} AS total_amount,
       {_cents('sum(fee)')} AS total_fees, {_cents('sum(net)')} AS total_net,
       CASE WHEN count(fee) > 0 THEN {_cents(_r('sum(fee)', 'count(fee)'))} END AS avg_fee
FROM {_LEDGER} t GROUP BY type ORDER BY total_fees DESC NULLS FIRST
"""

DAILY_LEDGER_BY_TYPE_SQL = f"""
SELECT CAST(make_timestamp(CAST(created AS BIGINT) * 1000000) AS DATE) AS day, type, currency,
       count(*) AS count, {_cents('sum(amount)')} AS total_amount,
       {_cents('sum(fee)')} AS total_fees, {_cents('sum(net)')} AS total_net
FROM {_LEDGER} t GROUP BY 1, 2, 3
"""

FEE_COMPONENTS_BY_CURRENCY_SQL = f"""
WITH e AS (SELECT currency, unnest(fee_details) AS el FROM {_LEDGER} t WHERE type = 'charge'),
g AS (SELECT currency, el.description AS fee_component, count(*) AS occurrences,
             sum(el.amount) AS s
      FROM e GROUP BY 1, 2)
SELECT currency, fee_component, occurrences, {_cents('s')} AS total_amount,
       {_share('s', '(sum(s) OVER (PARTITION BY currency))')} AS pct_of_currency
FROM g
"""

_OTHER_TYPES_AMOUNT = ("sum(amount) FILTER (WHERE type IS NULL "
                       "OR type NOT IN ('charge', 'refund', 'payout'))")

MONTHLY_NET_SETTLEMENT_SQL = f"""
SELECT {_MONTH.format(c='created')} AS month, currency, count(*) AS transactions,
       {_cents("sum(amount) FILTER (WHERE type = 'charge')")} AS charge_amount,
       {_cents("sum(amount) FILTER (WHERE type = 'refund')")} AS refund_amount,
       {_cents("sum(amount) FILTER (WHERE type = 'payout')")} AS payout_amount,
       {_cents(_OTHER_TYPES_AMOUNT)} AS other_amount,
       {_cents('sum(fee)')} AS total_fees, {_cents('sum(net)')} AS total_net
FROM {_LEDGER} t GROUP BY 1, 2
"""
