"""Exact money arithmetic and the processing-fee profile.

Amounts are integers in minor units. Reports divide by 100 and round half away from
zero, in decimals, never doubles:

* both operands of a division are cast to ``decimal(20,0)`` first, so the quotient is
  ``decimal(38,18)``: 18 places leave no room for a second rounding to move a 2-place
  result, for any realistic row count;
* a mean of money is ``sum ÷ (count × 100)`` in that form, not ``avg`` of a double;
* results are rounded once, at the end, with ``round`` (HALF_UP, i.e. away from zero)
  and cast to ``decimal(38,2)``;
* divisions are guarded, because ANSI mode raises on division by zero.

The fee profile is split into partial aggregates (:func:`fee_profile_aggs`) and a
final projection (:func:`fee_profile_columns`) so the same measures serve batch
reports and streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(20,0)"
MONEY = "decimal(38,2)"
SHARE = "decimal(38,1)"

# Column names of the fee profile, in report order.
PROFILE_COLUMNS = ("total_amount", "total_fees", "min_fee", "avg_fee", "max_fee",
                   "min_fee_pct", "avg_fee_pct", "max_fee_pct")


def minor_to_units(minor: Column) -> Column:
    """Integer minor units ÷ 100 as an exact ``decimal(38,2)``; NULL stays NULL."""
    return (minor.cast("decimal(36,0)") / F.lit(100)).cast(MONEY)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator ÷ denominator as ``decimal(38,18)``; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast(WIDE) / denominator.cast(WIDE))


def round_money(value: Column, places: int = 2) -> Column:
    """Round half away from zero and fix the scale of the result."""
    return F.round(value, places).cast(f"decimal(38,{places})")


def mean_units(total_minor: Column, count: Column) -> Column:
    """Mean of minor-unit values in units, exact, rounded to 2 places; NULL when count is 0."""
    return round_money(exact_ratio(total_minor, count * F.lit(100)))


def fee_rate(fee: Column, amount: Column) -> Column:
    """Per-row fee rate in percent, fee ÷ amount × 100, only where amount > 0."""
    return F.when(amount > 0, exact_ratio(fee * F.lit(100), amount))


def share_pct(part: Column, total: Column, places: int = 1) -> Column:
    """part ÷ total × 100 rounded to ``places``; NULL when total is 0 or NULL."""
    return round_money(exact_ratio(part * F.lit(100), total), places)


def fee_profile_aggs(amount: Column, fee: Column) -> list[Column]:
    """Partial aggregates behind the fee profile.

    Every measure is algebraic (sum, count, min, max), so Spark computes it map-side
    before the shuffle and a hot group costs no more than a cold one.
    """
    rate = fee_rate(fee, amount)
    return [
        F.sum(amount).alias("_sum_amount"),
        F.sum(fee).alias("_sum_fee"),
        F.count(fee).alias("_n_fee"),
        F.min(fee).alias("_min_fee"),
        F.max(fee).alias("_max_fee"),
        F.sum(rate).alias("_sum_rate"),
        F.count(rate).alias("_n_rate"),
        F.min(rate).alias("_min_rate"),
        F.max(rate).alias("_max_rate"),
    ]


def fee_profile_columns() -> list[Column]:
    """Final profile columns from :func:`fee_profile_aggs`, rounded to 2 places."""
    return [
        minor_to_units(F.col("_sum_amount")).alias("total_amount"),
        minor_to_units(F.col("_sum_fee")).alias("total_fees"),
        minor_to_units(F.col("_min_fee")).alias("min_fee"),
        mean_units(F.col("_sum_fee"), F.col("_n_fee")).alias("avg_fee"),
        minor_to_units(F.col("_max_fee")).alias("max_fee"),
        round_money(F.col("_min_rate")).alias("min_fee_pct"),
        round_money(F.when(F.col("_n_rate") > 0,
                           F.col("_sum_rate") / F.col("_n_rate").cast(WIDE))).alias("avg_fee_pct"),
        round_money(F.col("_max_rate")).alias("max_fee_pct"),
    ]
