"""Processing-fee reports.

Every report takes DataFrames with the columns of the billing tables and returns a
lazy DataFrame. Verbatim repeated rows count once. Money is exact decimal; see
:mod:`ledgerlens.functions.money` for the rounding rules.

Several behaviours are kept on purpose because the reports are defined that way,
even where they are debatable as accounting:

* currencies are summed together and always divided by 100 (use the ``_by_currency``
  reports for single-currency totals);
* matched-pair reports take the amount from the charge and the fee from the ledger row,
  and a charge with two ledger charge rows is counted twice;
* the summary drops amounts <= 0 while the monthly report keeps them;
* ``payment_method_split`` groups by the raw method type and labels NULL 'unknown'
  afterwards, so two 'unknown' rows can appear; the other reports default first;
* a card is 'domestic' when its country equals the first two letters of the ledger
  currency upper-cased ('eur' gives 'EU', so euro-settled cards are international).

Descending sorts put NULL first and break ties by the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cards
from ledgerlens.functions.calendar import utc_day, utc_month
from ledgerlens.functions.money import (
    PROFILE_COLUMNS, fee_profile_aggs, fee_profile_columns, mean_units, minor_to_units,
    share_pct)
from ledgerlens.operators.dedup import one_per_key
from ledgerlens.operators.matching import matched_pairs


def ledger_charges(ledger: DataFrame, *cols: str) -> DataFrame:
    """Ledger rows of type 'charge', one per id, projected to ``cols``."""
    return one_per_key(ledger.where(F.col("type") == "charge").select("id", *cols), "id")


def _profile(df: DataFrame, keys: list[str], count_name: str, amount: str,
             fee: str) -> DataFrame:
    """Group ``df`` by the ``keys`` columns and compute a count plus the fee profile."""
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(F.count(F.lit(1)).alias(count_name),
                      *fee_profile_aggs(F.col(amount), F.col(fee)))
    return agg.select(*keys, count_name, *fee_profile_columns())


def _desc(col: str, *ties: str) -> list:
    return [F.col(col).desc_nulls_first(), *[F.col(t).asc_nulls_first() for t in ties]]


def fee_summary(ledger: DataFrame) -> DataFrame:
    """Overall fee profile of ledger charges with amount > 0; always exactly one row."""
    rows = ledger_charges(ledger, "amount", "fee").where(F.col("amount") > 0)
    return _profile(rows, [], "transactions", "amount", "fee")


def monthly_fees(ledger: DataFrame) -> DataFrame:
    """Fee profile of ledger charges of any amount per UTC month of ``created``,
    newest month first with the NULL month on top."""
    rows = ledger_charges(ledger, "amount", "fee", "created").withColumn(
        "month", utc_month(F.col("created")))
    return _profile(rows, ["month"], "txns", "amount", "fee").orderBy(_desc("month"))


def fee_summary_by_currency(ledger: DataFrame) -> DataFrame:
    """Fee profile of positive ledger charges per settlement currency, currency ascending."""
    rows = ledger_charges(ledger, "amount", "fee", "currency").where(F.col("amount") > 0)
    return (_profile(rows, ["currency"], "transactions", "amount", "fee")
            .orderBy(F.col("currency").asc_nulls_first()))


def monthly_fees_by_currency(ledger: DataFrame) -> DataFrame:
    """Fee profile of ledger charges per UTC month and settlement currency."""
    rows = ledger_charges(ledger, "amount", "fee", "created", "currency").withColumn(
        "month", utc_month(F.col("created")))
    return (_profile(rows, ["month", "currency"], "txns", "amount", "fee")
            .orderBy(F.col("month").desc_nulls_first(), F.col("currency").asc_nulls_first()))


def payment_method_split(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fee profile of matched pairs per raw payment method type; NULL labelled 'unknown'
    after grouping, so it can stand beside a literal 'unknown' group."""
    pairs = matched_pairs(charges, ledger, ("amount", "method"), ("fee",)).withColumn("_method", F.col("charge_method"))
    out = _profile(pairs, ["_method"], "charges", "charge_amount", "txn_fee")
    out = out.orderBy(_desc("total_amount", "_method"))
    return out.select(F.coalesce(F.col("_method"), F.lit(cards.UNKNOWN)).alias("payment_method"),
                      "charges", *PROFILE_COLUMNS)


def card_type_split(charges: DataFrame) -> DataFrame:
    """Volume of succeeded card charges per card brand and funding, with each group's
    share of the total volume (no ledger join)."""
    rows = one_per_key(
        charges.where((F.col("status") == "succeeded") & cards.is_card())
        .select("id", "amount", cards.card_brand_or_unknown().alias("card_brand"),
                cards.funding_or_blank().alias("funding")), "id")
    grouped = rows.groupBy("card_brand", "funding").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"))
    total = F.sum("_sum").over(Window.partitionBy())
    return grouped.select(
        "card_brand", "funding", "charge_count",
        minor_to_units(F.col("_sum")).alias("total_amount"),
        mean_units(F.col("_sum"), F.col("_n")).alias("avg_amount"),
        share_pct(F.col("_sum"), total).alias("pct_of_volume"),
    ).orderBy(_desc("total_amount", "card_brand", "funding"))


def fees_by_card_type(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fee profile of matched card pairs per card brand and funding."""
    pairs = matched_pairs(
        charges, ledger, ("amount", "method", "brand", "funding"), ("fee",)).where(F.col("charge_method") == "card")
    pairs = pairs.select(
        F.coalesce(F.col("charge_brand"), F.lit(cards.UNKNOWN)).alias("card_brand"),
        F.coalesce(F.col("charge_funding"), F.lit("")).alias("funding"),
        "charge_amount", "txn_fee")
    return (_profile(pairs, ["card_brand", "funding"], "charges", "charge_amount", "txn_fee")
            .orderBy(_desc("total_fees", "card_brand", "funding")))


def _origin_pairs(charges: DataFrame, ledger: DataFrame, with_country: bool = True,
                  ledger_fields: tuple[str, ...] = ()) -> DataFrame:
    pairs = matched_pairs(
        charges, ledger, ("amount", "method", "country"), ("fee", "currency", *ledger_fields)).where(F.col("charge_method") == "card")
    return pairs.withColumn("card_origin", cards.card_origin(
        F.col("charge_country"), F.col("txn_currency"), with_country))


def card_origin_fees(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fee profile of matched card pairs split into domestic, international by country
    and unknown origin."""
    pairs = _origin_pairs(charges, ledger)
    return (_profile(pairs, ["card_origin"], "charges", "charge_amount", "txn_fee")
            .orderBy(_desc("total_fees", "card_origin")))


def monthly_payment_method_fees(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fee profile of matched pairs per UTC month of the ledger row and payment method
    ('unknown' for NULL, defaulted before grouping)."""
    pairs = matched_pairs(
        charges, ledger, ("amount", "method"), ("fee", "created")).select(
        utc_month(F.col("txn_created")).alias("month"),
        F.coalesce(F.col("charge_method"), F.lit(cards.UNKNOWN)).alias("payment_method"),
        "charge_amount", "txn_fee")
    return (_profile(pairs, ["month", "payment_method"], "charges", "charge_amount", "txn_fee")
            .orderBy(F.col("month").desc_nulls_first(), "payment_method"))


def monthly_card_origin_fees(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fee profile of matched card pairs per UTC month of the ledger row and card origin."""
    pairs = _origin_pairs(charges, ledger, ledger_fields=("created",)).withColumn(
        "month", utc_month(F.col("txn_created")))
    return (_profile(pairs, ["month", "card_origin"], "charges", "charge_amount", "txn_fee")
            .orderBy(F.col("month").desc_nulls_first(), "card_origin"))


def customer_fee_profile(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fees paid per charge customer on matched pairs (NULL customer is one group).

    The marketplace settlement account can hold a large share of all charges; the
    measures are algebraic, so its rows are pre-aggregated in every task before the
    shuffle and its group costs one row per task, not one task for all its rows. One
    row per customer grows with the data, so the result is left unsorted.
    """
    pairs = matched_pairs(charges, ledger, ("customer", "amount"), ("fee",))
    agg = pairs.groupBy(F.col("charge_customer").alias("customer")).agg(
        F.count(F.lit(1)).alias("charges"),
        *fee_profile_aggs(F.col("charge_amount"), F.col("txn_fee")))
    prof = dict(zip(PROFILE_COLUMNS, fee_profile_columns()))
    return agg.select("customer", "charges", prof["total_amount"], prof["total_fees"],
                      prof["avg_fee_pct"])


def converted_settlements(charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Matched pairs settled in a currency other than the charge's, per UTC month of the
    ledger row, charge currency and settlement currency, with the exchange-rate range."""
    pairs = matched_pairs(charges, ledger, ("amount", "currency"),
                          ("amount", "currency", "created", "exchange_rate")).where(
        F.col("txn_currency") != F.col("charge_currency"))
    return pairs.groupBy(
        utc_month(F.col("txn_created")).alias("month"),
        F.col("charge_currency"), F.col("txn_currency").alias("settlement_currency"),
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("charge_amount").alias("charge_amount"),
        F.sum("txn_amount").alias("settled_amount"),
        F.min("txn_exchange_rate").alias("min_rate"),
        F.max("txn_exchange_rate").alias("max_rate"),
    ).orderBy(F.col("month").desc_nulls_first(), "charge_currency", "settlement_currency")


def _fee_elements(ledger: DataFrame, *cols: str) -> DataFrame:
    """One row per fee_details element of each ledger charge; NULL or empty arrays give none.

    The ledger is deduplicated before exploding, and ``explode`` is a generator with no
    shuffle of its own.
    """
    rows = ledger_charges(ledger, "fee_details", *cols)
    return rows.select(*cols, F.explode("fee_details").alias("e")).select(
        *cols, F.col("e.description").alias("fee_component"),
        F.col("e.amount").alias("amount"))


def fee_components(ledger: DataFrame) -> DataFrame:
    """Totals and shares of each fee component named in the ledger charges' fee details.

    Components group by their description exactly as stored; the share is of the sum of
    all components, not of the ledger fee column.
    """
    grouped = _fee_elements(ledger).groupBy("fee_component").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"),
        F.min("amount").alias("_min"), F.max("amount").alias("_max"))
    total = F.sum("_sum").over(Window.partitionBy())
    return grouped.select(
        "fee_component", "occurrences",
        minor_to_units(F.col("_sum")).alias("total_amount"),
        mean_units(F.col("_sum"), F.col("_n")).alias("avg_amount"),
        minor_to_units(F.col("_min")).alias("min_amount"),
        minor_to_units(F.col("_max")).alias("max_amount"),
        share_pct(F.col("_sum"), total).alias("pct_of_total_fees"),
    ).orderBy(_desc("total_amount", "fee_component"))


def fee_components_by_month(ledger: DataFrame) -> DataFrame:
    """Fee component totals per UTC month, with each component's share of its month."""
    elements = _fee_elements(ledger, "created").withColumn("month", utc_month(F.col("created")))
    grouped = elements.groupBy("month", "fee_component").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("amount").alias("_sum"))
    month_total = F.sum("_sum").over(Window.partitionBy("month"))
    return grouped.select(
        "month", "fee_component", "occurrences",
        minor_to_units(F.col("_sum")).alias("total_amount"),
        share_pct(F.col("_sum"), month_total).alias("pct_of_month"),
    ).orderBy(F.col("month").desc_nulls_first(), F.col("total_amount").desc_nulls_first(),
              "fee_component")


def ledger_by_type(ledger: DataFrame) -> DataFrame:
    """Count, volume, fees and net of every ledger row per type; net is summed as stored."""
    rows = one_per_key(ledger.select("id", "type", "amount", "fee", "net"), "id")
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("count"),
        minor_to_units(F.sum("amount")).alias("total_amount"),
        minor_to_units(F.sum("fee")).alias("total_fees"),
        minor_to_units(F.sum("net")).alias("total_net"),
        mean_units(F.sum("fee"), F.count("fee")).alias("avg_fee"),
    ).orderBy(_desc("total_fees", "type"))


def daily_ledger_by_type(ledger: DataFrame) -> DataFrame:
    """Daily count, volume, fees and net of ledger rows per type and currency (UTC day)."""
    rows = one_per_key(
        ledger.select("id", "type", "currency", "amount", "fee", "net", "created"), "id")
    return rows.groupBy(utc_day(F.col("created")).alias("day"), "type", "currency").agg(
        F.count(F.lit(1)).alias("count"),
        minor_to_units(F.sum("amount")).alias("total_amount"),
        minor_to_units(F.sum("fee")).alias("total_fees"),
        minor_to_units(F.sum("net")).alias("total_net"),
    ).orderBy(F.col("day").desc_nulls_first(), "type", "currency")





def fee_components_by_currency(ledger: DataFrame) -> DataFrame:
    """Fee component totals per settlement currency (the ledger row's currency), with each
    component's share of that currency's component total, so shares never mix
    currencies."""
    elements = _fee_elements(ledger, "currency")
    grouped = elements.groupBy("currency", "fee_component").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("amount").alias("_sum"))
    currency_total = F.sum("_sum").over(Window.partitionBy("currency"))
    return grouped.select(
        "currency", "fee_component", "occurrences",
        minor_to_units(F.col("_sum")).alias("total_amount"),
        share_pct(F.col("_sum"), currency_total).alias("pct_of_currency"),
    ).orderBy(F.col("currency").asc_nulls_first(), F.col("total_amount").desc_nulls_first(),
              "fee_component")


# Ledger types with a column of their own in the settlement report; the rest add to
# other_amount.
SETTLEMENT_TYPES = ("charge", "refund", "payout")


def monthly_net_settlement(ledger: DataFrame) -> DataFrame:
    """Balance movement per UTC month and settlement currency: amounts of charges, refunds,
    payouts and all other ledger types, total fees and the stored net, exact in units.

    One pass, one aggregation: each measure is a conditional sum.
    """
    rows = one_per_key(ledger.select("id", "type", "currency", "amount", "fee", "net",
                                     "created"), "id")
    typed = [minor_to_units(F.sum(F.when(F.col("type") == t, F.col("amount"))))
             .alias(f"{t}_amount") for t in SETTLEMENT_TYPES]
    other = ~F.coalesce(F.col("type").isin(*SETTLEMENT_TYPES), F.lit(False))
    return rows.groupBy(utc_month(F.col("created")).alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"), *typed,
        minor_to_units(F.sum(F.when(other, F.col("amount")))).alias("other_amount"),
        minor_to_units(F.sum("fee")).alias("total_fees"),
        minor_to_units(F.sum("net")).alias("total_net"),
    ).orderBy(F.col("month").desc_nulls_first(), F.col("currency").asc_nulls_first())


__all__ = [
    "fee_summary", "monthly_fees", "payment_method_split", "card_type_split",
    "fees_by_card_type", "fee_components", "card_origin_fees", "ledger_by_type",
    "fee_summary_by_currency", "monthly_fees_by_currency", "monthly_payment_method_fees",
    "monthly_card_origin_fees", "daily_ledger_by_type", "fee_components_by_month",
    "customer_fee_profile", "converted_settlements",
    "fee_components_by_currency", "monthly_net_settlement",
]
