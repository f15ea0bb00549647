"""Every named query as a function of (spark, root).

``root`` is a folder holding the billing tables as ``<name>.parquet`` (a store written
by :mod:`ledgerlens.store`, or a folder of exports). Each function reads only the
tables it needs, with declared schemas, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (
    analytics, billing, fees, follow_up, listings, quality, settlements, timelines, views)
from ledgerlens.sources import export_lines
from ledgerlens.sources.tables import STORE_TABLES, read_table
from ledgerlens.store import load


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Fee reports -----------------------------------------------------------------------

def fee_summary(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_summary(_t(spark, root, "balance_transactions"))


def monthly_fees(spark: SparkSession, root: str) -> DataFrame:
    return fees.monthly_fees(_t(spark, root, "balance_transactions"))


def payment_method_split(spark: SparkSession, root: str) -> DataFrame:
    return fees.payment_method_split(_t(spark, root, "charges"),
                                     _t(spark, root, "balance_transactions"))


def card_type_split(spark: SparkSession, root: str) -> DataFrame:
    return fees.card_type_split(_t(spark, root, "charges"))


def fees_by_card_type(spark: SparkSession, root: str) -> DataFrame:
    return fees.fees_by_card_type(_t(spark, root, "charges"),
                                  _t(spark, root, "balance_transactions"))


def fee_components(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_components(_t(spark, root, "balance_transactions"))


def card_origin_fees(spark: SparkSession, root: str) -> DataFrame:
    return fees.card_origin_fees(_t(spark, root, "charges"),
                                 _t(spark, root, "balance_transactions"))


def ledger_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fees.ledger_by_type(_t(spark, root, "balance_transactions"))


def fee_summary_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_summary_by_currency(_t(spark, root, "balance_transactions"))


def monthly_fees_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return fees.monthly_fees_by_currency(_t(spark, root, "balance_transactions"))


def monthly_payment_method_fees(spark: SparkSession, root: str) -> DataFrame:
    return fees.monthly_payment_method_fees(_t(spark, root, "charges"),
                                            _t(spark, root, "balance_transactions"))


def monthly_card_origin_fees(spark: SparkSession, root: str) -> DataFrame:
    return fees.monthly_card_origin_fees(_t(spark, root, "charges"),
                                         _t(spark, root, "balance_transactions"))


def daily_ledger_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fees.daily_ledger_by_type(_t(spark, root, "balance_transactions"))


def fee_components_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_components_by_month(_t(spark, root, "balance_transactions"))


def customer_fee_profile(spark: SparkSession, root: str) -> DataFrame:
    return fees.customer_fee_profile(_t(spark, root, "charges"),
                                     _t(spark, root, "balance_transactions"))


def converted_settlements(spark: SparkSession, root: str) -> DataFrame:
    return fees.converted_settlements(_t(spark, root, "charges"),
                                      _t(spark, root, "balance_transactions"))


def fee_components_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return fees.fee_components_by_currency(_t(spark, root, "balance_transactions"))


def monthly_net_settlement(spark: SparkSession, root: str) -> DataFrame:
    return fees.monthly_net_settlement(_t(spark, root, "balance_transactions"))


# Listings --------------------------------------------------------------------------

def recent_ledger(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_ledger(_t(spark, root, "balance_transactions"), n)


def recent_customers(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_customers(_t(spark, root, "customers"), n)


def recent_subscriptions(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_subscriptions(_t(spark, root, "subscriptions"), n)


def active_subscriptions(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.active_subscriptions(_t(spark, root, "subscriptions"), n)


def recent_products(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_products(_t(spark, root, "products"), n)


def recent_prices(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_prices(_t(spark, root, "prices"), n)


def recent_invoices(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_invoices(_t(spark, root, "invoices"), n)


def recent_charges(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_charges(_t(spark, root, "charges"), n)


def recent_payment_intents(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_payment_intents(_t(spark, root, "payment_intents"), n)


def recent_payment_methods(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return listings.recent_payment_methods(_t(spark, root, "payment_methods"), n)


def recent_sync_runs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return listings.recent_sync_runs(_t(spark, root, "sync_runs"), n)


# Subscriptions, catalogue, invoices, intents, methods, charges ------------------------

def subscription_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return billing.subscription_status_counts(_t(spark, root, "subscriptions"))


def monthly_subscription_flow(spark: SparkSession, root: str) -> DataFrame:
    return billing.monthly_subscription_flow(_t(spark, root, "subscriptions"))


def subscription_price_details(spark: SparkSession, root: str) -> DataFrame:
    return billing.subscription_price_details(_t(spark, root, "subscriptions"),
                                              _t(spark, root, "prices"),
                                              _t(spark, root, "products"))


def prices_with_products(spark: SparkSession, root: str) -> DataFrame:
    return billing.prices_with_products(_t(spark, root, "prices"), _t(spark, root, "products"))


def recurring_interval_split(spark: SparkSession, root: str) -> DataFrame:
    return billing.recurring_interval_split(_t(spark, root, "prices"))


def invoice_aging(spark: SparkSession, root: str,
                  as_of: int = billing.DEFAULT_AS_OF) -> DataFrame:
    return billing.invoice_aging(_t(spark, root, "invoices"), as_of)


def invoice_collection_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.invoice_collection_by_month(_t(spark, root, "invoices"))


def payment_intent_outcomes_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.payment_intent_outcomes_by_month(_t(spark, root, "payment_intents"))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return billing.payment_method_mix(_t(spark, root, "payment_methods"))


def charge_failure_codes(spark: SparkSession, root: str) -> DataFrame:
    return billing.charge_failure_codes(_t(spark, root, "charges"))


def refund_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.refund_rate_by_month(_t(spark, root, "charges"))


def charge_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.charge_status_by_month(_t(spark, root, "charges"))


def top_customers_by_volume(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return billing.top_customers_by_volume(_t(spark, root, "charges"),
                                           _t(spark, root, "customers"), n)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return billing.approx_distinct_customers_by_month(_t(spark, root, "charges"))


# Data quality and census -----------------------------------------------------------

def unmatched_succeeded_charges(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_succeeded_charges(_t(spark, root, "charges"),
                                               _t(spark, root, "balance_transactions"))


def orphan_ledger_charges(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_ledger_charges(_t(spark, root, "charges"),
                                         _t(spark, root, "balance_transactions"))


def multi_row_charges(spark: SparkSession, root: str) -> DataFrame:
    return quality.multi_row_charges(_t(spark, root, "charges"),
                                     _t(spark, root, "balance_transactions"))


def ledger_net_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.ledger_net_mismatches(_t(spark, root, "balance_transactions"))


def fee_details_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.fee_details_mismatches(_t(spark, root, "balance_transactions"))


def charge_intent_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.charge_intent_mismatches(_t(spark, root, "charges"),
                                            _t(spark, root, "payment_intents"))


def customer_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_email_duplicates(_t(spark, root, "customers"))


def dangling_customer_refs(spark: SparkSession, root: str) -> DataFrame:
    referrers = {name: _t(spark, root, name) for name in quality.CUSTOMER_REFERRERS}
    return quality.dangling_customer_refs(_t(spark, root, "customers"), referrers)


def repeated_row_census(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_row_census({name: _t(spark, root, name) for name in STORE_TABLES})


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts({name: _t(spark, root, name) for name in STORE_TABLES})


def sync_run_health(spark: SparkSession, root: str) -> DataFrame:
    return quality.sync_run_health(_t(spark, root, "sync_runs"))


# Approximate and statistical -------------------------------------------------------

def approx_fee_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_fee_rate_quantiles(_t(spark, root, "charges"),
                                               _t(spark, root, "balance_transactions"))


def heavy_hitter_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heavy_hitter_customers(_t(spark, root, "charges"))


def fee_schedule_fit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fee_schedule_fit(_t(spark, root, "charges"),
                                      _t(spark, root, "balance_transactions"))


# Export lines and change batches ---------------------------------------------------

def conform_export_charges(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.conform_export_charges(_t(spark, root, "export_lines"))


def conform_export_ledger(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.conform_export_ledger(_t(spark, root, "export_lines"))


def quarantine_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return export_lines.quarantine_export_lines(_t(spark, root, "export_lines"))


def latest_charge_versions(spark: SparkSession, root: str) -> DataFrame:
    return load.charge_versions(_t(spark, root, "charge_updates"))


# Through time and settlements ------------------------------------------------------

def charge_version_history(spark: SparkSession, root: str) -> DataFrame:
    return timelines.charge_version_history(_t(spark, root, "charges"),
                                            _t(spark, root, "charge_updates"))


def suspected_double_charges(spark: SparkSession, root: str) -> DataFrame:
    return timelines.suspected_double_charges(_t(spark, root, "charges"))


def monthly_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    return timelines.monthly_recurring_revenue(_t(spark, root, "subscriptions"),
                                               _t(spark, root, "prices"))


def daily_available_balance(spark: SparkSession, root: str) -> DataFrame:
    return timelines.daily_available_balance(_t(spark, root, "balance_transactions"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return timelines.customer_cohort_retention(_t(spark, root, "charges"))


def refund_lag(spark: SparkSession, root: str) -> DataFrame:
    return settlements.refund_lag(_t(spark, root, "charges"),
                                  _t(spark, root, "balance_transactions"),
                                  _t(spark, root, "refunds"))


def payout_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return settlements.payout_reconciliation(_t(spark, root, "balance_transactions"),
                                             _t(spark, root, "payout_items"))


# Follow-up -------------------------------------------------------------------------

def failed_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    return follow_up.failed_payment_recovery(_t(spark, root, "charges"))


def renewals_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return follow_up.renewals_at_risk(_t(spark, root, "subscriptions"),
                                      _t(spark, root, "payment_methods"), _t(spark, root, "prices"))


def unusual_fees(spark: SparkSession, root: str) -> DataFrame:
    return follow_up.unusual_fees(_t(spark, root, "charges"),
                                  _t(spark, root, "balance_transactions"))


# Saved views -----------------------------------------------------------------------

def saved_query_views(spark: SparkSession, root: str) -> DataFrame:
    return views.saved_query_views(spark, root)
