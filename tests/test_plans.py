"""Physical plans: filters and columns reach the scan, no Python in the reports, a
top-k node for listings, and one shuffle per side of the charge matching."""

from __future__ import annotations

import pytest

from ledgerlens import catalog


def _plan(df) -> str:
    """The formatted physical plan, untruncated (as ``explain("formatted")`` prints it)."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module", autouse=True)
def _no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_fee_summary_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(catalog.fee_summary(spark, sf001))
    assert ("PushedFilters: [IsNotNull(type), IsNotNull(amount), EqualTo(type,charge), "
            "GreaterThan(amount,0)]") in plan
    assert "ReadSchema: struct<id:string,type:string,amount:bigint,fee:bigint>" in plan
    assert "fee_details" not in plan.split("ReadSchema")[1]


def test_nested_card_fields_are_pruned(spark, sf001):
    plan = _plan(catalog.card_type_split(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == ("struct<id:string,amount:bigint,status:string,payment_method_details:"
                      "struct<type:string,card:struct<brand:string,funding:string>>>")


@pytest.mark.parametrize("name", ["fee_summary", "monthly_fees", "card_origin_fees",
                                  "fee_components", "ledger_by_type", "customer_fee_profile"])
def test_reports_stay_on_the_jvm(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SortAggregate" not in plan


def test_listing_is_a_top_k(spark, sf001):
    plan = _plan(catalog.recent_invoices(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "hashpartitioning" not in plan


def test_matching_shuffles_each_side_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalog.payment_method_split(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines()
                 if line.startswith("Arguments: hashpartitioning")]
    # charges by id, ledger by source, then the small group-by on the method type.
    assert len(exchanges) == 3, plan
