"""Saved views and the SQL console."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens import catalog
from ledgerlens.plans import views
from ledgerlens.sources.tables import PRODUCTS
from ledgerlens.store import load
from ledgerlens.store.saved_queries import SavedQuery, save_queries


def test_builtin_views_are_listed_and_equal_their_queries(spark, sf001):
    listed = {(r.view_name, r.kind) for r in views.saved_query_views(spark, sf001).collect()}
    assert listed == {(name, "builtin") for name in views.BUILTIN_VIEWS} and len(listed) == 20
    for name in ("monthly_fees", "recent_charges", "table_row_counts"):
        via_view = spark.sql(f"SELECT * FROM {name}")
        direct = getattr(catalog, name)(spark, sf001)
        assert via_view.exceptAll(direct).count() == 0 and direct.exceptAll(via_view).count() == 0


def test_user_query_replaces_a_builtin_and_joins_a_table(spark, sf001):
    sql = ("SELECT m.month, m.txns, count(c.id) AS n FROM monthly_fees m "
           "LEFT JOIN charges c ON c.currency = 'usd' GROUP BY m.month, m.txns")
    out = views.saved_query_views(spark, sf001, {"usd_months": sql, "monthly_fees":
                                                 "SELECT * FROM ledger_by_type"})
    kinds = dict((r.view_name, r.kind) for r in out.collect())
    assert kinds["usd_months"] == "user" and kinds["monthly_fees"] == "user"
    assert spark.sql("SELECT * FROM monthly_fees").columns[0] == "type"


@pytest.mark.parametrize("name,sql", [("ok_name", "   "), ("Bad-Name", "SELECT 1"),
                                      ("", "SELECT 1")])
def test_invalid_user_queries_register_nothing(spark, sf001, name, sql):
    with pytest.raises(views.InvalidQuery):
        views.saved_query_views(spark, sf001, {name: sql})


def test_console_rejects_blank_text_and_passes_engine_errors(spark, sf001):
    with pytest.raises(views.InvalidQuery):
        views.adhoc_sql(spark, sf001, " \n ")
    with pytest.raises(AnalysisException):
        views.adhoc_sql(spark, sf001, "SELECT nope FROM charges", with_views=False)
    out = views.adhoc_sql(spark, sf001, "SELECT status, count(*) AS n FROM charges "
                                        "GROUP BY status", with_views=False)
    assert {r.status for r in out.collect()} >= {"succeeded", "failed"}


def test_answers_come_from_the_folder_asked_about(spark, data_dir):
    small, large = f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"
    views.saved_query_views(spark, small, {"monthly_fees": "SELECT 'mine' AS month, 0 AS txns",
                                           "all_months": "SELECT count(*) AS n FROM charges"})
    total = "SELECT sum(txns) AS n FROM monthly_fees"
    expected = catalog.monthly_fees(spark, large).agg({"txns": "sum"}).first()[0]
    assert views.adhoc_sql(spark, large, total).first().n == expected
    assert views.adhoc_sql(spark, small, total).first().n < expected
    for root in (small, large):
        rows = spark.read.parquet(f"{root}/charges.parquet").count()
        assert views.adhoc_sql(spark, root, "SELECT * FROM all_months").first().n == rows


def test_saved_queries_outlive_the_session_and_follow_the_data(spark, tmp_store):
    products = spark.createDataFrame([("prod_1", "Pen", True, None, 5)], PRODUCTS)
    load.backfill_all(spark, tmp_store, {"products": products})
    save_queries(spark, tmp_store, {
        "sold": SavedQuery("On sale", "SELECT id FROM products WHERE active"),
        "twice": SavedQuery(None, "SELECT * FROM sold UNION ALL SELECT * FROM sold"),
        "recent_products": SavedQuery("Names", "SELECT name FROM recent_products")})
    for bad in ({"fine": SavedQuery(None, "SELECT 1"), "Not fine": SavedQuery(None, "SELECT 1")},
                {"fine": SavedQuery(None, " \n")}):
        with pytest.raises(views.InvalidQuery):
            save_queries(spark, tmp_store, bad)
    later = spark.newSession()
    counts = {r.name: r.row_count for r in views.query_counts(later, tmp_store).collect()}
    assert counts == {"sold": 1, "twice": 2, "recent_products": 1}
    assert views.adhoc_sql(later, tmp_store, "SELECT * FROM recent_products").columns == ["name"]

    load.resync_table(spark, tmp_store, "products", products.withColumn("id", F.lit("prod_2")))
    save_queries(spark, tmp_store, {"twice": SavedQuery("Once", "SELECT * FROM sold")})
    again = {r.name: (r.description, r.row_count) for r in views.query_counts(spark.newSession(), tmp_store).collect()}
    assert again == {"sold": ("On sale", 2), "twice": ("Once", 2), "recent_products": ("Names", 2)}
