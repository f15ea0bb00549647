"""Finding the rows of some ids without a join of the whole table (ids made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import lookup


def test_marks_find_all_rows_of_the_ids_and_few_others(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.concat(F.lit("ch_"), "id")).alias("id"), "id").toDF(
        "id", "n")
    ids = rows.where("n % 500 = 0").select("id")                    # the NULL id among them
    marked = lookup.marks(ids)
    near, far = lookup.perhaps_among(rows, marked), lookup.surely_not_among(rows, marked)
    assert near.where("n % 500 = 0").count() == 200
    assert near.count() < 250
    assert near.count() + far.count() == 100_000
    assert near.join(far, "n").count() == 0


def test_no_ids_mark_nothing(spark):
    rows = spark.createDataFrame([("ch_1",), (None,)], "id string")
    marked = lookup.marks(rows.limit(0))
    assert lookup.perhaps_among(rows, marked).count() == 0
    assert lookup.surely_not_among(rows, marked).count() == 2
