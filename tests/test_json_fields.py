"""The strict single-JSON-object check and field readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.json_fields import (
    is_single_json_object, json_object, text_field, with_json_object)

# Texts made up for the test: valid objects, and ways of not being exactly one object.
CASES = [
    ('{"a":1}', True),
    (' {"a":[1,{"b":"}"}]} ', True),
    ('{"a":"x\\"}"}', True),
    ("{}", True),
    ('{"a":1}\n', True),
    ('{"s":"' + "x" * 100_000 + '"}', True),
    ('{"a":1} {"b":2}', False),
    ('{"a":1} x', False),
    ('{"a":1} "s"', False),
    ('{"a":1}}', False),
    ("[1]", False),
    ('{"a":', False),
    ("", False),
    (None, False),
    ('"str"', False),
    ('{"a":{"b":{}}}{}', False),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t, _ in CASES], "t string")


def test_column_check(texts):
    got = [r.ok for r in texts.select(is_single_json_object(F.col("t")).alias("ok")).collect()]
    assert got == [ok for _, ok in CASES]


def test_staged_check_agrees(texts):
    staged = with_json_object(texts, "t", "v").select(F.col("v").isNotNull().alias("ok"))
    assert [r.ok for r in staged.collect()] == [ok for _, ok in CASES]


def test_text_field(spark):
    df = spark.createDataFrame([('{"interval":"month","interval_count":3}',),
                                ('{"interval":null}',), ("not json",)], "t string")
    got = [r.v for r in df.select(text_field(json_object(F.col("t")), "interval").alias("v"))
           .collect()]
    assert got == ["month", None, None]
