"""Reports through time on rows made up for the test, one customer holding a third of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import timelines
from ledgerlens.sources.tables import CHARGE_UPDATES, CHARGES

RNG = random.Random(7)


def rows_of(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_double_charges_equal_brute_force_with_one_hot_customer(spark):
    charges = [{"id": f"ch_{i}", "customer": RNG.choice(["hot", f"cus_{i % 50}", f"cus_{i % 70}"]),
                "amount": RNG.choice([0, 500, 500, 900]), "currency": "usd", "status": "succeeded",
                "created": RNG.choice([RNG.randrange(3000), 1000, 2000]), "refunded": i % 9 == 0} for i in range(900)]
    expected, last = set(), {}
    for c in sorted(charges, key=lambda c: (c["created"], c["id"])):
        key = c["customer"], c["amount"]
        before = last.get(key)
        if before and c["amount"] and c["created"] - before["created"] <= 100:
            expected.add((c["id"], before["id"], c["created"] - before["created"], c["refunded"] or before["refunded"]))
        last[key] = c
    got = timelines.suspected_double_charges(rows_of(spark, CHARGES, charges + charges[:5]), window=100)
    assert {(r.id, r.earlier_id, r.seconds_apart, r.refunded) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_tied_versions_of_a_charge_fail(spark):
    charges = rows_of(spark, CHARGES, [{"id": "ch_1", "created": 10, "amount": 1}])
    change = {"id": "ch_1", "updated": 10, "amount": 2, "description": "a"}
    same = rows_of(spark, CHARGE_UPDATES, [change, change])
    history = timelines.charge_version_history(charges, same).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.amount) for r in history] == [(1, 10, 10, 1), (2, 10, None, 2)]
    tied = same.unionByName(same.withColumn("description", F.lit("b")))
    with pytest.raises(Exception, match="same updated time"):
        timelines.charge_version_history(charges, tied).collect()
