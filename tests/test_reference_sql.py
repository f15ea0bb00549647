"""Every report, listing and check equals its DuckDB reference SQL over the same tables.

The reference SQL states each query independently (integer arithmetic for rounding,
window functions for top-k), so agreement checks the Spark plans, not a copy of them.
Row order is checked by the golden tests; here rows compare as multisets.
"""

from __future__ import annotations

import os

import pytest

from compare import duck, rows_equal
from ledgerlens import catalog
from ledgerlens.plans import billing_sql, fees_sql, follow_up_sql, listings_sql, quality_sql, timelines_sql
from ledgerlens.store import load_sql

CASES = sorted(
    (const[:-4].lower(), getattr(mod, const))
    for mod in (fees_sql, listings_sql, billing_sql, quality_sql, timelines_sql, follow_up_sql, load_sql)
    for const in dir(mod) if const.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is not available")
    return root, duck(root)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, dataset, name, sql):
    root, con = dataset
    got = getattr(catalog, name)(spark, root).collect()
    expected = con.execute(sql).fetchall()
    ok, message = rows_equal(got, expected)
    assert ok, message


def test_every_reference_has_a_query():
    assert all(hasattr(catalog, name) for name, _ in CASES)
    assert len(CASES) >= 50
