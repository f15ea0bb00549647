"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ledgerlens.sources.tables import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=rel)
    if a[0] in ("s", "l") and b[0] in ("s", "l") and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return False


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists; floats compare with a relative tolerance."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference:\n spark  {a}\n duckdb {b}"
    return True, ""
