"""Newest-first listings: the top n rows by a time column, NULL times first, ties by id.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps its own
top n and only those rows reach the final merge, so a listing never shuffles the table.

Where rows may repeat verbatim, the n greatest distinct times are found first. Only rows
with one of these times can be listed, so repeats are removed from those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_first(df: DataFrame, columns: list[str], n: int, time_col: str = "created",
                 key_col: str = "id", may_repeat: bool = True) -> DataFrame:
    """The ``n`` rows with the greatest ``time_col`` (NULL first), ties by ``key_col``
    ascending in byte order, projected to ``columns`` in that order."""
    if n < 0:
        raise ValueError("n must be non-negative")
    order = [F.col(time_col).desc_nulls_first(), F.col(key_col).asc()]
    base = df.select(*columns)
    if not may_repeat:
        return base.orderBy(*order).limit(n)
    # The wanted rows have one of the n greatest times, whatever copies there are.
    times = (base.select(F.col(time_col).alias("_time")).distinct()
             .orderBy(F.col("_time").desc_nulls_first()).limit(n))
    newest = base.join(F.broadcast(times), F.col(time_col).eqNullSafe(F.col("_time")), "left_semi")
    return newest.distinct().orderBy(*order).limit(n)
