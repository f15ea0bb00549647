"""Frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, phi: float) -> DataFrame:
    """``(col, n)``: values that at least ``phi`` of the non-NULL rows hold, with counts."""
    if not 0 < phi <= 1:
        raise ValueError("need 0 < phi <= 1")
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    total = F.broadcast(counts.agg(F.sum("n").alias("_all")))  # one row
    return counts.join(total, F.col("n") >= phi * F.col("_all")).select(col, "n")
