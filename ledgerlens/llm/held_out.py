"""The fixed split between rows that classifiers learn from and rows that test them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of ids never learned from (a NULL id is one of them)."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == 0
