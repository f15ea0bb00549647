"""Carrying documents of any columns through steps that add columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, others)`` with all other columns in one struct, whatever their names."""
    others = [F.col(_quoted(c)) for c in documents.columns if c != "text"]
    return documents.select("doc_id", "text", F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``packed`` put away, in their order; ``text`` as it is now."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns])
