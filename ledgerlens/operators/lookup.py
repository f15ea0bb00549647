"""Finding the rows of a large table that belong to a much smaller set of ids.

A join would shuffle the whole table to find them. Here each id of the set first marks one of a
fixed number of places, chosen by its hash. The marks are small whatever the number of ids, so
every task can hold them, and a row whose place has no mark surely belongs to none of the ids.
Only the others, the ids' own rows and a few that share a place with them, need the join. With
very many ids most places are marked; then the join simply gets most of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 25
_WORD = 64  # marks are kept as the bits of 64-bit numbers


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PLACES))


def marks(ids: DataFrame, key: str = "id") -> DataFrame:
    """The places that the ids in column ``key`` mark; at most ``PLACES / 64`` rows."""
    bit = F.expr(f"shiftleft(1L, CAST(_place % {_WORD} AS INT))")
    return ids.select(_place(key).alias("_place")).groupBy(
        F.floor(F.col("_place") / _WORD).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def _is_marked() -> Column:
    return (F.col("_word") == F.floor(_place("id") / _WORD)) & (
        F.getbit("_bits", (_place("id") % _WORD).cast("int")) == 1)


def perhaps_among(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows whose ``id`` may be one of those that made the marks: all of theirs, and a few more."""
    return rows.join(F.broadcast(marked), _is_marked(), "left_semi")


def surely_not_among(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """The other rows."""
    return rows.join(F.broadcast(marked), _is_marked(), "left_anti")
