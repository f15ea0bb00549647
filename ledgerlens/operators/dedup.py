"""Removing verbatim repeats and collapsing versions.

Exports repeat some rows verbatim, and the billing exports promise that rows sharing
an id are copies. After projecting only the columns a query needs, the rows are
shuffled by id (a high-cardinality key, no hot values) and made distinct there: all
copies of a row meet in one task, the distinct runs as a hash aggregation with no
further exchange (its grouping includes the id), and the result stays hash-partitioned
by id, which a following join or aggregation on the id reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Remove verbatim repeats from an input whose equal keys mean equal rows, leaving
    one row per key, hash-partitioned by the key."""
    return df.repartition(*(keys or ("id",))).distinct()


class ConflictingVersions(ValueError):
    """Two different rows claim to be the newest version of one key."""


def fingerprint(*cols) -> "F.Column":
    """SHA-256 of a row's JSON text; verbatim copies share it, different rows do not."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def row_text(df: DataFrame, columns: list[str] | None = None) -> "F.Column":
    """JSON text of ``df``'s columns (default: all). It keeps field names, so a NULL field and a
    present one never collide; timestamps enter as exact microseconds, since their JSON text
    stops at milliseconds."""
    return F.to_json(F.struct(*[
        F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType) else F.col(c)
        for c in columns or df.columns]))


def row_fingerprint(df: DataFrame) -> "F.Column":
    """Fingerprint of all of ``df``'s columns."""
    return F.sha2(row_text(df), 256)


def row_digest(df: DataFrame, columns: list[str] | None = None) -> "F.Column":
    """16 bytes that tell different rows apart, so that tables are compared without moving
    their rows."""
    return F.unhex(F.md5(row_text(df, columns)))


def newest_with_conflicts(df: DataFrame, key: str, version: str | list[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``version`` plus a boolean ``_conflict``:
    true when a different row shares that greatest version (with no version columns:
    when the key carries two different rows).

    One aggregation does it all: ``max_by`` picks the winner, and the highest and lowest
    row hashes at the top version are kept beside it (the lowest as the highest of the
    inverted ones). They differ exactly when two different rows share the top version;
    verbatim copies share a hash and are never a conflict. The hashes are short, as they are
    shuffled with every row. The aggregate has a map-side partial step, so a key with many
    versions never gathers all its rows in one task.
    """
    versions = [version] if isinstance(version, str) else list(version)
    cols = df.columns
    top = [F.col(v) for v in versions]
    rows = df.withColumn("_fp", F.xxhash64(row_text(df))).withColumn("_fp_rev", F.bitwise_not("_fp"))
    agg = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*top, F.col("_fp")))
        .alias("_row"),
        F.max(F.struct(*top, F.col("_fp"))).alias("_hi"),
        F.max(F.struct(*top, F.col("_fp_rev"))).alias("_lo"))
    conflict = F.col("_hi._fp") != F.bitwise_not(F.col("_lo._fp_rev"))
    return agg.select("_row.*", conflict.alias("_conflict"))


def raise_on_conflict(df: DataFrame, key: str) -> None:
    """Raise :class:`ConflictingVersions` if any row of ``df`` has ``_conflict`` set
    (returns at most one key to the driver)."""
    clash = df.where(F.col("_conflict")).select(key).limit(1).collect()
    if clash:
        raise ConflictingVersions(
            f"different rows share the newest version of {key}={clash[0][0]!r}")


def newest_per_key(df: DataFrame, key: str, version: str | list[str],
                   fail_on_tie: bool = True) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version`` (with no version columns,
    the key's only row: any two different rows of one key are then a conflict).

    With ``fail_on_tie`` two different rows sharing the greatest version raise
    :class:`ConflictingVersions`; see :func:`newest_with_conflicts`.
    """
    out = newest_with_conflicts(df, key, version)
    if fail_on_tie:
        raise_on_conflict(out, key)
    return out.drop("_conflict")
