"""Mix sources to target weights by iterative proportional fitting.

Documents are counted by source, language and topic. The cells' token weights are scaled
to each target marginal in turn until all of them hold together ("raking"). The ratio of a
cell's fitted to its present weight is how often its documents belong in the sample.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

MARGINALS = ("source", "lang", "topic")
FLATTEN = {"source": 0.5, "lang": 0.5, "topic": 1.0}
TOLERANCE = 1e-3
MOST_SWEEPS = 50
SWEEPS_PER_CHECK = 3


def token_estimate(text: Column) -> Column:
    """Words separated by white space, the unit in which documents weigh here."""
    return F.when(F.length(F.trim(text)) > 0,
                  F.regexp_count(text, F.lit(r"\S+"))).otherwise(0).cast("long")


def form_topic(text: Column) -> Column:
    """A topic read from the text's form: tables, licensed works, contact pages, prose."""
    return (F.when(F.contains(text, F.lit(" | ")), "tables")
            .when(text.rlike(r"(?:Licensed|licensed|Released) under "), "licensed")
            .when(text.rlike(r"\w@\w"), "contacts")
            .otherwise("prose"))


def _targets(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]]) -> DataFrame:
    """Add ``want_<marginal>``: each value's target share of all tokens. A marginal without
    stated targets gets its present shares raised to its ``FLATTEN`` power. Stated weights
    are shared out among the values that occur; an occurring value without one gets none."""
    for name in MARGINALS:
        if name in targets:
            weight = F.lit(0.0)
            for value, share in targets[name].items():
                weight = F.when(F.col(name).eqNullSafe(F.lit(value)), float(share)).otherwise(weight)
            values = cells.groupBy(name).agg(F.first(weight).alias("w"))
        else:
            values = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(FLATTEN[name])).alias("w"))
        total = values.agg(F.sum("w").alias("all"))
        wanted = values.crossJoin(F.broadcast(total)).select(  # one row of totals
            F.col(name).alias("value"), (F.col("w") / F.col("all")).alias(f"want_{name}"))
        cells = cells.join(wanted, F.col(name).eqNullSafe(F.col("value"))).drop("value")
    return cells


def fitted_cells(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]]) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``share``, its part of all tokens once
    every marginal has its target.

    Stops when no marginal is off by more than ``TOLERANCE`` (absolute), or after
    ``MOST_SWEEPS`` where empty cells make the targets contradict each other; the last
    marginal then holds exactly and the others nearly.
    """
    spark = cells.sparkSession
    where = scratch_path(spark, "raking")
    _targets(cells.where("tokens > 0"), targets).withColumn(
        "share", F.col("tokens").cast("double")).write.parquet(f"{where}/0")
    for sweep in range(SWEEPS_PER_CHECK, MOST_SWEEPS + SWEEPS_PER_CHECK, SWEEPS_PER_CHECK):
        fitted = spark.read.parquet(f"{where}/{sweep - SWEEPS_PER_CHECK}")
        for _ in range(SWEEPS_PER_CHECK):
            for name in MARGINALS:
                held = F.sum("share").over(Window.partitionBy(name))
                fitted = fitted.withColumn("share", F.when(
                    held > 0, F.col("share") * F.col(f"want_{name}") / held).otherwise(0.0))
        fitted.write.parquet(f"{where}/{sweep}")
        fitted = spark.read.parquet(f"{where}/{sweep}")
        off = [fitted.groupBy(name).agg(F.abs(F.sum("share") - F.first(f"want_{name}")).alias("off"))
               .select("off") for name in MARGINALS]
        worst = off[0].unionAll(off[1]).unionAll(off[2]).agg(F.max("off")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return fitted


def mix_sources(documents: DataFrame, targets: Mapping[str, Mapping[str | None, float]] | None = None,
                size: float = 1.0, seed: int = 7, keep_text: bool = False) -> DataFrame:
    """Sample ``documents`` (doc_id, text, lang, source) so that tokens follow the targets.

    Returns ``(doc_id, source, lang, topic, tokens, rate, copies)`` per sampled row.
    ``rate`` is the expected number of times that the document is used in a sample of
    ``size`` times the corpus's tokens: scarce cells are repeated, plentiful ones thinned
    out. ``copies`` is ``rate`` rounded up or down at random, with that expectation, by a
    hash of the row, so that a repeated run takes the same sample. Documents without words
    weigh nothing and are left out. NULL is a source or language of its own. With
    ``keep_text`` the text comes too.
    """
    counted = documents.select("doc_id", *(["text"] if keep_text else []), "source", "lang",
                               form_topic(F.col("text")).alias("topic"),
                               token_estimate(F.col("text")).alias("tokens"),
                               F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")).where("tokens > 0")
    fitted = fitted_cells(counted.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens")), targets or {})
    total = fitted.agg(F.sum("tokens")).first()[0] or 0
    rates = fitted.select(*[F.col(m).alias(f"of_{m}") for m in MARGINALS],
                          (F.col("share") / F.col("tokens") * float(total * size)).alias("rate"))
    same = [F.col(m).eqNullSafe(F.col(f"of_{m}")) for m in MARGINALS]
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return (counted.join(rates, same[0] & same[1] & same[2])
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") % 1).cast("long")))
            .where("copies > 0").drop("draw", *[f"of_{m}" for m in MARGINALS]))
