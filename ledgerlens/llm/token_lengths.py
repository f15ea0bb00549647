"""Exact token totals for every context limit, from one histogram of encoded lengths.

The corpus is encoded once. Documents are then counted by their number of tokens, and sums
over the histogram from either end say, for any context limit L, how many documents fit,
how many tokens they hold and how many are left after every longer document is cut to L.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE_CHARS = 20_000
BUCKET = 1024  # lengths summed together before the sums over all lengths
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes):
    import tiktoken

    key = hash(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table,
                                           special_tokens={})
    return _encoders[key]


def _pieces(text: str) -> Iterator[str]:
    """``text`` cut between a letter or digit and the white space after it, where the
    split pattern always ends a token, so that pieces have the tokens of the whole. Only
    a run longer than ``PIECE_CHARS`` without such a place stays whole."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        end = start + PIECE_CHARS
        while end < len(text) and not (text[end - 1].isalnum() and text[end] in " \n"):
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def token_counts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``(tokens)`` per row of ``documents``: the length of its whole text in the
    byte-level BPE vocabulary of ``ranks_file`` (a rank file read by the driver and
    broadcast). NULL and empty texts have no token."""
    with open(ranks_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks.value)
        for batch in texts:
            yield batch.map(lambda t: sum(len(encoder.encode_ordinary(p)) for p in _pieces(t))
                            if t else 0).astype("int64")

    return documents.select(count("text").alias("tokens"))


def length_report(counts: DataFrame) -> DataFrame:
    """One row per encoded length L that occurs in ``counts`` (tokens):

    ``documents`` of that length; ``documents_within`` and ``tokens_within``, those of at
    most L tokens; ``share_within``, so that a quantile q is the least L with a share of
    at least q; ``documents_longer``; and ``truncated_total``, the corpus's tokens after
    cutting each document to L. Between two rows the total is linear in the limit, and
    above the last it stays. An empty corpus has no row. NULL counts are left out.
    """
    spark = counts.sparkSession
    where = scratch_path(spark, "token-lengths")  # written, so that texts are encoded only once
    (counts.where("tokens IS NOT NULL").groupBy("tokens").agg(F.count("*").alias("documents"))
     .withColumn("bucket", F.floor(F.col("tokens") / BUCKET)).write.parquet(where))
    histogram = spark.read.parquet(where)
    held = F.col("documents") * F.col("tokens")
    buckets = histogram.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum(held).alias("t"))
    below = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    outside = buckets.select("bucket", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{n}")
                                         for c, w, n in (("d", below, "below"), ("t", below, "below"),
                                                         ("d", above, "above"))])
    up_to = Window.partitionBy("bucket").orderBy("tokens")
    after = up_to.rowsBetween(1, Window.unboundedFollowing)
    within, longer = F.col("documents_within"), F.col("documents_longer")
    return (histogram.join(outside, "bucket")
            .withColumn("documents_within", F.sum("documents").over(up_to) + F.col("d_below"))
            .withColumn("tokens_within", F.sum(held).over(up_to) + F.col("t_below"))
            .withColumn("documents_longer",
                        F.coalesce(F.sum("documents").over(after), F.lit(0)) + F.col("d_above"))
            .select("tokens", "documents", "documents_within", "tokens_within",
                    (within / (within + longer)).alias("share_within"), "documents_longer",
                    (F.col("tokens_within") + longer * F.col("tokens")).alias("truncated_total")))
