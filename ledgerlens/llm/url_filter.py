"""Judge URLs by lists of canonical URL prefixes.

A list entry is a host and a path prefix, such as ``example.org/es/``. It fits the URLs of
that host and all its subdomains whose path starts with the entry's path. Lists can hold
many millions of entries, so a URL is not compared with them one by one:

1. every URL becomes the few entries that could fit it (each suffix of its host with each
   path length that the lists use);
2. a blocked Bloom filter of the listed entries, broadcast, drops nearly all of these;
3. an exact join with the lists removes the false positives that are left.

The filter's size has a fixed upper limit. A list too long for it raises the share of false
positives, which the join removes; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_ENTRY = 16
MOST_BLOCKS = 1 << 17  # 512 bits each; 10 MB as broadcast rows
WORDS = [f"word{i}" for i in range(8)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def list_entries(spark: SparkSession, rules: dict[str, str], blocked: list[str]) -> DataFrame:
    """One list (entry, verdict, is_rule) from ``rules`` (entry -> allow or block) and
    further ``blocked`` entries, which count only where no rule fits."""
    rows = [(e, v, True) for e, v in rules.items()] + [(e, "block", False) for e in blocked]
    return spark.createDataFrame(rows, "entry string, verdict string, is_rule boolean")


def _bits(key: Column) -> list[Column]:
    """One bit of each 64-bit word of a block."""
    h = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(len(WORDS))]


def bloom_blocks(entries: DataFrame, n_blocks: int) -> DataFrame:
    """The blocked Bloom filter of ``entries.entry``: one row per block in use."""
    block = F.pmod(F.xxhash64("entry"), F.lit(n_blocks)).cast("int")
    masks = entries.select(block.alias("block"),
                           *[b.alias(w) for w, b in zip(WORDS, _bits(F.col("entry")))])
    return masks.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def judge_urls(pages: DataFrame, entries: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url).

    ``rule`` is the longest rule that fits (block before allow among equal ones), else
    NULL; the verdict is the rule's, else that of a fitting entry that is no rule, else
    ``otherwise``. Repeated rows and NULL ids are judged like any other row. Entries
    that are NULL or lack a ``/`` fit nothing. Further columns of ``pages`` are ignored.
    """
    entries = entries.where(F.instr("entry", "/") > 1).select("entry", "verdict", "is_rule")
    path_at = F.instr("entry", "/")
    shape = entries.agg(
        F.count("*").alias("n"),
        F.max(F.size(F.split(F.expr("left(entry, instr(entry, '/') - 1)"), r"\."))).alias("labels"),
        F.collect_set(F.length("entry") - path_at + 1).alias("path_lengths")).first()
    n_blocks = max(1, min(MOST_BLOCKS, -(-shape.n * BITS_PER_ENTRY // 512)))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    suffixes = F.array_distinct(F.array(*[
        F.substring_index("host", ".", -k) for k in range(1, (shape.labels or 1) + 1)]))
    prefixes = F.filter(F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n))
        for n in sorted(shape.path_lengths)] or [F.lit(None).cast("string")]),
        lambda p: p.isNotNull())
    asked = (urls.select("host", "path", F.explode(suffixes).alias("suffix"))
             .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
             .select("host", "path", F.concat("suffix", "prefix").alias("entry")))

    blocks = F.broadcast(bloom_blocks(entries, n_blocks))
    possible = (asked.withColumn("block", F.pmod(F.xxhash64("entry"), F.lit(n_blocks)).cast("int"))
                .join(blocks, "block"))
    for word, bit in zip(WORDS, _bits(F.col("entry"))):
        possible = possible.where(F.col(word).bitwiseAND(bit) != 0)
    possible = possible.select("host", "path", "entry").distinct()

    fit = F.struct("is_rule", F.length("entry").alias("length"),
                   (F.col("verdict") == "block").alias("blocks"), "entry", "verdict")
    best = (possible.join(entries, "entry")
            .groupBy("host", "path").agg(F.max(fit).alias("fit")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path",
        F.when(F.col("fit.is_rule"), F.col("fit.entry")).alias("rule"),
        F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"))
