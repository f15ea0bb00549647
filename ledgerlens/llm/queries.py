"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes (spark, folder) and returns the operator's whole result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, fingerprints, language_id, licenses, mixing, near_duplicates,
                            repeated_text, secret_scan, token_alignment, token_lengths, toxicity, url_filter)

#: Verdicts by canonical URL prefix; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
#: Hosts known for spam, one a line; blocked with their subdomains where no rule decides.
SPAM_HOSTS = Path(__file__).with_name("spam_hosts.txt")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    blocked = [f"{host}/" for host in SPAM_HOSTS.read_text().split()]
    entries = url_filter.list_entries(spark, URL_RULES, blocked)
    return url_filter.judge_urls(_read(spark, folder, "pages"), entries)


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus for every context limit. The vocabulary file is looked
    for in the folder that ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    counts = token_lengths.token_counts(_read(spark, folder, "documents"), ranks)
    return token_lengths.length_report(counts)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is."""
    return toxicity.score_corpus(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, and all languages in it."""
    return language_id.identify_corpus(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A sample in which no source or language crowds out the others."""
    return mixing.mix_sources(_read(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return licenses.license_scan(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or nearly."""
    return decontamination.benchmark_leaks(_read(spark, folder, "documents"),
                                           _read(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to a half-replaced copy's and to
    the next document's."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.splice_report(_read(spark, folder, "documents"), ranges)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages that repeat across the corpus leaves of every document."""
    return repeated_text.removal_report(_read(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.duplicate_classes(_read(spark, folder, "documents"))


def token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the
    groups. Both vocabulary files are looked for in the folder that ``TOKENIZER_DIR`` names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(
        _read(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_link_counts(
        aligned.withColumn("groups_sha256", digest).drop("groups"), model)
    return counted.select(F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                          "count_sum", "groups_sha256")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, with counts and a digest of those in a known form."""
    found = secret_scan.find_secrets(_read(spark, folder, "documents"))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(secret_scan.KNOWN)]
    known = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.KNOWN))
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(known), 256).alias("base_sha256"),
                        secret_scan.written(F.col("secrets")).alias("spans"))
