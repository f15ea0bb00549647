"""From raw documents to a training mix: each stage reads what the one before kept.

``run`` applies the stages to the ``documents`` table of a folder. A stage is a function of
(spark, docs, folder); its result is written as Parquet to the session's shared folder and
read again, so that a lost executor never repeats more than one stage. All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language_id, mixing, near_duplicates, repeated_text
from ledgerlens.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go.
    Labels are left as they are."""
    return language_id.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near duplicates, that with the least id."""
    return near_duplicates.first_of_each_class(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that also stand elsewhere."""
    kept = repeated_text.without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents, with texts, in which sources and languages have their
    target weights; ``copies`` says how often each is used."""
    return mixing.mix_sources(docs, keep_text=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", unrepeated),
    ("decontamination", uncontaminated),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    where = scratch_path(spark, "pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{where}/{step}")
        docs = spark.read.parquet(f"{where}/{step}")
    return docs
