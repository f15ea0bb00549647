"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (a, b: bigint): the least node that it
    is connected with.

    Each node takes the least label among its neighbours and then that label's own label,
    so the number of rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    where = scratch_path(spark, "components")
    (links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
     .write.parquet(f"{where}/links"))
    links = spark.read.parquet(f"{where}/links")
    links.groupBy(F.col("a").alias("node")).agg(
        F.least("a", F.min("b")).alias("label")).write.parquet(f"{where}/0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{where}/{turn}")
        near = (links.join(labels, links.b == labels.node).groupBy("a")
                .agg(F.min("label").alias("near")))
        step = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        heads = labels.select(F.col("node").alias("next"), F.col("label").alias("head"))
        step = step.join(heads, "next").select(
            "node", F.least("next", "head").alias("label"), (F.col("old") > F.least("next", "head")).alias("moved"))
        turn += 1
        step.write.parquet(f"{where}/{turn}")
        labels = spark.read.parquet(f"{where}/{turn}")
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")
