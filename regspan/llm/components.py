"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import stored


def _hook(links: DataFrame) -> DataFrame:
    """Each row of (u, v) with ``m``, the smallest of u and all its v."""
    least = stored(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
    return links.join(least, "u")  # plain exchanges on both sides, so that a hot u can be split


def connect(edges: DataFrame) -> DataFrame:
    """The component of every node of the edges (a, b): (node, root), root being its smallest node.

    Each step links a node's neighbours to the smallest one: first its larger neighbours, then the smaller
    ones. The number of steps grows with the logarithm of the longest path. No row holds a whole component.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_hook(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct(), "large")
        small = _hook(large)
        now = stored(small.select("u", F.col("m").alias("v")).unionByName(
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "small")
