"""Connected components of a graph held in DataFrames (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.llm.tables import Scratch


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node of ``links``; the component is its smallest node.

    Each round hangs every node's larger neighbours on its smallest neighbour, then every node and its smaller
    neighbours on the smallest of them, until nothing changes; trees halve in depth, so rounds grow with the
    logarithm of the longest path. A node with very many neighbours is only ever aggregated or joined, never
    gathered. Every round is written to shared storage, and removed after the next.
    """
    rounds = Scratch(links.sparkSession)
    edges = rounds.stage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .distinct(),
        "links",
    )
    if edges.isEmpty():
        return edges.select("node", F.col("parent").alias("component"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.min(F.least("node", "parent")).alias("least"))
        large = both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        large = large.where("node != parent").distinct()
        least = large.groupBy("node").agg(F.min("parent").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "parent")).alias("node"), F.col("least").alias("parent"))
            .where("node != parent")
            .distinct()
        )
        edges = rounds.stage(small, "links")
        rounds.clear(keep=1)
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, parent))")).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.unionByName(roots.withColumn("parent", F.col("node"))).select("node", F.col("parent").alias("component"))
