"""Join links between documents into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has columns ``a`` and ``b``; nodes that are their own component are left out.
    Every round hangs the larger neighbours of each node below its smallest neighbour, then
    does the same with the smaller ones, until each group is one star. A node with very many
    links costs no more than its links: minima are aggregated first and then joined.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return edges
        before = size
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        hung = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.least("least", "node").alias("component")
        )
        hung = hung.distinct()
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        lower = hung.join(least, "node").where("component <> least").select(
            F.col("component").alias("node"), F.col("least").alias("component")
        )
        edges = stored(lower.unionByName(least.withColumnRenamed("least", "component")).distinct(), "links")
