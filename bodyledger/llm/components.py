"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodyledger.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that ``links`` (a, b) joins to a smaller one.

    Every node points to the smallest neighbour of its neighbourhood, larger and
    smaller neighbours in turn, until all point to their root; chains shorten by
    half each time. Minima are combined before the shuffle, so a node with very
    many links is no bottleneck. Each pass is written to shared storage.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        edges = larger.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("edge")).select("edge.*").where("node != root").distinct()
        edges = stored(edges, "links")
