"""Connected components of a large graph, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node that has edges, and the lowest node among it and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the lowest node reachable over the edges (a, b), for every node with an edge.

    Stars alternate until nothing moves: first every node hands its higher
    neighbours to its lowest one, then every node hands itself and its lower
    neighbours to their lowest. The number of edges never grows, and the rounds
    grow with the logarithm of the longest path.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = mark(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.withColumnRenamed("low", "b"))
        links = stored(small.where("a <> b").distinct(), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
