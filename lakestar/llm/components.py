"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has the columns ``a`` and ``b``.  Each round ties every node's
    larger neighbours, then its smaller ones, to its smallest neighbour, until
    only stars are left.  Rounds grow with the logarithm of the longest chain.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` (a > b) with each node's neighbours on one side tied to the smallest."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        near = both.join(least, "a")
        moved = near.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = moved if larger else moved.unionByName(least.select("a", F.col("least").alias("b")))
        return kept.where("a <> b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        edges = stored(tied(tied(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
