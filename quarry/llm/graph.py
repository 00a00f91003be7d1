"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import BROADCAST_IDS, stored

#: Edges that one task and one file should hold.
PART_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the
    component is its smallest node.

    Alternates two steps until the edges form stars: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    No step gathers a node's neighbours: minima are combined before a shuffle
    and joined back, so a node with very many edges is no bottleneck.  Minima of
    few nodes go to every executor, so the edges needn't be dealt anew for them,
    and few edges are kept in few files.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == state or not total[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = total
        few, parts = 2 * total[0] <= BROADCAST_IDS, 1 + total[0] // PART_EDGES
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(F.broadcast(least) if few else least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().coalesce(parts)
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(F.broadcast(least) if few else least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least).distinct().coalesce(parts))
