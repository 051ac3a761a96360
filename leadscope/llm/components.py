"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node reachable.

    Each round joins every node to the smallest neighbour, first the larger
    neighbours and then the smaller ones, which shortens all paths; the number of
    rounds grows with the logarithm of the longest path. Links only ever shrink
    in number, so a node with very many links never meets them all in memory.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    mark = None
    while True:
        # Larger neighbours of each node move to its smallest neighbour (or to itself).
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours of each node, and the node itself, move to the smallest of them.
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .where("u <> v").unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
