"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for each linked node: node, component.

    ``links`` has a row (a, b) for each link. Every round hangs each node's neighbours on
    the smallest of them, first the larger neighbours, then the smaller ones; the number
    of rounds grows with the logarithm of the longest path. Minima are computed before
    the shuffle and joined back, so a node with very many links is no single task's work.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        # a node that is the smallest around keeps its links to larger ones above; now hang the smaller ones together
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u")
        edges = stored(small.select("u", F.col("low").alias("v"))
                       .union(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
                       .distinct(), "component-links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now
