"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) of every node that ``links`` (a, b) names.

    Every round hangs each node's neighbours under the smallest of them, first the larger ones and
    then the smaller ones. Paths so shorten until each component is a star around its smallest
    node. Only minima are taken per node, so a node with many links isn't gathered anywhere.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = (small.where("a <> b").union(low.select("a", F.col("m").alias("b")))
                 .distinct().checkpoint())
        last, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
