"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from metrolens.workspace import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns `node` and `component`.

    `links` has the columns `a` and `b` (long). Each round links every node to the
    smallest among its neighbours and itself, first from the larger to the smaller
    side and then the other way, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Rounds are written to the checkpoint
    folder. Counts are taken before the shuffle, so a node may have any number of links.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Larger neighbours are handed to the smallest node around.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then each node hands its smaller neighbours to the smallest of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a")
        edges = checkpointed(small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
