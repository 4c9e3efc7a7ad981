"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivo.session import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node a, and a itself, to the smallest node among them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    joined = links.join(least, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    `links` has two columns of node numbers.  Two kinds of steps alternate until nothing changes:
    every node links its larger neighbours, then its smaller ones, to the smallest it knows.  The
    number of rounds grows with the logarithm of the longest chain, and a node with very many
    neighbours is only ever aggregated or joined, never gathered.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).distinct()
        links = stored(_to_smallest(large, larger_only=False).filter("a > b").distinct(), "components")
        # Done when every node hangs directly on one root.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
            links.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).filter(
                "hangs + holds > 1").isEmpty():
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
