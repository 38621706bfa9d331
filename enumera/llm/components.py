"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``links`` (columns ``a``, ``b``); the root is the component's least node.

    Links are turned towards the least neighbour, first those of the larger
    neighbours of each node, then those of the smaller ones, until all point to
    the root.  The number of links never grows, and the rounds are about the
    logarithm of the longest path.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    print_of = [F.count("*"), F.bit_xor(F.xxhash64("a", "b"))]
    before = stars.agg(*print_of).first()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = stored(small.distinct(), "links")
        after = stars.agg(*print_of).first()
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = after
