"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import scratch


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links(a, b)``; a component is named by its smallest id.

    In each step every node tells its neighbours the smallest id it knows, and
    links to that one replace the old ones, until all links lead straight to the
    smallest id of their component.  Steps grow with the logarithm of the
    longest path.  The smallest id is found by an aggregate that combines before
    the shuffle, so a node with very many links is no bottleneck.
    """
    links = scratch(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        told = both.join(smallest, "a")
        links = scratch(told.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                                      F.struct(F.col("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
                        .filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        # Stars only: no node is both above one and below another, or above two.
        ends = links.groupBy("a").agg(F.count("*").alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("a"), F.lit(0).cast("long").alias("up"), F.lit(1).alias("down")).distinct())
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).filter("up + down > 1").isEmpty():
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
