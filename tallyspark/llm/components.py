"""Connected components of links, computed by joins and grouped minima.

Links between rows form groups; each group is named by its smallest member.
Nothing is gathered on the driver: every round moves one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of `links` (a, b); component is the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node known to it. Links turn into stars around the smallest
    member within a logarithmic number of rounds. Self links and
    repeated links are harmless; null ends are dropped.
    """
    edges = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = (both.where("b > a").join(low, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        root = hung.groupBy("a").agg(F.min("b").alias("low"))
        after = checkpointed(
            hung.join(root, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                        .otherwise(F.col("b")).alias("a"),
                                        F.col("low").alias("b"))
            .where("a > b").distinct())
        many = after.groupBy("a").count().where("count > 1").limit(1)
        inner = after.select("a").join(after.select(F.col("b").alias("a")), "a", "left_semi").limit(1)
        edges = after
        if many.unionByName(inner.withColumn("count", F.lit(1).cast("long"))).isEmpty():
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
