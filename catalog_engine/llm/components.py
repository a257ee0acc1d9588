"""Connected components of a graph given as links, by rounds of star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_engine.llm.tables import stored


def _min_joined(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour of u, or u itself, as m."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b), with the smallest node of its component.

    Each round points the larger neighbours of every node at its smallest one, then does the same for the smaller
    ones. Components shrink to stars in a number of rounds that grows with the logarithm of
    their size. A node with very many links is only ever grouped by partial minima. Self-links, repeated links and
    links with a null end change nothing."""
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _min_joined(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _min_joined(large)
        new = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        new = stored(new.where("u <> v").distinct())
        if not new.exceptAll(now).take(1) and not now.exceptAll(new).take(1):
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        now = new
