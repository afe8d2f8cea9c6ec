"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.storage import settled


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a`` and ``b``): ``node`` and ``component``, the smallest node it can reach.

    Every step moves links towards the smallest neighbour, so the number of steps grows with the logarithm of the
    longest chain. A node with very many links is reduced before it is joined. Links to itself or to null are ignored;
    nodes without other links do not appear.
    """
    edges = settled(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == before or size[0] == 0:
            break
        before = tuple(size)
        edges = settled(_small_star(_large_star(edges)))
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(edges.select("b", "b")).distinct()
