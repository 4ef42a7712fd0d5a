"""Connected components of a link table, computed by Spark without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latchart.llm.staging import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them and the node itself.

    With `larger_only`, only larger neighbours move; else the node and its
    smaller neighbours do.  Alternating the two keeps components and flattens
    them into stars around their smallest node.
    """
    around = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it reaches, for every node of links (a, b).

    `a` and `b` are longs; links of a node with itself and repeated links are
    ignored, and nodes without any other link are absent.  The number of passes
    grows with the logarithm of the longest chain.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = staged(_to_smallest(_to_smallest(links, True), False))
