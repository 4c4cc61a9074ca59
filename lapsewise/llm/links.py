"""Connected components of links between rows, found with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns ``node`` and ``component``, its smallest member.

    ``links`` has two columns of node ids, in any order and with repeats.  Every
    round hangs the larger neighbours of each node, then the smaller ones, on the
    smallest neighbour; the links become stars around the smallest members within
    a number of rounds that grows with the logarithm of the longest path.  Each
    round is cut off by a checkpoint in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        lowest = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        hung = large.join(lowest, "u")
        edges = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m")).filter("u != v").distinct().checkpoint()
