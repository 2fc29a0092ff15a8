"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import written


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Ties each node's neighbours (with ``both_ways``, the larger ones; else the smaller ones and itself) to the smallest of them."""
    near = links.union(links.select("b", "a")).toDF("a", "b") if both_ways else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if both_ways:
        found = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return found.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``links`` (``a``, ``b``) but the smallest ones.

    Alternately ties larger neighbours and smaller neighbours of every node to
    the smallest one until nothing changes, which takes about as many rounds
    as the logarithm of the longest path. The links stay in tables.
    """
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = written(links.select("a", "b").filter("a != b").distinct(), "links"), None
    while True:
        links = written(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
        now = links.agg(mark).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
