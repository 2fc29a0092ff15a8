"""Closed integer intervals per key: merging into episodes and finding overlaps.

Merging sorts a key's distinct intervals by start and opens a new episode
where a start lies after every earlier end. Overlaps between different ids
at one place use a range join: of two intervals that overlap, one begins while
the other lasts. So each interval is copied to the time buckets it spans, and
joined on (place, bucket) with those that begin there. Long intervals meet
once, not in every bucket that they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str,
                    first_col: str = "first_time", last_col: str = "last_time",
                    count_col: str = "alerts") -> DataFrame:
    """Merge each key's intervals that overlap or touch, directly or through a
    chain, into episodes: ``keys``, first start, last end and number of intervals."""
    distinct = df.groupBy(*keys, start, end).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = distinct.withColumn("_new", F.when(reach.isNull() | (F.col(start) > reach), F.col(start)))
    marked = marked.withColumn("_ep", F.max("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "_ep").agg(
        F.min(start).cast("int").alias(first_col),
        F.max(end).cast("int").alias(last_col),
        F.sum("_m").cast("long").alias(count_col),
    ).drop("_ep")


def overlapping_pairs(df: DataFrame, place: list[str], ident: str, start: str, end: str,
                      bucket_seconds: int = 120) -> DataFrame:
    """Distinct ``(place, id_a, id_b)`` with ``id_a < id_b`` such that some
    interval of each at that place shares at least one point."""
    bucket = F.floor(F.col(start) / bucket_seconds)
    spread = F.explode(F.sequence(bucket, F.floor(F.col(end) / bucket_seconds)))
    held = df.select(*place, spread.alias("_bk"), F.col(ident).alias("_i"), F.col(start).alias("_from"), F.col(end).alias("_to"))
    begun = df.select(*place, bucket.alias("_bk"), F.col(ident).alias("_j"), F.col(start).alias("_at")).distinct()
    joined = held.join(begun, [*place, "_bk"]).where((F.col("_i") != F.col("_j")) & F.col("_at").between(F.col("_from"), F.col("_to")))
    return joined.select(*place, F.least("_i", "_j").alias(f"{ident}_a"), F.greatest("_i", "_j").alias(f"{ident}_b")).distinct()
