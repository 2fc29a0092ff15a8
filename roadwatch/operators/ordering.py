"""Scans over an arrival order that is global rather than per key.

``max_before`` gives each row the largest value among rows strictly earlier
in a total order. A window over the whole table would move every row into one
task, so the scan runs in two levels: distinct order keys are grouped into
coarse buckets; a window over the small table of bucket maxima carries the
maximum of all earlier buckets; a window within each bucket adds the maximum
of earlier keys in it. The result per distinct key is joined back to the rows.

``running_count`` numbers rows within a key in a global order the same way:
per-bucket totals give each bucket's offset, a window within the bucket the
rest. ``in_row_buckets`` makes buckets that hold equally many rows, however
many arrive at one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.expand import DEFAULT_CHUNK, repeat_rows
from roadwatch.session import written


def max_before(df: DataFrame, order: list[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order`` key is
    strictly smaller (rows with an equal key do not count); null for rows with
    nothing before them.

    ``bucket`` must be a coarsening of the order (a key's bucket never
    decreases as the key grows) and never null. Only the bucket table, one
    row per bucket, passes through a single task; each within-bucket window
    holds one row per distinct key of its bucket. With one-second buckets of
    microsecond arrival times both are bounded by the time span, not by the
    number of rows.
    """
    keys = df.groupBy(*order).agg(F.max(value).alias("_v")).withColumn("_b", bucket)
    in_bucket = Window.partitionBy("_b").orderBy(*order)
    # One window over the bucket-partitioned keys gives both the maximum of
    # earlier keys in the bucket and the bucket's own maximum, so both uses
    # below share a single computation of the keys.
    keys = keys.withColumn("_in", F.max("_v").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_bv", F.max("_v").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    buckets = keys.groupBy("_b").agg(F.max("_bv").alias("_bv"))
    carry = buckets.select(
        "_b", F.max("_bv").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    keys = keys.join(carry, "_b").select(*order, F.greatest("_carry", "_in").alias(out))
    return df.join(keys, order)


def flag_late(df: DataFrame, order: list[str], bucket: Column, time_col: str, allowed: int,
              seen_col: str = "max_seen", late_col: str = "late") -> DataFrame:
    """Add ``seen_col`` (largest time strictly earlier in arrival order) and
    ``late_col``: the row's time is more than ``allowed`` below it."""
    out = max_before(df, order, bucket, time_col, seen_col)
    return out.withColumn(
        late_col, F.coalesce(F.col(time_col) < F.col(seen_col).cast("long") - F.lit(allowed), F.lit(False))
    )


def in_row_buckets(df: DataFrame, order: list[str], out: str = "bucket", buckets: int | None = None) -> DataFrame:
    """``df`` as a table with ``out``: the number of the range of ``order`` that a row is in.

    Boundaries are sampled so that all ranges hold about the same number of
    rows; only rows equal in ``order`` can't be parted. There are as many as
    shuffle partitions unless ``buckets`` is given. As boundaries would be
    drawn anew each time, the result is written once and read from there.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written(df.repartitionByRange(buckets, *order).withColumn(out, F.spark_partition_id()), "ordered-rows")


def running_count(df: DataFrame, key: list[str], order: list[str], bucket: Column,
                  out: str = "count", chunk: int | None = None, copies: str | None = None) -> DataFrame:
    """Number each row within its key in ``order``: 1, 2, ... up to the key's total.

    Rows equal in key and order are copies and get consecutive numbers; with
    ``copies``, each stands for as many rows as that column says, and no two
    are equal. The count is the key's rows in earlier buckets (a window over
    the small per-bucket totals) plus the rows before it in its bucket.
    ``bucket`` is a coarsening of the order.
    """
    if copies is None:
        runs = df.groupBy(*key, *order).agg(F.count(F.lit(1)).alias("_m")).withColumn("_b", bucket)
    else:
        runs = df.select(*key, *order, F.col(copies).alias("_m"), bucket.alias("_b"))
    totals = runs.groupBy(*key, "_b").agg(F.sum("_m").alias("_bm"))
    offsets = totals.select(
        *key, "_b",
        F.coalesce(
            F.sum("_bm").over(Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_loc", F.coalesce(F.sum("_m").over(local), F.lit(0)))
    runs = runs.join(offsets, [*key, "_b"])
    runs = runs.withColumn("_base", F.col("_off") + F.col("_loc"))
    rows = repeat_rows(runs.select(*key, *order, "_base", "_m"), "_m", chunk=chunk or DEFAULT_CHUNK)
    return rows.select(*key, *order, (F.col("_base") + F.col("_i")).cast("long").alias(out))
