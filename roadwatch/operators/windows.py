"""Sliding event-time windows and sliding count windows.

Event-time windows ``[w, w + size)`` start at every multiple of ``slide``.
Each row is copied once per window holding it and the copies are grouped, so
the aggregation is a plain partial + final hash aggregate.

Count windows cover a row and up to ``size - 1`` rows directly before it in
time order within its key. Rows are first collapsed to distinct
``(key, time)`` runs with a count, so one key holds at most as many runs as
it has distinct seconds however many copies arrive, and a window function
over the runs finds the rows before each one. The runs are then expanded back
to one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.timecols import window_starts
from roadwatch.operators.expand import DEFAULT_CHUNK, repeat_rows


def with_sliding_windows(df: DataFrame, time_col: str, size: int, slide: int,
                         out: str = "window_start") -> DataFrame:
    """One copy of each row per sliding window holding it, with its start in ``out``.

    Windows that begin before the smallest 32-bit time are left out.
    """
    return df.withColumn(out, F.explode(window_starts(F.col(time_col), size, slide))).where(F.col(out).isNotNull())


def sliding_count_window(df: DataFrame, keys: list[str], time_col: str, size: int,
                         first_col: str = "first_time", size_col: str = "window_size",
                         chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per input row: its keys and time, the size of its count window (1..size)
    and the time of the earliest row in that window.

    Rows tied in time may be ordered either way; the output multiset is the
    same for every order.
    """
    if size < 1:
        raise ValueError("size must be positive")
    t = F.col(time_col)
    runs = df.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(time_col)
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The key's first time, as a running minimum over the same ordered window.
    runs = runs.withColumn("_c", before).withColumn(
        "_t0", F.min(time_col).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    back = size - 1
    for k in range(1, back + 1):
        runs = runs.withColumn(f"_t{k}", F.lag(time_col, k).over(w)).withColumn(f"_n{k}", F.lag("_n", k).over(w))

    def time_at(q):
        # Time of the row at rank q, which lies in one of the previous runs:
        # run k back covers ranks (c - n1 - .. - nk, c - n1 - .. - n(k-1)].
        edge = F.col("_c")
        expr = None
        for k in range(1, back + 1):
            edge = edge - F.col(f"_n{k}")
            cond = q > edge
            expr = F.when(cond, F.col(f"_t{k}")) if expr is None else expr.when(cond, F.col(f"_t{k}"))
        return expr

    # The first rows of a run see rows of earlier runs; the rest only their own
    # run and all share one window. Each run becomes up to ``back`` single
    # entries plus one counted entry for the rest, expanded afterwards.
    def entry(wsize, first, count):
        return F.struct(wsize.cast("int").alias("ws"), first.cast("int").alias("ft"), count.cast("long").alias("cnt"))

    rest = F.when(F.col("_n") > back, F.array(entry(F.lit(size), t, F.col("_n") - back))).otherwise(F.array())
    if back:
        def head(h):
            rank = F.col("_c") + h
            first = F.when(rank <= back, F.col("_t0")).otherwise(time_at(rank - back))
            return entry(F.least(rank, F.lit(size)), first, F.lit(1))

        heads = F.transform(F.sequence(F.lit(1).cast("long"), F.least(F.col("_n"), F.lit(back)).cast("long")), head)
        entries = F.concat(heads, rest)
    else:
        entries = rest
    exploded = runs.select(*keys, time_col, F.explode(entries).alias("_e")).select(
        *keys, time_col, F.col("_e.ws").alias(size_col), F.col("_e.ft").alias(first_col), F.col("_e.cnt").alias("_cnt")
    )
    return repeat_rows(exploded, "_cnt", chunk=chunk).drop("_cnt", "_i")
