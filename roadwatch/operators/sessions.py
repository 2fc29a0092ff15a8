"""Split a key's rows into sessions at gaps in time, and aggregate each session.

Rows are first aggregated per ``(key, time)``, so copies and rows sharing a
second cost one row. A window over those distinct times (at most one row per
second of the key's history) marks where a new session starts, and the
per-second partials are merged per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, gap: int,
                 partial: list[Column], merge: list[Column], start_col: str = "time_start") -> DataFrame:
    """One row per session: ``keys``, ``start_col`` (its first time) and ``merge``.

    A new session starts at a row whose time is at least ``gap`` after the
    previous distinct time of its key. ``partial`` aggregates rows sharing
    one ``(key, time)``; ``merge`` combines those partials per session and may
    also use ``time_col``.
    """
    per_time = df.groupBy(*keys, time_col).agg(*partial)
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev = F.lag(time_col).over(w)
    starts = per_time.withColumn(
        "_start", F.when(prev.isNull() | (F.col(time_col).cast("long") - prev >= gap), F.col(time_col))
    )
    sessions = starts.withColumn(
        start_col, F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return sessions.groupBy(*keys, start_col).agg(*merge)
