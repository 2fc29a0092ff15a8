"""Sliding count windows over a stream, kept as per-key state.

Rows of a key may arrive out of time order within the lateness allowance.
Each key's state holds its seconds that are not yet final with their numbers
of rows (``pending``, ``rows``) and the times of the last ``size - 1`` final
rows (``recent``). So a key that sends many reports a second, such as the id
that unregistered vehicles share, takes no more memory than any other. A second becomes
final once the watermark has passed it: no row that is still on time can
precede it any more. Final seconds are emitted in order, with the
size and first time of their windows, and the event-time timeout is set to the
earliest pending second so the key is revisited when the watermark passes it.
Rows that share a window leave Python as one row with a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.operators.expand import repeat_in_place
from roadwatch.session import ship_package
from roadwatch.streaming.sources import STREAM_OFFSET_SECONDS

STATE_SCHEMA = T.StructType([
    T.StructField("pending", T.ArrayType(T.IntegerType())),
    T.StructField("rows", T.ArrayType(T.LongType())),
    T.StructField("recent", T.ArrayType(T.IntegerType())),
])


def _windows(recent: list[int], sealed: list[tuple[int, int]], size: int) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Windows of the ``sealed`` seconds (time, rows) as time, size, first time and
    how many rows have this window; and the last ``size - 1`` times after them."""
    out = []
    last = list(recent)
    for t, n in sealed:
        for _ in range(min(n, size - 1)):  # these still reach back to earlier seconds
            last.append(t)
            out.append((t, min(len(last), size), last[-size:][0], 1))
            last = last[1 - size:]
        if n >= size:
            out.append((t, size, t, n - size + 1))
    return out, last


def count_window_state(keys: list[str], size: int, time_col: str = "time_s",
                       forget_after: int | None = None):
    """The function for ``applyInPandasWithState``. Output rows are the keys,
    ``time_col``, ``window_size``, ``first_time`` and ``rows``. With ``forget_after``,
    a key with nothing pending whose last final row is that many seconds
    behind the watermark is dropped from the state."""

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending, recent = Counter(), []
        if state.exists:
            times, counts, recent = (list(part or []) for part in state.get)
            pending.update(dict(zip(times, counts)))
        if not state.hasTimedOut:
            for pdf in batches:
                pending.update(pdf[time_col].value_counts().to_dict())
        wm_s = state.getCurrentWatermarkMs() // 1000 - STREAM_OFFSET_SECONDS
        sealed = sorted((int(t), int(n)) for t, n in pending.items() if t <= wm_s)
        pending = {int(t): int(n) for t, n in pending.items() if t > wm_s}
        windows, recent = _windows(recent, sealed, size)
        kept = (list(pending), list(pending.values()), recent)
        if pending:
            state.update(kept)
            state.setTimeoutTimestamp((min(pending) + STREAM_OFFSET_SECONDS) * 1000)
        elif forget_after is not None and (not recent or recent[-1] < wm_s - forget_after):
            state.remove()
        else:
            state.update(kept)
        if windows:
            data = {k: [v] * len(windows) for k, v in zip(keys, key)}
            data |= dict(zip([time_col, "window_size", "first_time", "rows"], map(list, zip(*windows))))
            yield pd.DataFrame(data)

    return fn


def stream_count_windows(df: DataFrame, keys: list[str], size: int, key_types: dict[str, T.DataType],
                         time_col: str = "time_s", forget_after: int | None = None) -> DataFrame:
    """Count windows of a watermarked stream, one output row per input row."""
    ship_package(df.sparkSession)
    out_schema = T.StructType(
        [T.StructField(k, key_types[k]) for k in keys]
        + [T.StructField(time_col, T.IntegerType()), T.StructField("window_size", T.IntegerType()),
           T.StructField("first_time", T.IntegerType()), T.StructField("rows", T.LongType())]
    )
    windows = df.groupBy(*keys).applyInPandasWithState(
        count_window_state(keys, size, time_col, forget_after), out_schema, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return repeat_in_place(windows, "rows")
