"""Time expressions over integer report seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(seconds: Column) -> Column:
    """The instant ``1970-01-01 00:00:00 UTC`` plus ``seconds``.

    The seconds are widened to 64 bits first, so every 32-bit value maps
    without overflow.
    """
    return F.timestamp_seconds(seconds.cast("long"))


def window_floor(seconds: Column, slide: int) -> Column:
    """The largest multiple of ``slide`` not above ``seconds`` (negatives too), in 64 bits."""
    return seconds.cast("long") - F.pmod(seconds, F.lit(slide))


def window_starts(seconds: Column, size: int, slide: int) -> Column:
    """Starts of all sliding windows ``[w, w + size)`` holding ``seconds``; null where one is below every 32-bit time."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    first = window_floor(seconds, slide)
    return F.array(*[(first - slide * k).try_cast("int") for k in range(size // slide)])


def micros(ts: Column) -> Column:
    """A timestamp as microseconds since the epoch."""
    return F.unix_micros(ts)
