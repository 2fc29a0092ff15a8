"""Per-report predicates: speeding, control zone, stopped and located."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import LOCATION, SPEED_LIMIT_MPH, ZONE_FIRST_SEGMENT, ZONE_LAST_SEGMENT


def speeding(df: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Reports strictly faster than ``limit``; null speed is not speeding."""
    return df.where(F.col("spd") > limit)


def in_zone(df: DataFrame, first: int = ZONE_FIRST_SEGMENT, last: int = ZONE_LAST_SEGMENT) -> DataFrame:
    """Reports in segments ``first`` to ``last`` inclusive; null segment is outside."""
    return df.where(F.col("seg").between(first, last))


def stationary(df: DataFrame) -> DataFrame:
    """Reports of stopped vehicles (speed exactly zero)."""
    return df.where(F.col("spd") == 0)


def located(df: DataFrame, columns: list[str] = LOCATION) -> DataFrame:
    """Reports whose location columns are all known."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
