"""Formatting of report fields as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_fields(columns: list[str], sep: str = ", ") -> Column:
    """Integers in base 10 joined by ``sep``; a null becomes an empty field."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
