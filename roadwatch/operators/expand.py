"""Turn counted rows back into repeated rows without overloading one task.

Several operators first collapse repeated rows into one row with a count, so
that a hot group of copies costs one row in every shuffle. Expanding such a
row inside one task would put all its copies there again. Rows with a count
of one pass through; rows with larger counts are cut into chunks of at most
``chunk`` copies, hash-partitioned so the chunks spread over the cluster,
and expanded there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "_i", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, numbering the copies 1..count in ``index_col``."""
    n = F.col(count_col).cast("long")
    cols = list(df.columns)
    single = df.where(n == 1).select(*cols, F.lit(1).cast("long").alias(index_col))
    multi = df.where(n > 1)
    n_chunks = F.ceil(n / F.lit(chunk))
    pieces = multi.select(*cols, F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk"))
    pieces = pieces.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n, (F.col("_chunk") + 1) * chunk)
    spread = pieces.select(*cols, F.explode(F.sequence(lo, hi)).alias(index_col))
    return single.unionByName(spread)


def repeat_in_place(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, without that column and without a
    shuffle, as streams need it; at most ``chunk`` copies are made at a time."""
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    pieces = df.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))))
    return pieces.withColumn("_i", F.explode(F.sequence("_from", F.least(n, F.col("_from") + chunk - 1)))).select(*cols)
