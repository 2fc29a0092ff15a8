"""CSV and text sinks.

Outputs are folders of part files written in parallel. ``single_file=True``
gathers the rows into one part file (one writer), keeping the row order of a
sorted input. By default an existing output folder is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False,
              mode: str = "errorifexists") -> str:
    """Write ``df`` as comma-separated values; nulls become empty fields."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", str(header).lower()).option("nullValue", "").csv(path)
    return path


def write_text(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write a single string column as one line per row."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).text(path)
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a fixed schema."""
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("mode", "FAILFAST")
    if header:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(path)
