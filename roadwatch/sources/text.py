"""Read plain text files as lines, for feeds and corpora kept as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def lines_from_strings(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A ``text`` column from literal strings, for small inline corpora."""
    return spark.createDataFrame([(s,) for s in lines], "text string")
