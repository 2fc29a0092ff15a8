"""Streaming readers of landing folders, and the event-time column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import POSITION_REPORTS_SCHEMA, REPORT_LINES_SCHEMA, TEXT_LINES_SCHEMA

# Seconds added to report times before they become stream timestamps. It keeps
# every 32-bit time after the epoch (stateful timeouts treat instants at or
# before the epoch as already late) and, being a multiple of 30, keeps
# sliding-window boundaries where they are.
STREAM_OFFSET_SECONDS = 2147483670


def stream_time(seconds: Column) -> Column:
    """Event timestamp of a report time, shifted by ``STREAM_OFFSET_SECONDS``."""
    return F.timestamp_seconds(seconds.cast("long") + STREAM_OFFSET_SECONDS)


def report_seconds(ts: Column) -> Column:
    """Report seconds of a shifted stream timestamp; null below the smallest 32-bit time."""
    return (F.unix_seconds(ts) - STREAM_OFFSET_SECONDS).try_cast("int")


def _reader(spark: SparkSession, schema, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r


def report_stream(spark: SparkSession, landing: str, max_files: int | None = None, schema=None) -> DataFrame:
    """Position reports landing as Parquet files under ``landing``."""
    return _reader(spark, schema or POSITION_REPORTS_SCHEMA, max_files).parquet(landing)


def feed_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw feed lines (``file_name, line_no, landed_at, line``) landing as Parquet."""
    return _reader(spark, REPORT_LINES_SCHEMA, max_files).parquet(landing)


def text_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Text lines landing as Parquet files."""
    return _reader(spark, TEXT_LINES_SCHEMA, max_files).parquet(landing)


def kept_above_watermark(cond: Column, ts: Column) -> Column:
    """``cond`` written so that the optimizer keeps it after the watermark.

    A predicate that does not mention the event-time column is pushed below
    the watermark, and rows it drops would then no longer advance event
    time. Mentioning the column keeps every row counting towards it.
    """
    return cond | ts.isNull()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a TCP socket, as ``text``.

    Spark reads a socket on the driver and cannot replay it after a failure,
    so it suits demonstrations only; landing files is the form that scales
    and recovers.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load().select(
        F.col("value").alias("text"))


def feed_text_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw feed lines from plain text files landing under ``landing``:
    ``file_name`` and ``line`` (a text reader gives no line numbers)."""
    r = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    return r.text(landing).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
