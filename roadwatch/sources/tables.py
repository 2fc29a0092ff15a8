"""Read the report, feed-line and text tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed position reports: eight integer fields plus ``received_at``."""
    return read_table(spark, tables_dir, "position_reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines: ``file_name, line_no, landed_at, line``."""
    return read_table(spark, tables_dir, "report_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free text lines: ``line_id, doc_id, line_no, received_at, text``."""
    return read_table(spark, tables_dir, "text_lines")
