"""Queries for enforcement and traffic planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import enforcement
from roadwatch.plans.reports import with_lateness
from roadwatch.session import run_dir, written
from roadwatch.sources.tables import position_reports


def speed_variance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and two-minute windows whose speeds spread by more than 20 mph."""
    return enforcement.speed_variance_alerts(position_reports(spark, tables_dir))


def origin_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between segments, with mean and median duration."""
    return enforcement.origin_destination(position_reports(spark, tables_dir))


def fine_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice per vehicle and offence, written as a table and read back."""
    out = run_dir(spark, "fine_notices")
    notices = enforcement.fine_notices(position_reports(spark, tables_dir))
    notices.write.parquet(out)
    return spark.read.schema(notices.schema).parquet(out)


def notice_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late reports change about the notices sent from the live stream."""
    flagged = with_lateness(position_reports(spark, tables_dir)).select("vid", "time_s", "spd", "seg", "pos", "late")
    return enforcement.late_report_corrections(written(flagged, "reports-by-lateness"))
