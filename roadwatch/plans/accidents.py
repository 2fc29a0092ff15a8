"""Queries on stopped vehicles: alerts, episodes, pairs, places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import impact
from roadwatch.operators import telematics as tm
from roadwatch.session import run_dir, written
from roadwatch.sinks.files import read_csv_folder, write_csv
from roadwatch.sources.tables import position_reports
from roadwatch.plans.reports import ALERT_SCHEMA


def accident_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-window accident alerts, written as a headerless CSV folder and read back."""
    out = run_dir(spark, "accident_alerts")
    write_csv(tm.accident_alerts(position_reports(spark, tables_dir)), out)
    return read_csv_folder(spark, out, ALERT_SCHEMA)


def accident_alerts_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts from sliding two-minute windows every 30 s."""
    return tm.accident_alerts_sliding(position_reports(spark, tables_dir))


def accidents_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerting vehicles per expressway, direction and segment."""
    return tm.accidents_by_segment(tm.accident_alerts(position_reports(spark, tables_dir)))


def accident_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of one vehicle at one place merged per continuous stop."""
    return tm.accident_episodes(tm.accident_alerts(position_reports(spark, tables_dir)))


def accident_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicle ids with overlapping alerts at one position."""
    return tm.accident_pairs(tm.accident_alerts(position_reports(spark, tables_dir)))


def stationary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped reports, vehicles and time span per exact position."""
    return tm.stationary_by_location(position_reports(spark, tables_dir))


def count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding count windows of the last four stopped reports per vehicle."""
    return tm.count_window(position_reports(spark, tables_dir))


def accident_clearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accident episode, when the vehicle was next seen moving."""
    reports = position_reports(spark, tables_dir)
    return tm.accident_clearance(reports, tm.accident_alerts(reports))


def accident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accident, the speed of the traffic in the mile behind it, before and during the accident."""
    reports = position_reports(spark, tables_dir)
    accidents = written(impact.accidents(tm.accident_alerts(reports)), "accidents")
    return impact.traffic_behind(accidents, reports)
