"""Queries per vehicle and per road segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import telematics as tm
from roadwatch.operators import forecast
from roadwatch.operators.tracks import shared_id_trips
from roadwatch.session import written
from roadwatch.sources.tables import position_reports


def vehicle_speed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, time span and speed range per vehicle."""
    return tm.vehicle_speed_summary(position_reports(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per vehicle split at gaps of 120 s or more."""
    return tm.vehicle_trips(position_reports(spark, tables_dir))


def missing_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than 30 s between a vehicle's report times."""
    return tm.missing_report_gaps(position_reports(spark, tables_dir))


def speeding_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding count, top speed and time span per vehicle."""
    return tm.speeding_by_vehicle(position_reports(spark, tables_dir))


def speeding_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding reports and vehicles per expressway, direction and segment."""
    return tm.speeding_by_segment(position_reports(spark, tables_dir))


def sliding_speed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last time and speed sum per vehicle and sliding two-minute window."""
    return tm.sliding_speed_sum(position_reports(spark, tables_dir))


def segment_speed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per segment and sliding two-minute window."""
    return tm.segment_speed_windows(position_reports(spark, tables_dir))


def report_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received more than once, with copies and first and last arrival."""
    return tm.report_duplicates(position_reports(spark, tables_dir))


def fines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines and fined vehicles per expressway and event-time hour."""
    return tm.fines_per_hour(position_reports(spark, tables_dir))


def segment_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments slow (mean under 40 mph) for five or more consecutive windows."""
    return tm.segment_congestion(position_reports(spark, tables_dir))


def lane_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per lane class and the ramp share, per segment."""
    return tm.lane_usage(position_reports(spark, tables_dir))


def unregistered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of single vehicles among the reports that unregistered ones send under one id."""
    return shared_id_trips(position_reports(spark, tables_dir))


#: Travel times known by this time are learned from; later reports are forecast.
FORECAST_FROM = 7200


def travel_time_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each vehicle takes for its next five miles, forecast from the first two hours, and how long it took."""
    times = written(forecast.travel_times(position_reports(spark, tables_dir)), "travel-times")
    known = times.where(F.col("time_s").cast("long") + F.col("actual_seconds") < FORECAST_FROM)
    learned = written(forecast.learn(known), "learned-times")
    return forecast.forecast(times.where(F.col("time_s") >= FORECAST_FROM), learned).select(
        "vid", "xway", "dir", "time_s", "predicted_seconds", "actual_seconds")
