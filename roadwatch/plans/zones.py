"""Queries on the control zone: crossings, trips and average-speed fines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import telematics as tm
from roadwatch.operators.section import section_crossings
from roadwatch.plans.reports import FINE_SCHEMA
from roadwatch.session import run_dir
from roadwatch.sinks.files import read_csv_folder, write_csv
from roadwatch.sources.tables import position_reports


def zone_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: zone time span, end segments seen, positions covered."""
    return tm.zone_crossings(position_reports(spark, tables_dir))


def zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone crossings split at gaps of 120 s or more."""
    return tm.zone_trips(position_reports(spark, tables_dir))


def average_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines (fixed 300 s rule), written as CSV and read back."""
    out = run_dir(spark, "average_speed_fines")
    write_csv(tm.average_speed_fines(position_reports(spark, tables_dir)), out)
    return read_csv_folder(spark, out, FINE_SCHEMA)


def average_speed_fines_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines judged from the distance actually covered."""
    return tm.average_speed_fines_measured(position_reports(spark, tables_dir))


def average_speed_fines_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines per zone crossing."""
    return tm.average_speed_fines_trips(position_reports(spark, tables_dir))


def zone_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured average zone speed per vehicle seen at both ends."""
    return tm.zone_average_speed(position_reports(spark, tables_dir))


def section_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings of the control zone timed from end to end, and which were too fast."""
    return section_crossings(position_reports(spark, tables_dir))
