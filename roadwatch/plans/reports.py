"""Queries over position reports: filters, order, event time, lateness, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.timecols import event_time, micros
from roadwatch.operators import telematics as tm
from roadwatch.operators.filters import in_zone, speeding, stationary
from roadwatch.operators.ordering import flag_late
from roadwatch.schema import LATE_SECONDS, REPORT_FIELDS, REPORT_HEADER, REPORT_SCHEMA, int_schema
from roadwatch.session import run_dir, shared_dir
from roadwatch.sinks.files import read_csv_folder, write_csv, write_text
from roadwatch.sources.tables import position_reports

ALL_COLUMNS = REPORT_FIELDS + ["received_at"]
# Sort order of reports: vehicle, then time, then the remaining fields.
REPORT_ORDER = ["vid", "time_s", "spd", "xway", "lane", "dir", "seg", "pos", "received_at"]
SPEED_FINE_SCHEMA = int_schema(tm.SPEED_FINE_COLUMNS)
ALERT_SCHEMA = int_schema(tm.ALERT_COLUMNS)
FINE_SCHEMA = int_schema(["vid", "time_start", "time_end"])
HEADED_SCHEMA = int_schema(REPORT_HEADER)
# Sort order of the stationary export, by header name: vehicle, time, then the rest.
EXPORT_ORDER = ["VID", "Time", "Spd", "XWay", "Lane", "Dir", "Seg", "Pos"]


def speeding_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reports faster than 90 mph."""
    return speeding(position_reports(spark, tables_dir)).select(*ALL_COLUMNS)


def zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reports in the control zone, segments 52 to 56."""
    return in_zone(position_reports(spark, tables_dir)).select(*ALL_COLUMNS)


def sorted_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports in numeric order of vehicle, then time, then the other fields.

    The sort range-partitions on the whole key, so the long run of vehicle 0
    is spread over several tasks by its times.
    """
    return sort_spread(position_reports(spark, tables_dir), REPORT_ORDER)


def sort_spread(df: DataFrame, order: list[str]) -> DataFrame:
    """Sort ascending by ``order`` (nulls first), with a unique row id as the
    last key: rows equal in every column are interchangeable, and the id lets
    the range partitioner split a large group of such copies across tasks."""
    keyed = df.withColumn("_row", F.monotonically_increasing_id())
    return keyed.orderBy(*[F.col(c).asc_nulls_first() for c in order], "_row").drop("_row")


def arrival_second(us):
    """The whole second of an arrival time in microseconds (0 when unknown)."""
    return F.coalesce(F.floor(us / 1_000_000), F.lit(0).cast("long"))


def with_lateness(reports: DataFrame, allowed: int = LATE_SECONDS) -> DataFrame:
    """Reports with ``max_seen`` (largest time_s received strictly earlier) and ``late``."""
    df = reports.withColumn("_us", micros(F.col("received_at")))
    out = flag_late(df, ["_us"], arrival_second(F.col("_us")), "time_s", allowed)
    return out.drop("_us")


def event_time_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with its event time and whether it arrived late."""
    flagged = with_lateness(position_reports(spark, tables_dir))
    return flagged.select(*ALL_COLUMNS, event_time(F.col("time_s")).alias("event_time"), "late")


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports arriving more than 60 s of event time behind earlier arrivals."""
    flagged = with_lateness(position_reports(spark, tables_dir))
    return flagged.where(F.col("late")).select(*ALL_COLUMNS, F.col("max_seen").cast("int").alias("max_seen"))


def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines, written as a headerless CSV folder and read back."""
    out = run_dir(spark, "speed_fines")
    write_csv(tm.speed_fines(position_reports(spark, tables_dir)), out)
    return read_csv_folder(spark, out, SPEED_FINE_SCHEMA)


def speed_fine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines as text lines, written as a text folder and read back."""
    out = run_dir(spark, "speed_fine_lines")
    write_text(tm.speed_fine_lines(position_reports(spark, tables_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def stationary_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped-vehicle reports, written as a headerless CSV folder and read back."""
    out = run_dir(spark, "stationary_reports")
    write_csv(tm.stationary_reports(position_reports(spark, tables_dir)), out)
    return read_csv_folder(spark, out, REPORT_SCHEMA)


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's eight fields as a headerless CSV folder, read back."""
    out = run_dir(spark, "report_export")
    write_csv(position_reports(spark, tables_dir).select(*REPORT_FIELDS), out)
    return read_csv_folder(spark, out, REPORT_SCHEMA)


def sort_stationary_export(spark: SparkSession, reports: DataFrame, out_dir: str) -> str:
    """Write stopped reports with a header, read them back by header names,
    sort by vehicle then time and write them again as one headed CSV file.

    Returns the folder of the sorted file. The sort runs in parallel and is
    checkpointed to the shared checkpoint folder, which keeps its partitions
    in order; only the final write of the one file runs in a single task.
    Without the checkpoint the single-file write would also do all the
    sorting in that one task.
    """
    headed = stationary(reports).select(*[F.col(c).alias(h) for c, h in zip(REPORT_FIELDS, REPORT_HEADER)])
    first = write_csv(headed, f"{out_dir}/stationary", header=True)
    back = read_csv_folder(spark, first, HEADED_SCHEMA, header=True)
    shared_dir(spark)
    ordered = sort_spread(back, EXPORT_ORDER).checkpoint(eager=True)
    return write_csv(ordered, f"{out_dir}/sorted", header=True, single_file=True)


def sorted_stationary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted stationary export, read back from the final file in its order."""
    out = run_dir(spark, "sorted_stationary_export")
    final = sort_stationary_export(spark, position_reports(spark, tables_dir), out)
    back = read_csv_folder(spark, final, HEADED_SCHEMA, header=True)
    return back.select(*[F.col(h).alias(c) for c, h in zip(REPORT_FIELDS, REPORT_HEADER)])
