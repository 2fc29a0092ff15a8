"""Streaming telematics and word-count jobs.

Jobs without event-time state (speed fines, stopped reports) read the
report landing folder directly and append to a CSV folder. Windowed and
stateful jobs read the on-time reports published by the lateness stage
(``lateness.start_late_split``), so exactly the late reports are left out;
their watermark trails the newest report by one second more than the late
limit, which never drops an on-time report and closes windows as soon as
no on-time report can still fall into them.

Every ``start_*`` function returns the running ``StreamingQuery``. With
``available_now=True`` the query processes what has landed and stops;
running it again with the same checkpoint picks up files landed since.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.timecols import micros
from roadwatch.operators import telematics as tm
from roadwatch.operators.ingest import judge_lines
from roadwatch.operators.text import tokens
from roadwatch.plans.reports import ALERT_SCHEMA, arrival_second
from roadwatch.schema import (
    ACCIDENT_REPORTS, ACCIDENT_SECONDS, LATE_SECONDS, LOCATION, POSITION_REPORTS_SCHEMA, REPORT_FIELDS, TRIP_GAP_SECONDS,
    WINDOW_SECONDS, WINDOW_SLIDE_SECONDS, ZONE_FIRST_SEGMENT, ZONE_LAST_SEGMENT, ZONE_MIN_SECONDS,
)
from roadwatch.streaming.count_window import stream_count_windows
from roadwatch.streaming.lateness import split_late_batch, start_late_split
from roadwatch.streaming.publish import ensure_folder, publish
from roadwatch.streaming.sources import (
    feed_stream, kept_above_watermark, report_seconds, report_stream, stream_time, text_stream,
)

ON_TIME_SCHEMA = T.StructType(POSITION_REPORTS_SCHEMA.fields + [T.StructField("batch", T.LongType())])
FEED_REPORT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in REPORT_FIELDS]
    + [T.StructField("batch", T.LongType())]
)


def start_csv(df: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append a stream's rows to a headerless CSV folder."""
    return _start(df, "csv", out, checkpoint, available_now=available_now)


def _start(df: DataFrame, fmt: str, out: str, checkpoint: str, mode: str = "append", available_now: bool = True):
    w = df.writeStream.format(fmt).outputMode(mode).option("path", out).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def _timed(reports: DataFrame, delay: int) -> DataFrame:
    return reports.withColumn("event_time", stream_time(F.col("time_s"))).withWatermark("event_time", f"{delay} seconds")


def watermark_delay(allowed: int = LATE_SECONDS) -> int:
    """Watermark delay for on-time input: Spark drops rows at or below the
    watermark, late rows are those more than ``allowed`` below the maximum."""
    return allowed + 1


# Stateless jobs over the raw report stream

def start_speed_fines(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                      max_files: int | None = None):
    """Append one fine per report above the limit to a headerless CSV folder."""
    return _start(tm.speed_fines(report_stream(spark, landing, max_files)), "csv", out, checkpoint,
                  available_now=available_now)


def start_stationary_reports(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                             max_files: int | None = None):
    """Append every stopped report to a headerless CSV folder."""
    return _start(tm.stationary_reports(report_stream(spark, landing, max_files)), "csv", out, checkpoint,
                  available_now=available_now)


# The lateness stage

def start_report_lateness(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          allowed: int = LATE_SECONDS, available_now: bool = True, max_files: int | None = None):
    """Split landed reports into ``on_time`` and ``late`` folders under ``out_dir``,
    in order of ``received_at``. ``max_files`` caps the files per micro-batch."""
    stream = report_stream(spark, landing, max_files).withColumn("_us", micros(F.col("received_at")))
    return start_late_split(stream, out_dir, checkpoint, ["_us"], arrival_second(F.col("_us")), "time_s",
                            allowed, keep=[*REPORT_FIELDS, "received_at"], available_now=available_now)


def on_time_reports(spark: SparkSession, lateness_dir: str, max_files: int | None = None,
                    schema: T.StructType = ON_TIME_SCHEMA) -> DataFrame:
    """The reports on time, as a stream; ``max_files`` caps the files per micro-batch, for
    example after a downtime, and doesn't change any result."""
    return report_stream(spark, f"{lateness_dir}/on_time", max_files, schema)


# Windowed and stateful jobs over on-time reports

def sliding_speed_sums(reports: DataFrame, delay: int) -> DataFrame:
    r = _timed(reports, delay)
    w = F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{WINDOW_SLIDE_SECONDS} seconds")
    agg = r.groupBy("vid", w.alias("w")).agg(
        F.max("time_s").alias("last_time"), F.sum(F.col("spd").cast("long")).alias("sum_spd")
    )
    windows = agg.select("vid", report_seconds(F.col("w.start")).alias("window_start"), "last_time", "sum_spd")
    return windows.where(F.col("window_start").isNotNull())


def start_sliding_speed_sum(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                            delay: int = watermark_delay(), available_now: bool = True,
                            max_files: int | None = None):
    """Per vehicle and two-minute window every 30 s: last time and speed sum, as Parquet."""
    return _start(sliding_speed_sums(on_time_reports(spark, lateness_dir, max_files), delay), "parquet", out, checkpoint,
                  available_now=available_now)


def _stopped_located(r: DataFrame) -> DataFrame:
    cond = F.col("spd") == 0
    for c in LOCATION:
        cond = cond & F.col(c).isNotNull()
    return r.where(kept_above_watermark(cond, F.col("event_time")))


def sliding_alerts(reports: DataFrame, delay: int, reports_needed: int = ACCIDENT_REPORTS) -> DataFrame:
    stops = _stopped_located(_timed(reports, delay))
    w = F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{WINDOW_SLIDE_SECONDS} seconds")
    agg = stops.groupBy("vid", *LOCATION, w.alias("w")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("time_s").alias("time_start"), F.max("time_s").alias("time_end")
    )
    return agg.where(F.col("_n") >= reports_needed).select(
        report_seconds(F.col("w.start")).alias("window_start"), "time_start", "time_end",
        "vid", "xway", "seg", "dir", "pos",
    ).where(F.col("window_start").isNotNull())


def start_accident_alerts(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                          delay: int = watermark_delay(), available_now: bool = True,
                          max_files: int | None = None):
    """Accident alerts from sliding two-minute windows, appended to a headerless CSV folder."""
    return _start(sliding_alerts(on_time_reports(spark, lateness_dir, max_files), delay), "csv", out, checkpoint,
                  available_now=available_now)


def count_window_alerts(reports: DataFrame, delay: int, reports_needed: int = ACCIDENT_REPORTS,
                        within: int = 120) -> DataFrame:
    stops = _stopped_located(_timed(reports, delay)).select("vid", *LOCATION, "time_s", "event_time")
    types = {c: T.IntegerType() for c in ["vid", *LOCATION]}
    windows = stream_count_windows(stops, ["vid", *LOCATION], reports_needed, types, forget_after=within)
    alerts = windows.where((F.col("window_size") == reports_needed) & (F.col("time_s").cast("long") - F.col("first_time") < within))
    return alerts.select(F.col("first_time").alias("time_start"), F.col("time_s").alias("time_end"),
                         "vid", "xway", "seg", "dir", "pos")


def start_accident_alerts_count(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                                delay: int = watermark_delay(), available_now: bool = True,
                                max_files: int | None = None):
    """Accident alerts from per-vehicle, per-place count windows kept as state."""
    return _start(count_window_alerts(on_time_reports(spark, lateness_dir, max_files), delay), "csv", out, checkpoint,
                  available_now=available_now)


def count_windows(reports: DataFrame, delay: int, size: int = ACCIDENT_REPORTS) -> DataFrame:
    r = _timed(reports, delay)
    stops = r.where(kept_above_watermark(F.col("spd") == 0, F.col("event_time"))).select("vid", "time_s", "event_time")
    return stream_count_windows(stops, ["vid"], size, {"vid": T.IntegerType()})


def start_count_window(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                       delay: int = watermark_delay(), available_now: bool = True,
                       max_files: int | None = None):
    """Count windows of the last four stopped reports per vehicle, as Parquet."""
    return _start(count_windows(on_time_reports(spark, lateness_dir, max_files), delay), "parquet", out, checkpoint,
                  available_now=available_now)


def zone_sessions(reports: DataFrame, delay: int, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    r = _timed(reports, delay)
    zone = r.where(kept_above_watermark(F.col("seg").between(ZONE_FIRST_SEGMENT, ZONE_LAST_SEGMENT), F.col("event_time")))
    # A session window joins rows exactly its gap apart, but crossings split there; times are whole seconds.
    agg = zone.groupBy("vid", F.session_window("event_time", f"{gap - 1} seconds").alias("s")).agg(
        F.min("time_s").alias("time_start"), F.max("time_s").alias("time_end"),
        F.bool_or(F.col("seg") == ZONE_FIRST_SEGMENT).alias("in_first"),
        F.bool_or(F.col("seg") == ZONE_LAST_SEGMENT).alias("in_last"),
        F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
    )
    return agg.select("vid", "time_start", "time_end", (F.col("time_end").cast("long") - F.col("time_start")).try_cast("int").alias("elapsed"),
                      "in_first", "in_last", "min_pos", "max_pos")


def start_zone_trips(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                     delay: int = watermark_delay(), available_now: bool = True,
                     max_files: int | None = None):
    """Zone crossings closed after a 120 s gap, as Parquet."""
    return _start(zone_sessions(on_time_reports(spark, lateness_dir, max_files), delay), "parquet", out, checkpoint,
                  available_now=available_now)


def trip_fines(reports: DataFrame, delay: int, min_seconds: int = ZONE_MIN_SECONDS) -> DataFrame:
    s = zone_sessions(reports, delay)
    return s.where(F.col("in_first") & F.col("in_last") & (F.col("elapsed") < min_seconds)).select(
        "vid", "time_start", "time_end")


def start_average_speed_fines(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                              delay: int = watermark_delay(), available_now: bool = True,
                              max_files: int | None = None):
    """Average-speed fines per crossing, appended to a headerless CSV folder once it has ended."""
    return _start(trip_fines(on_time_reports(spark, lateness_dir, max_files), delay), "csv", out, checkpoint,
                  available_now=available_now)


# Streams behind others

def clean_reports(reports: DataFrame, delay: int) -> DataFrame:
    """Each distinct report once, with the arrival of its first copy.

    A report is given out once no copy of it can be on time any more, and is
    forgotten then. Copies agree in all eight fields, nulls included.
    """
    return _timed(reports, delay).groupBy("event_time", *REPORT_FIELDS).agg(F.min("received_at").alias("received_at")).drop("event_time")


def start_clean_reports(spark: SparkSession, lateness_dir: str, out: str, checkpoint: str,
                        delay: int = watermark_delay(), available_now: bool = True,
                        max_files: int | None = None):
    """On-time reports without resent ones, as Parquet."""
    return _start(clean_reports(on_time_reports(spark, lateness_dir, max_files), delay), "parquet", out, checkpoint,
                  available_now=available_now)


def alert_pairs(alerts: DataFrame, others: DataFrame, within: int = ACCIDENT_SECONDS) -> DataFrame:
    """Pairs of vehicles with alerts at one place that share a second, each pair and place once.

    Both arguments are streams of the same alerts, in order of ``time_end``
    from batch to batch. As an alert lasts less than ``within`` s, it is kept
    only that long; found pairs are remembered for good, so that none is
    reported again.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        timed = df.withColumn("end", stream_time(F.col("time_end"))).withWatermark("end", "1 second")
        timed = timed.dropDuplicates(["end", "time_start", "vid", *LOCATION])
        return timed.select(*[F.col(c).alias(f"{c}_{name}") for c in [*LOCATION, "vid", "time_start", "time_end", "end"]])

    same = [F.col(f"{c}_a") == F.col(f"{c}_b") for c in LOCATION]
    meet = ((F.col("vid_a") < F.col("vid_b")) & (F.col("time_start_a") <= F.col("time_end_b")) & (F.col("time_start_b") <= F.col("time_end_a"))
            & (F.col("end_b") >= F.col("end_a") - F.expr(f"INTERVAL {within} SECONDS"))
            & (F.col("end_b") <= F.col("end_a") + F.expr(f"INTERVAL {within} SECONDS")))
    pairs = side(alerts, "a").join(side(others, "b"), reduce(and_, same) & meet)
    columns = [*[F.col(f"{c}_a").alias(c) for c in LOCATION], "vid_a", "vid_b"]
    return pairs.select(*columns).dropDuplicates()


def start_accident_pairs(spark: SparkSession, alerts_dir: str, out: str, checkpoint: str, available_now: bool = True):
    """Pairs of vehicles stopped together, as Parquet, from the folder that ``start_accident_alerts_count`` fills."""
    ensure_folder(spark, alerts_dir)
    alerts, others = (spark.readStream.schema(ALERT_SCHEMA).csv(alerts_dir) for _ in range(2))
    return _start(alert_pairs(alerts, others), "parquet", out, checkpoint, available_now=available_now)


# Feed ingest

def _judged_feed(batch: DataFrame) -> DataFrame:
    return judge_lines(batch).withColumn("line", F.when(~F.col("accepted"), F.col("line")))


def start_report_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, available_now: bool = True,
                        max_files: int | None = None):
    """Judge landed feed files; publish accepted reports and rejected lines per batch
    under ``out_dir/judged`` (partitioned by ``accepted``)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        judged = _judged_feed(batch)
        publish(spark, f"{out_dir}/judged", f"batch={batch_id}",
                lambda path: judged.write.partitionBy("accepted").parquet(path))

    w = feed_stream(spark, landing, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def ingested_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted reports written by ``start_report_ingest``."""
    return spark.read.parquet(f"{out_dir}/judged").where(F.col("accepted").cast("boolean")).select(
        "file_name", "line_no", "landed_at", *REPORT_FIELDS)


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/judged").where(~F.col("accepted").cast("boolean")).select(
        "file_name", "line_no", "line", "reason")


def start_feed_lateness(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        allowed: int = LATE_SECONDS, available_now: bool = True, max_files: int | None = None):
    """Judge landed feed files, publish the quarantine, and split accepted
    reports into on-time and late in order of landing, file and line."""
    order = ["_us", "file_name", "line_no"]
    bucket = F.struct(F.col("_us"), F.col("file_name"), F.floor(F.col("line_no") / 65536))

    def each(batch: DataFrame, batch_id: int) -> None:
        judged = _judged_feed(batch).persist()
        try:
            publish(spark, f"{out_dir}/quarantine", f"batch={batch_id}",
                    lambda path: judged.where(~F.col("accepted")).select("file_name", "line_no", "line", "reason")
                    .write.parquet(path))
            accepted = judged.where(F.col("accepted")).withColumn("_us", micros(F.col("landed_at")))
            split_late_batch(accepted, batch_id, out_dir, order, bucket, "time_s", allowed,
                             ["file_name", "line_no", "landed_at", *REPORT_FIELDS])
        finally:
            judged.unpersist()

    for folder in ("on_time", "late", "progress", "quarantine"):
        ensure_folder(spark, f"{out_dir}/{folder}")
    w = feed_stream(spark, landing, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


# Word counts

def start_word_count(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                     print_updates: bool = False, print_rows: int = 20, available_now: bool = True, max_files: int | None = None):
    """Running word counts: after each batch, publish the changed words with
    their new totals under ``out_dir/updates/batch=<id>`` (and print up to ``print_rows``)."""
    counts = tokens(text_stream(spark, landing, max_files)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def each(batch: DataFrame, batch_id: int) -> None:
        if print_updates:
            batch.show(print_rows, truncate=False)
        publish(spark, f"{out_dir}/updates", f"batch={batch_id}", lambda path: batch.write.parquet(path))

    w = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def word_count_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every update emitted: ``batch, word, count``."""
    return spark.read.parquet(f"{out_dir}/updates").select("batch", "word", "count")


def word_count_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final totals: each word's count in the last batch that updated it."""
    return word_count_updates(spark, out_dir).groupBy("word").agg(
        F.max_by("count", "batch").cast("long").alias("count"))


def run(query) -> None:
    """Wait for an available-now query to finish; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_console(df: DataFrame, mode: str = "update", available_now: bool = True, rows: int = 20):
    """Print up to ``rows`` rows of each micro-batch to standard output."""
    w = df.writeStream.format("console").outputMode(mode).option("truncate", "false").option("numRows", rows)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
