"""Telematics rules over position reports, as DataFrame transformations.

Every function takes a DataFrame with the eight report fields (extra columns
are carried where noted) and returns a DataFrame. Thresholds are keyword
arguments with the defaults of ``roadwatch.schema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.formatting import joined_fields
from roadwatch.operators.filters import in_zone, located, speeding, stationary
from roadwatch.operators.intervals import merge_intervals, overlapping_pairs
from roadwatch.operators.sessions import gap_sessions
from roadwatch.operators.windows import sliding_count_window, with_sliding_windows
from roadwatch.schema import (
    ACCIDENT_REPORTS,
    ACCIDENT_SECONDS,
    LOCATION,
    METRES_PER_MILE,
    REPORT_FIELDS,
    REPORT_INTERVAL_SECONDS,
    SPEED_LIMIT_MPH,
    TRIP_GAP_SECONDS,
    WINDOW_SECONDS,
    WINDOW_SLIDE_SECONDS,
    ZONE_FIRST_SEGMENT,
    ZONE_LAST_SEGMENT,
    ZONE_LIMIT_MPH,
    ZONE_MIN_SECONDS,
)

SPEED_FINE_COLUMNS = ["time_s", "vid", "xway", "seg", "dir", "spd"]
ALERT_COLUMNS = ["time_start", "time_end", "vid", "xway", "seg", "dir", "pos"]


# Speed fines

def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """One fine per report faster than ``limit``: time_s, vid, xway, seg, dir, spd."""
    return speeding(reports, limit).select(*SPEED_FINE_COLUMNS)


def speed_fine_lines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Speed fines as text: six fields joined by a comma and a space."""
    return speed_fines(reports, limit).select(joined_fields(SPEED_FINE_COLUMNS).alias("line"))


def speeding_by_vehicle(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Per vehicle with fines: fines, max_spd, first_time, last_time."""
    return speeding(reports, limit).groupBy("vid").agg(
        F.count(F.lit(1)).alias("fines"),
        F.max("spd").alias("max_spd"),
        F.min("time_s").alias("first_time"),
        F.max("time_s").alias("last_time"),
    )


def speeding_by_segment(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Per (xway, dir, seg): speeding reports and distinct speeding vehicles."""
    return speeding(reports, limit).where(F.col("seg").isNotNull()).groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("vid").alias("vehicles")
    )


# Stopped vehicles and accidents

def stationary_reports(reports: DataFrame) -> DataFrame:
    """Reports with speed zero, the eight fields."""
    return stationary(reports).select(*REPORT_FIELDS)


def stationary_by_location(reports: DataFrame) -> DataFrame:
    """Per exact place: stopped reports, distinct vehicles, first and last time."""
    return located(stationary(reports)).groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("vid").alias("vehicles"),
        F.min("time_s").alias("first_time"),
        F.max("time_s").alias("last_time"),
    )


def span(start: str, end: str) -> Column:
    """``end`` minus ``start`` in 64 bits, as any two 32-bit values may be compared.

    Where a result column is an ``int``, a difference beyond it is null.
    """
    return F.col(end).cast("long") - F.col(start).cast("long")


def count_window(reports: DataFrame, size: int = ACCIDENT_REPORTS) -> DataFrame:
    """Per stopped report: vid, time_s, window_size and first_time of the
    sliding count window of the last ``size`` stopped reports of its vehicle."""
    return sliding_count_window(stationary(reports).select("vid", "time_s"), ["vid"], "time_s", size)


def accident_alerts(reports: DataFrame, reports_needed: int = ACCIDENT_REPORTS,
                    within: int = ACCIDENT_SECONDS) -> DataFrame:
    """An alert for each stopped report whose ``reports_needed - 1``-th
    predecessor at the same place and vehicle is less than ``within`` s earlier."""
    stops = located(stationary(reports)).select("vid", *LOCATION, "time_s")
    windows = sliding_count_window(stops, ["vid", *LOCATION], "time_s", reports_needed,
                                   first_col="time_start")
    alerts = windows.where(
        (F.col("window_size") == reports_needed) & (span("time_start", "time_s") < within)
    )
    return alerts.select(F.col("time_start"), F.col("time_s").alias("time_end"), "vid", "xway", "seg", "dir", "pos")


def accident_alerts_sliding(reports: DataFrame, reports_needed: int = ACCIDENT_REPORTS,
                            size: int = WINDOW_SECONDS, slide: int = WINDOW_SLIDE_SECONDS) -> DataFrame:
    """An alert per vehicle, place and sliding window holding at least
    ``reports_needed`` stopped reports."""
    stops = located(stationary(reports)).select("vid", *LOCATION, "time_s")
    windowed = with_sliding_windows(stops, "time_s", size, slide)
    counted = windowed.groupBy("vid", *LOCATION, "window_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("time_s").alias("time_start"), F.max("time_s").alias("time_end")
    )
    return counted.where(F.col("_n") >= reports_needed).select(
        "window_start", "time_start", "time_end", "vid", "xway", "seg", "dir", "pos"
    )


def accidents_by_segment(alerts: DataFrame) -> DataFrame:
    """Per (xway, dir, seg): alerts and distinct alerting vehicles."""
    return alerts.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("vid").alias("vehicles")
    )


def accident_episodes(alerts: DataFrame) -> DataFrame:
    """Alerts of one vehicle at one place merged while their intervals
    overlap or touch: vid, place, first_time, last_time, alerts."""
    return merge_intervals(alerts, ["vid", *LOCATION], "time_start", "time_end").select(
        "vid", *LOCATION, "first_time", "last_time", "alerts"
    )


def accident_pairs(alerts: DataFrame) -> DataFrame:
    """Pairs of vehicle ids with overlapping alerts at one place."""
    episodes = accident_episodes(alerts)
    return overlapping_pairs(episodes, LOCATION, "vid", "first_time", "last_time")


# Control zone and average speed

def _zone_partials() -> list:
    return [
        F.bool_or(F.col("seg") == ZONE_FIRST_SEGMENT).alias("_f"),
        F.bool_or(F.col("seg") == ZONE_LAST_SEGMENT).alias("_l"),
        F.min("pos").alias("_pmin"),
        F.max("pos").alias("_pmax"),
    ]


def _zone_summary() -> list:
    return [
        F.max("time_s").alias("time_end"),
        F.bool_or("_f").alias("in_first"),
        F.bool_or("_l").alias("in_last"),
        F.min("_pmin").alias("min_pos"),
        F.max("_pmax").alias("max_pos"),
    ]


def _crossing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "vid", "time_start", "time_end", span("time_start", "time_end").try_cast("int").alias("elapsed"),
        "in_first", "in_last", "min_pos", "max_pos",
    )


def zone_crossings(reports: DataFrame, first: int = ZONE_FIRST_SEGMENT, last: int = ZONE_LAST_SEGMENT) -> DataFrame:
    """Per vehicle in the zone: time span, end segments seen, positions covered."""
    zone = in_zone(reports, first, last)
    crossed = zone.groupBy("vid").agg(
        F.min("time_s").alias("time_start"),
        F.max("time_s").alias("time_end"),
        F.bool_or(F.col("seg") == first).alias("in_first"),
        F.bool_or(F.col("seg") == last).alias("in_last"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )
    return _crossing_columns(crossed)


def zone_trips(reports: DataFrame, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Zone crossings per vehicle, split where zone reports are ``gap`` s or more apart."""
    zone = in_zone(reports)
    trips = gap_sessions(zone, ["vid"], "time_s", gap, _zone_partials(), _zone_summary())
    return _crossing_columns(trips)


def average_speed_fines(reports: DataFrame, min_seconds: int = ZONE_MIN_SECONDS) -> DataFrame:
    """Vehicles seen in both end segments whose zone span is under ``min_seconds``."""
    c = zone_crossings(reports)
    return c.where(F.col("in_first") & F.col("in_last") & (F.col("elapsed") < min_seconds)).select(
        "vid", "time_start", "time_end"
    )


def average_speed_fines_trips(reports: DataFrame, min_seconds: int = ZONE_MIN_SECONDS,
                              gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Average-speed fines per zone crossing (crossings split at ``gap``)."""
    t = zone_trips(reports, gap)
    return t.where(F.col("in_first") & F.col("in_last") & (F.col("elapsed") < min_seconds)).select(
        "vid", "time_start", "time_end"
    )


def _measured_zone(reports: DataFrame) -> DataFrame:
    zone = in_zone(reports).where(F.col("pos").isNotNull())
    return zone.groupBy("vid").agg(
        F.min("time_s").alias("time_start"),
        F.max("time_s").alias("time_end"),
        (F.max("pos").cast("long") - F.min("pos").cast("long")).alias("distance"),
        F.bool_or(F.col("seg") == ZONE_FIRST_SEGMENT).alias("in_first"),
        F.bool_or(F.col("seg") == ZONE_LAST_SEGMENT).alias("in_last"),
    ).where(F.col("in_first") & F.col("in_last"))


def average_speed_fines_measured(reports: DataFrame, limit_mph: int = ZONE_LIMIT_MPH) -> DataFrame:
    """Fines where distance covered over elapsed time exceeds ``limit_mph``,
    compared exactly in 64-bit integers."""
    z = _measured_zone(reports)
    lhs = F.col("distance").cast("long") * 3600
    rhs = F.lit(limit_mph * METRES_PER_MILE).cast("long") * span("time_start", "time_end")
    return z.where(lhs > rhs).select("vid", "time_start", "time_end")


def zone_average_speed(reports: DataFrame) -> DataFrame:
    """Measured average speed in mph across the zone per vehicle seen at both ends."""
    z = _measured_zone(reports).where(F.col("time_end") > F.col("time_start"))
    elapsed = span("time_start", "time_end").cast("double")
    mph = F.col("distance").cast("double") * 3600.0 / (F.lit(float(METRES_PER_MILE)) * elapsed)
    return z.select("vid", "time_start", "time_end", F.col("distance").try_cast("int").alias("distance"),
                    mph.alias("avg_mph"))


# Vehicles, segments and windows

def vehicle_speed_summary(reports: DataFrame) -> DataFrame:
    """Per vehicle: reports, time span, min, max and mean speed."""
    return reports.groupBy("vid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time_s").alias("first_time"),
        F.max("time_s").alias("last_time"),
        F.min("spd").alias("min_spd"),
        F.max("spd").alias("max_spd"),
        F.avg("spd").alias("avg_spd"),
    )


def vehicle_trips(reports: DataFrame, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips per vehicle split at gaps of ``gap`` s or more."""
    partial = [
        F.count(F.lit(1)).alias("_n"),
        F.min("seg").alias("_smin"), F.max("seg").alias("_smax"),
        F.min("pos").alias("_pmin"), F.max("pos").alias("_pmax"),
    ]
    merge = [
        F.max("time_s").alias("time_end"),
        F.sum("_n").alias("reports"),
        F.min("_smin").alias("min_seg"), F.max("_smax").alias("max_seg"),
        (F.max("_pmax").cast("long") - F.min("_pmin").cast("long")).try_cast("int").alias("distance"),
    ]
    trips = gap_sessions(reports, ["vid"], "time_s", gap, partial, merge)
    return trips.select("vid", "time_start", "time_end", F.col("reports").cast("long").alias("reports"),
                        "min_seg", "max_seg", "distance")


def missing_report_gaps(reports: DataFrame, interval: int = REPORT_INTERVAL_SECONDS) -> DataFrame:
    """Consecutive distinct report times of a vehicle more than ``interval`` apart."""
    times = reports.select("vid", "time_s").distinct()
    prev = F.lag("time_s").over(Window.partitionBy("vid").orderBy("time_s"))
    gaps = times.select("vid", prev.alias("prev_time"), F.col("time_s").alias("next_time"))
    gap = span("prev_time", "next_time")
    return gaps.where(gap > interval).withColumn("gap", gap.try_cast("int"))


def sliding_speed_sum(reports: DataFrame, size: int = WINDOW_SECONDS, slide: int = WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Per vehicle and sliding window: last report time and sum of speeds."""
    windowed = with_sliding_windows(reports.select("vid", "time_s", "spd"), "time_s", size, slide)
    return windowed.groupBy("vid", "window_start").agg(
        F.max("time_s").alias("last_time"), F.sum(F.col("spd").cast("long")).alias("sum_spd")
    )


def segment_speed_windows(reports: DataFrame, size: int = WINDOW_SECONDS, slide: int = WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Per segment and sliding window: reports, distinct vehicles, mean speed."""
    seen = reports.where(F.col("seg").isNotNull()).select("xway", "dir", "seg", "vid", "time_s", "spd")
    windowed = with_sliding_windows(seen, "time_s", size, slide)
    return windowed.groupBy("xway", "dir", "seg", "window_start").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("vid").alias("vehicles"), F.avg("spd").alias("avg_spd")
    )


# Data quality and time profiles

def report_duplicates(reports: DataFrame) -> DataFrame:
    """Reports received more than once (retransmits and exact copies): the
    eight fields, copies, and first and last arrival."""
    return reports.groupBy(*REPORT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).where(F.col("copies") > 1)


def fines_per_hour(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Speed fines and fined vehicles per expressway and hour of event time."""
    hour = F.floor(F.col("time_s") / 3600).cast("int")
    return speeding(reports, limit).groupBy("xway", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("fines"), F.countDistinct("vid").alias("vehicles")
    )


def segment_congestion(reports: DataFrame, below_mph: float = 40.0, min_windows: int = 5,
                       size: int = WINDOW_SECONDS, slide: int = WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Runs of at least ``min_windows`` consecutive sliding windows in which a
    segment's mean speed is below ``below_mph``: place, first and last window
    start, number of windows and the lowest mean speed."""
    slow = segment_speed_windows(reports, size, slide).where(F.col("avg_spd") < below_mph)
    runs = gap_sessions(
        slow, ["xway", "dir", "seg"], "window_start", slide + 1,
        [F.min("avg_spd").alias("_low"), F.count(F.lit(1)).alias("_k")],
        [F.max("window_start").alias("last_window"), F.sum("_k").alias("windows"), F.min("_low").alias("min_avg_spd")],
        start_col="first_window",
    )
    return runs.where(F.col("windows") >= min_windows).select(
        "xway", "dir", "seg", F.col("first_window").cast("int").alias("first_window"),
        F.col("last_window").cast("int").alias("last_window"), F.col("windows").cast("long").alias("windows"),
        "min_avg_spd",
    )


def accident_clearance(reports: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per accident episode, the first later report of the vehicle with a
    positive speed (``moving_again``, null if none) and ``clearance_s``, the
    seconds from the episode's last alert to it.

    Episode ends and the distinct moving seconds of vehicles with episodes
    are put in one table and scanned once per vehicle in time order, so no
    vehicle's reports are paired with its episodes; a vehicle holds at most
    one row per second of its history plus its episodes.
    """
    episodes = accident_episodes(alerts)
    cols = ["vid", *LOCATION, "first_time", "last_time"]
    marks = episodes.select(*cols, F.col("last_time").alias("_t"), F.lit(1).alias("_kind"))
    # Only vehicles with an episode matter; AQE sizes this semi-join at run time.
    moving = reports.where(F.col("spd") > 0).select("vid", F.col("time_s").alias("_t")).distinct()
    moving = moving.join(episodes.select("vid").distinct(), "vid", "left_semi")
    moving = moving.select("vid", *[F.lit(None).cast("int").alias(c) for c in cols[1:]], "_t", F.lit(0).alias("_kind"))
    # From the latest second back, so that each row extends the frame of the one
    # before. An episode end sorts before moving seconds equal to it, so the
    # next moving second found is strictly later.
    w = Window.partitionBy("vid").orderBy(F.desc("_t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, -1)
    both = marks.unionByName(moving)
    nxt = both.withColumn("_next", F.min(F.when(F.col("_kind") == 0, F.col("_t"))).over(w)).where(F.col("_kind") == 1)
    return nxt.select(
        *cols, F.col("_next").cast("int").alias("moving_again"),
        span("last_time", "_next").try_cast("int").alias("clearance_s"),
    )


def lane_usage(reports: DataFrame) -> DataFrame:
    """Per expressway, direction and segment: reports on the entry ramp (lane
    0), the travel lanes (1-3) and the exit ramp (lane 4), reports with no
    lane, and the share of reports with a known lane that are on a ramp."""
    lane = F.col("lane")
    counted = reports.where(F.col("seg").isNotNull()).groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(lane == 0, 1)).alias("entry_ramp"),
        F.count(F.when(lane.between(1, 3), 1)).alias("travel"),
        F.count(F.when(lane == 4, 1)).alias("exit_ramp"),
        F.count(F.when(lane.isNull(), 1)).alias("no_lane"),
    )
    known = F.col("reports") - F.col("no_lane")
    share = F.when(known > 0, (F.col("entry_ramp") + F.col("exit_ramp")) / known)
    return counted.withColumn("ramp_share", share.cast("double"))
