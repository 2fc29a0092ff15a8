"""Summaries per vehicle, segment and hour on a few invented reports, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import telematics as tm
from rows import collect, reports_df


def report(time_s, vid, spd, seg=10, lane=2, pos=None):
    return (time_s, vid, spd, 1, lane, 0, seg, pos if pos is not None or seg is None else seg * 1609)


def test_duplicates_count_copies_with_equal_nulls(spark):
    rows = [report(0, 1, 50), report(0, 1, 50), report(0, 1, 50), report(0, 1, 51), report(0, 1, None, None), report(0, 1, None, None)]
    df = reports_df(spark, rows).withColumn("received_at", F.timestamp_seconds(F.lit(100)))
    got = tm.report_duplicates(df).collect()
    assert sorted((r.spd or 0, r.seg, r.copies) for r in got) == [(0, None, 2), (50, 10, 3)]
    assert all(r.first_received == r.last_received for r in got)


def test_fines_fall_into_the_hour_of_their_time(spark):
    rows = [report(3599, 1, 91), report(3600, 1, 99), report(3700, 2, 99), report(3800, 2, 99), report(-1, 3, 99), report(0, 4, 90)]
    assert collect(tm.fines_per_hour(reports_df(spark, rows)), "xway", "hour", "fines", "vehicles") == [(1, -1, 1, 1), (1, 0, 1, 1), (1, 1, 3, 2)]


def test_speeding_counts_per_segment(spark):
    rows = [report(0, 1, 91), report(30, 1, 92), report(0, 2, 95), report(0, 2, 90), report(0, 3, 99, 11), report(0, 3, 99, None)]
    assert collect(tm.speeding_by_segment(reports_df(spark, rows)), "seg", "reports", "vehicles") == [(10, 3, 2), (11, 1, 1)]


def test_windows_hold_120_seconds(spark):
    rows = [report(0, 1, 30), report(119, 1, 50), report(119, 2, None), report(5, 3, 10, None)]
    got = collect(tm.segment_speed_windows(reports_df(spark, rows)), "window_start", "reports", "vehicles", "avg_spd")
    assert got == [(-90, 1, 1, 30.0), (-60, 1, 1, 30.0), (-30, 1, 1, 30.0), (0, 3, 2, 40.0), (30, 2, 2, 50.0), (60, 2, 2, 50.0), (90, 2, 2, 50.0)]


def test_congestion_needs_five_slow_windows_in_a_row(spark):
    slow = [report(0, 1, 20), report(30, 1, 39), report(300, 1, 39)]  # windows -90 to 30, and 210 to 300
    got = collect(tm.segment_congestion(reports_df(spark, slow)), "seg", "first_window", "last_window", "windows", "min_avg_spd")
    assert got == [(10, -90, 30, 5, 20.0)]
    assert tm.segment_congestion(reports_df(spark, [report(0, 1, 40), report(30, 1, 40)])).count() == 0


def test_lanes_and_share_of_ramps(spark):
    rows = [report(0, 1, 50, lane=lane) for lane in (0, 1, 2, 3, 4, 4, None)] + [report(0, 1, 50, 11, None), report(0, 1, 50, None, 0)]
    got = tm.lane_usage(reports_df(spark, rows)).orderBy("seg").collect()
    assert [tuple(r)[2:] for r in got] == [(10, 7, 1, 3, 2, 1, 0.5), (11, 1, 0, 0, 0, 1, None)]


def test_gaps_are_over_30_seconds(spark):
    rows = [report(t, 1, 50) for t in (0, 30, 30, 61, 200)] + [report(-100, 2, 50)]
    assert collect(tm.missing_report_gaps(reports_df(spark, rows)), "vid", "prev_time", "next_time", "gap") == [(1, 30, 61, 31), (1, 61, 200, 139)]


def test_speeds_without_a_value_dont_count(spark):
    rows = [report(5, 1, 10), report(90, 1, None), report(30, 1, 35), report(7, 2, None)]
    got = tm.vehicle_speed_summary(reports_df(spark, rows)).orderBy("vid").collect()
    assert [tuple(r) for r in got] == [(1, 3, 5, 90, 10, 35, 22.5), (2, 1, 7, 7, None, None, None)]


def test_zone_speed_from_distance_and_time(spark):
    rows = [report(0, 1, 60, 52, pos=84000), report(200, 1, 60, 56, pos=91000), report(0, 2, 60, 52), report(90, 2, 60, 55)]
    (row,) = tm.zone_average_speed(reports_df(spark, rows)).collect()
    assert tuple(row)[:4] == (1, 0, 200, 7000) and row.avg_mph == pytest.approx(78.3095, abs=1e-3)
