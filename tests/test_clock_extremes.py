"""Reports with corrupt clocks at both ends of the 32-bit range don't stop a query."""

import pytest

from roadwatch.operators import enforcement
from roadwatch.operators import telematics as tm
from roadwatch.schema import POSITION_REPORTS_SCHEMA
from roadwatch.streaming import jobs
from rows import reports_df
from test_streaming import END, land, report

LOW, HIGH = -(2**31), 2**31 - 1


@pytest.mark.parametrize("spd", [0, 95])
def test_all_jobs_finish(spark, spd):
    rows = [(t, 5, spd, 1, 2, 0, seg, pos) for t in (LOW, LOW + 30, 0, 30, 60, 90, HIGH) for seg, pos in ((52, LOW), (56, HIGH))]
    df = reports_df(spark, rows)
    alerts = tm.accident_alerts(df)
    assert alerts.count() == (2 if spd == 0 else 0)  # four stops within 90 s, at both places
    assert tm.accident_clearance(df, alerts).count() == alerts.count()
    (crossing,) = tm.zone_crossings(df).collect()
    assert (crossing.time_start, crossing.time_end, crossing.elapsed) == (LOW, HIGH, None)
    for job in (tm.average_speed_fines, tm.average_speed_fines_measured, tm.average_speed_fines_trips, tm.zone_average_speed,
                tm.missing_report_gaps, tm.vehicle_trips):
        job(df).collect()


def test_clearance_needs_a_later_second(spark):
    stop = [(t, 5, 0, 1, 2, 0, 10, 17000) for t in (0, 30, 60, 90)]
    df = reports_df(spark, [*stop, (90, 5, 40, 1, 2, 0, 11, 18000), (150, 5, 40, 1, 2, 0, 11, 18100), (180, 5, 40, 1, 2, 0, 11, 18200)])
    (row,) = tm.accident_clearance(df, tm.accident_alerts(df)).collect()
    assert (row.last_time, row.moving_again, row.clearance_s) == (90, 150, 60)


# The lowest time lies 22 s after the start of a window that no 32-bit number can name; three more such windows hold it.
# Times up to 90 s later lie in fewer of these.
FIRST_WINDOW = LOW + 8


@pytest.mark.parametrize("spd", [0, 95])
def test_windows_before_the_lowest_time_are_left_out(spark, spd):
    rows = [(t, v, spd + v, 1, 2, 0, 10, 16090) for t in (LOW, LOW + 30, LOW + 60, LOW + 90, HIGH) for v in (0, 5)]
    df = reports_df(spark, rows)
    sums = {(r.vid, r.window_start): (r.last_time, r.sum_spd) for r in tm.sliding_speed_sum(df).collect()}
    assert min(w for _, w in sums) == FIRST_WINDOW
    assert sums[5, FIRST_WINDOW] == (LOW + 90, 3 * (spd + 5)) and sums[0, FIRST_WINDOW + 60] == (LOW + 90, spd)
    assert min(r.window_start for r in tm.segment_speed_windows(df).collect()) == FIRST_WINDOW
    slow = tm.segment_congestion(df, below_mph=200, min_windows=1).collect()
    assert min(r.first_window for r in slow) == FIRST_WINDOW
    assert tm.accident_alerts_sliding(df).count() == 0  # the one window with all four stops has no number
    uneven = enforcement.speed_variance_alerts(df, threshold=2).collect()
    assert min(r.window_start for r in uneven) == FIRST_WINDOW


def test_streams_pass_the_lowest_time(spark, scratch):
    landing, late = f"{scratch}/landing", f"{scratch}/late"
    stops = [report(LOW + 30 * i, 5, 0, i + 1) for i in range(5)]
    land(spark, [*stops, report(END, -1, None, 99, seg=None, pos=None)], POSITION_REPORTS_SCHEMA, landing, 0)
    jobs.run(jobs.start_report_lateness(spark, landing, late, f"{scratch}/chk_late"))
    for _ in range(2):  # the second run finds nothing new
        jobs.run(jobs.start_sliding_speed_sum(spark, late, f"{scratch}/sums", f"{scratch}/chk_sums"))
        jobs.run(jobs.start_accident_alerts(spark, late, f"{scratch}/alerts", f"{scratch}/chk_alerts"))
    sums = spark.read.parquet(f"{scratch}/sums").where("vid = 5").collect()
    assert sorted(r.window_start for r in sums) == [FIRST_WINDOW + 30 * i for i in range(4)]
    alerts = spark.read.schema("window_start int, time_start int, time_end int").csv(f"{scratch}/alerts").collect()
    assert [tuple(r) for r in alerts] == [(FIRST_WINDOW, LOW + 30, LOW + 120)]
