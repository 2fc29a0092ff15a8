"""Streaming jobs over small landing folders built by the tests."""

import glob
import os
import time

from pyspark.sql import functions as F

from roadwatch.schema import POSITION_REPORTS_SCHEMA, TEXT_LINES_SCHEMA
from roadwatch.streaming import jobs

END = 2147483647  # a report time after every other, used to close all windows


def land(spark, rows, schema, landing, index):
    """Write rows as one Parquet file in the landing folder, newest last."""
    stage = f"{landing}_stage/{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
    src = glob.glob(f"{stage}/part-*.parquet")[0]
    os.makedirs(landing, exist_ok=True)
    dst = f"{landing}/{index:04d}.parquet"
    os.replace(src, dst)
    t = time.time() + index
    os.utime(dst, (t, t))


def report(t, vid, spd, received, seg=10, pos=16090, xway=0, d=0):
    """An invented position report for the test."""
    from datetime import datetime, timezone

    return (t, vid, spd, xway, 1, d, seg, pos, datetime.fromtimestamp(received, tz=timezone.utc))


def test_late_split_is_exact_across_batches(spark, scratch):
    batches = [
        [report(100, 1, 50, 1), report(30, 2, 50, 2), report(39, 3, 50, 2)],
        [report(200, 4, 50, 3), report(140, 5, 50, 4), report(139, 6, 50, 5), report(139, 7, 50, 3)],
        [report(10, 8, 50, 6), report(260, 9, 50, 7), report(205, 10, 50, 7)],
    ]
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    for i, b in enumerate(batches):
        land(spark, b, POSITION_REPORTS_SCHEMA, landing, i)
        jobs.run(jobs.start_report_lateness(spark, landing, out, f"{scratch}/chk"))
    late = {r.vid for r in spark.read.parquet(f"{out}/late").collect()}
    on_time = {r.vid for r in spark.read.parquet(f"{out}/on_time").collect()}
    # Late: more than 60 below the largest time received strictly earlier.
    assert late == {2, 3, 6, 8}
    assert on_time == {1, 4, 5, 7, 9, 10}


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [report(30 * i, i % 3, 80 + i, i) for i in range(20)]
    land(spark, rows[:10], POSITION_REPORTS_SCHEMA, landing, 0)
    jobs.run(jobs.start_speed_fines(spark, landing, f"{scratch}/out", f"{scratch}/chk"))
    jobs.run(jobs.start_speed_fines(spark, landing, f"{scratch}/out", f"{scratch}/chk"))
    land(spark, rows[10:], POSITION_REPORTS_SCHEMA, landing, 1)
    jobs.run(jobs.start_speed_fines(spark, landing, f"{scratch}/out", f"{scratch}/chk"))
    got = sorted(r.time_s for r in spark.read.schema("time_s int, vid int, xway int, seg int, dir int, spd int")
                 .csv(f"{scratch}/out").collect())
    assert got == sorted(r[0] for r in rows if r[2] > 90)


def _count_windows(spark, scratch, batches):
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    for i, b in enumerate(batches):
        land(spark, b, POSITION_REPORTS_SCHEMA, landing, i)
    jobs.run(jobs.start_report_lateness(spark, landing, out, f"{scratch}/chk_late"))
    jobs.run(jobs.start_count_window(spark, out, f"{scratch}/cw", f"{scratch}/chk_cw"))
    return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/cw").select(
        "vid", "time_s", "window_size", "first_time").collect())


def test_report_at_epoch_reaches_the_state(spark, scratch):
    batches = [[report(0, 5, 0, 1)], [report(30, 5, 0, 2)], [report(END, -1, None, 3, seg=None, pos=None)]]
    assert _count_windows(spark, scratch, batches) == [(5, 0, 1, 0), (5, 30, 2, 0)]


def test_equal_times_in_later_batches_are_kept(spark, scratch):
    batches = [[report(30, 7, 0, i + 1)] for i in range(4)] + [[report(END, -1, None, 9, seg=None, pos=None)]]
    assert _count_windows(spark, scratch, batches) == [(7, 30, 1, 30), (7, 30, 2, 30), (7, 30, 3, 30), (7, 30, 4, 30)]


def test_out_of_order_stops_are_placed_by_time(spark, scratch):
    # 70 arrives after 90 and 120 but is within 60 s of them, so it is on time.
    batches = [[report(90, 7, 0, 1)], [report(60, 7, 0, 2), report(120, 7, 0, 2)], [report(70, 7, 0, 3)],
               [report(END, -1, None, 9, seg=None, pos=None)]]
    assert _count_windows(spark, scratch, batches) == [
        (7, 60, 1, 60), (7, 70, 2, 60), (7, 90, 3, 60), (7, 120, 4, 60)]


def test_word_count_updates(spark, scratch):
    from datetime import datetime, timezone

    landing = f"{scratch}/landing"
    now = datetime.fromtimestamp(1, tz=timezone.utc)
    for i, text in enumerate(["a a b", "a"]):
        land(spark, [(i, 1, i + 1, now, text)], TEXT_LINES_SCHEMA, landing, i)
        jobs.run(jobs.start_word_count(spark, landing, f"{scratch}/out", f"{scratch}/chk"))
    updates = sorted(tuple(r) for r in jobs.word_count_updates(spark, f"{scratch}/out").collect())
    assert updates == [(0, "a", 2), (0, "b", 1), (1, "a", 3)]
    assert sorted(tuple(r) for r in jobs.word_count_totals(spark, f"{scratch}/out").collect()) == [("a", 3), ("b", 1)]


def test_reports_outside_the_zone_still_close_crossings(spark, scratch):
    # Only the last report, outside the zone, moves event time past the crossing.
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    zone = [report(30 * i, 1, 80, i + 1, seg=52 + i, pos=1609 * (52 + i)) for i in range(5)]
    land(spark, zone, POSITION_REPORTS_SCHEMA, landing, 0)
    land(spark, [report(1000, 2, 50, 10, seg=3, pos=5000)], POSITION_REPORTS_SCHEMA, landing, 1)
    jobs.run(jobs.start_report_lateness(spark, landing, out, f"{scratch}/chk_late"))
    jobs.run(jobs.start_zone_trips(spark, out, f"{scratch}/trips", f"{scratch}/chk"))
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/trips").collect()]
    assert got == [(1, 0, 120, 120, True, True, 1609 * 52, 1609 * 56)]


def test_telematics_stream_job_outputs(spark, scratch):
    from datetime import datetime, timezone

    from roadwatch.schema import REPORT_LINES_SCHEMA
    from roadwatch.streaming.telematics import run_telematics_stream, telematics_stream_counts

    def at(s):
        return datetime.fromtimestamp(s, tz=timezone.utc)

    # Invented feed files for the test: two fines, one malformed line, one late report.
    first = [("f1.csv", 1, at(10), "100,1,95,0,1,0,10,16090"), ("f1.csv", 2, at(10), "1,2,3"),
             ("f1.csv", 3, at(10), "200,2,50,0,1,0,10,16090")]
    second = [("f2.csv", 1, at(20), "130,3,50,0,1,0,10,16090"), ("f2.csv", 2, at(20), "210,4,99,0,1,0,10,16090"),
              ("f2.csv", 3, at(20), f"{END},-1,1,0,1,0,0,0")]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, first, REPORT_LINES_SCHEMA, landing, 0)
    run_telematics_stream(spark, landing, out)
    land(spark, second, REPORT_LINES_SCHEMA, landing, 1)
    run_telematics_stream(spark, landing, out)
    counts = dict(telematics_stream_counts(spark, out).collect())
    assert counts == {"speed_fines": 2, "accident_alerts": 0, "average_speed_fines": 0, "late": 1, "quarantine": 1}


def test_rerun_of_a_batch_changes_nothing(spark, scratch):
    from roadwatch.streaming.lateness import split_late_batch

    rows = [report(100, 1, 50, 1), report(10, 2, 50, 2), report(120, 3, 50, 3)]
    batch = spark.createDataFrame(rows, POSITION_REPORTS_SCHEMA).withColumn("_us", F.unix_micros("received_at"))
    out = f"{scratch}/late"
    keep = [c for c in batch.columns if c != "_us"]
    for _ in range(2):  # the second call is a replay after a failure
        split_late_batch(batch, 0, out, ["_us"], F.floor(F.col("_us") / 1_000_000), "time_s", 60, keep)
    assert sorted(r.vid for r in spark.read.parquet(f"{out}/on_time").collect()) == [1, 3]
    assert [r.vid for r in spark.read.parquet(f"{out}/late").collect()] == [2]


def test_count_window_state_survives_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    batches = [[report(30, 7, 0, 1), report(60, 7, 0, 2)], [report(90, 7, 0, 3)], [report(300, 7, 0, 4)],
               [report(END, -1, None, 9, seg=None, pos=None)]]
    for i, b in enumerate(batches):
        land(spark, b, POSITION_REPORTS_SCHEMA, landing, i)
        jobs.run(jobs.start_report_lateness(spark, landing, out, f"{scratch}/chk_late"))
        jobs.run(jobs.start_count_window(spark, out, f"{scratch}/cw", f"{scratch}/chk_cw"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/cw").select(
        "vid", "time_s", "window_size", "first_time").collect())
    assert got == [(7, 30, 1, 30), (7, 60, 2, 30), (7, 90, 3, 30), (7, 300, 4, 30)]


def test_windowed_job_starts_before_any_report(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/late"
    os.makedirs(landing)
    jobs.run(jobs.start_report_lateness(spark, landing, out, f"{scratch}/chk_late"))
    jobs.run(jobs.start_sliding_speed_sum(spark, out, f"{scratch}/sums", f"{scratch}/chk"))
    assert spark.read.schema("vid int").parquet(f"{scratch}/sums").count() == 0


def test_many_reports_in_a_second_take_one_entry(spark):
    """Windows by counts equal those of single rows, and the state has one entry per second."""
    import random

    from roadwatch.streaming.count_window import _windows

    rng = random.Random(3)
    for size in (1, 2, 4):
        seconds = [(t, rng.choice([1, 1, 2, 3, 4, 9])) for t in range(40)]
        cut = rng.randrange(40)
        first, recent = _windows([], seconds[:cut], size)
        second, recent = _windows(recent, seconds[cut:], size)
        got = [row[:3] for row in first + second for _ in range(row[3])]
        times = [t for t, n in seconds for _ in range(n)]
        assert got == [(t, min(i + 1, size), times[max(0, i + 1 - size)]) for i, t in enumerate(times)]
        assert len(first + second) <= size * 40 and recent == (times[1 - size:] if size > 1 else [])


def _stream_outputs(spark, folder, batches, max_files=None):
    """Every windowed job's rows after each batch of reports has landed and all jobs have run."""
    late = f"{folder}/late"
    for i, rows in enumerate(batches):
        land(spark, rows, POSITION_REPORTS_SCHEMA, f"{folder}/landing", i)
        jobs.run(jobs.start_report_lateness(spark, f"{folder}/landing", late, f"{folder}/chk_late"))
        jobs.run(jobs.start_clean_reports(spark, late, f"{folder}/clean", f"{folder}/chk_clean", max_files=max_files))
        jobs.run(jobs.start_sliding_speed_sum(spark, late, f"{folder}/sums", f"{folder}/chk_sums", max_files=max_files))
        jobs.run(jobs.start_accident_alerts_count(spark, late, f"{folder}/alerts", f"{folder}/chk_alerts", max_files=max_files))
        jobs.run(jobs.start_accident_pairs(spark, f"{folder}/alerts", f"{folder}/pairs", f"{folder}/chk_pairs"))
    rows = lambda name: sorted(map(str, spark.read.parquet(f"{folder}/{name}").collect()))
    return {name: rows(name) for name in ("clean", "sums", "pairs")}


def test_restarts_and_file_limits_change_nothing(spark, scratch, monkeypatch):
    """The same reports as one backlog, as one taken file by file, and as they come."""
    import random

    from roadwatch.operators import telematics as tm
    from roadwatch.streaming import lateness

    rng = random.Random(5)
    stops = [report(start + 30 * i, vid, 0, start + 30 * i, pos=pos) for vid in range(12)
             for start, pos in [(rng.randrange(0, 900), rng.choice([100, 200]))] for i in range(rng.randrange(4, 12))]
    moving = [report(t, 50, 60, t + rng.choice([0, 5, 20])) for t in range(0, 1500, 30)]
    rows = sorted(stops + moving, key=lambda r: r[-1])
    resent = [(*r[:8], rows[i + 9][8]) for i, r in enumerate(rows[:-9]) if i % 5 == 0]
    rows = sorted(rows + resent, key=lambda r: r[-1])
    end = [report(END, -1, None, 9000, seg=None, pos=None)]
    whole = _stream_outputs(spark, f"{scratch}/whole", [rows + end])
    monkeypatch.setattr(lateness, "ROWS_PER_FILE", 25)
    assert _stream_outputs(spark, f"{scratch}/files", [rows + end], max_files=1) == whole
    third = len(rows) // 3
    cuts = [next(i for i in range(c, len(rows)) if rows[i][8] != rows[i - 1][8]) for c in (third, 2 * third)]
    assert _stream_outputs(spark, f"{scratch}/parts", [rows[:cuts[0]], rows[cuts[0]:cuts[1]], rows[cuts[1]:] + end]) == whole

    on_time = spark.read.parquet(f"{scratch}/whole/late/on_time").where("vid >= 0")
    pairs = tm.accident_pairs(tm.accident_alerts(on_time))
    assert whole["pairs"] and whole["pairs"] == sorted(map(str, pairs.select("xway", "dir", "seg", "pos", "vid_a", "vid_b").collect()))
    fields = on_time.columns[:8]
    first = on_time.groupBy(*fields).agg(F.min("received_at").alias("received_at"))
    assert [r for r in whole["clean"] if "vid=-1" not in r] == sorted(map(str, first.collect()))
    assert len(whole["clean"]) < on_time.count()
