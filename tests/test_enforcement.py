"""Notices, trips and speed spread on small invented reports, with results worked out by hand."""

from rows import collect, reports_df

from roadwatch.operators import enforcement
from roadwatch.operators.text import word_weights


def report(time_s, vid, spd, seg=10):
    return (time_s, vid, spd, 1, 2, 0, seg, None if seg is None else seg * 1609)


def test_spread_of_exactly_the_threshold_does_not_alert(spark):
    reports = reports_df(spark, [report(0, 1, 40), report(0, 2, 80), report(0, 3, 40, 11), report(90, 4, 82, 11), report(0, 5, 0, 12)])
    got = collect(enforcement.speed_variance_alerts(reports), "seg", "window_start", "reports", "min_spd", "max_spd", "avg_spd", "spread")
    assert got == [(11, 0, 2, 40, 82, 61.0, 21.0)]


def test_trips_split_at_the_gap(spark):
    rows = [report(0, 1, 50, 3), report(0, 1, 50, 2), report(119, 1, 50, 5), report(239, 1, 50, 2),
            report(10, 2, 50, 2), report(50, 2, 50, 5), report(0, 0, 50, 2), report(5, 3, 50, None)]
    got = collect(enforcement.origin_destination(reports_df(spark, rows + rows)), "from_seg", "to_seg", "trips", "avg_seconds", "median_seconds")
    assert got == [(2, 2, 1, 0.0, 0.0), (2, 5, 2, 79.5, 79.5)]


def test_one_notice_per_offence(spark):
    rows = [report(0, 1, 95), report(30, 1, 99), report(30, 1, 60), report(60, 1, None), report(90, 1, 90), report(120, 1, 91),
            report(239, 1, 92), report(359, 1, 93), report(0, 0, 200),
            report(1000, 2, 80, 52), report(1200, 2, 80, 56)]
    notices = enforcement.fine_notices(reports_df(spark, rows + rows)).collect()
    assert sorted(map(tuple, notices), key=lambda r: r[:4]) == [
        (1, "speed", 0, 30, 99), (1, "speed", 120, 239, 92), (1, "speed", 359, 359, 93)]
    near = [report(1000, 2, 80, 52), report(1100, 2, 80, 54), report(1200, 2, 80, 56)]
    assert [tuple(r) for r in enforcement.fine_notices(reports_df(spark, near)).collect()] == [(2, "average", 1000, 1200, None)]


def test_word_of_every_document_weighs_nothing(spark):
    counts = spark.createDataFrame([(1, "road", 3), (2, "road", 1), (2, "ice", 2)], "doc_id long, word string, count long")
    got = {(r.doc_id, r.word): (r.docs, round(r.weight, 6)) for r in word_weights(counts).collect()}
    assert got == {(1, "road"): (2, 0.0), (2, "road"): (2, 0.0), (2, "ice"): (1, 1.386294)}
