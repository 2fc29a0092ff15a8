"""Stopped vehicles: 22 made-up reports of four vehicles, 30 s apart.

Each tuple is (vid, first time, reports, xway, lane, dir, seg, pos); expanding
them gives every report with speed 0.
"""

import random

from pyspark.sql import functions as F

from roadwatch.operators import telematics as tm
from rows import reports_df

STOPS = [
    (9, 600, 6, 4, 2, 0, 12, 19500),
    (310, 615, 5, 4, 2, 0, 12, 19500),
    (1200, 900, 1, 7, 1, 1, 80, 129000),
    (27, 3000, 10, 5, 3, 1, 53, 85500),
]


def sample_rows():
    out = []
    for vid, first, n, xway, lane, d, seg, pos in STOPS:
        for i in range(n):
            out.append((first + 30 * i, vid, 0, xway, lane, d, seg, pos))
    return out


def test_counts(spark):
    rows = sample_rows()
    random.Random(7).shuffle(rows)
    df = reports_df(spark, rows)
    assert tm.stationary_reports(df).count() == 22
    assert tm.zone_crossings(df).agg(F.sum(F.lit(1))).first()[0] == 1
    assert df.where(F.col("seg").between(52, 56)).count() == 10
    assert tm.sliding_speed_sum(df).count() == 34
    assert tm.speed_fines(df).count() == 0
    assert tm.average_speed_fines(df).count() == 0
    alerts = tm.accident_alerts(df)
    assert alerts.count() == 12
    assert tm.accident_alerts_sliding(df).count() == 12
    first = alerts.orderBy("time_start", "vid").first()
    assert tuple(first) == (600, 690, 9, 4, 12, 0, 19500)


def test_alert_counts_per_stop(spark):
    df = reports_df(spark, sample_rows())
    got = dict(tm.accident_alerts(df).groupBy("vid").count().collect())
    expected = {vid: max(0, n - 3) for vid, _, n, *_ in STOPS if n >= 4}
    assert got == expected


def test_sorted_export_is_numeric(spark, scratch):
    from roadwatch.plans.reports import sort_stationary_export

    rows = sample_rows()
    random.Random(3).shuffle(rows)
    final = sort_stationary_export(spark, reports_df(spark, rows), scratch)
    import glob

    files = [f for f in glob.glob(f"{final}/part-*") if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos"
    body = [tuple(int(x) for x in line.split(",")) for line in lines[1:]]
    assert body == sorted(sample_rows(), key=lambda r: (r[1], r[0]))
    vids = [r[1] for r in body]
    assert list(dict.fromkeys(vids)) == [9, 27, 310, 1200]
