"""Operators against brute-force versions on small tables with copies and ties."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadwatch.operators.intervals import merge_intervals, overlapping_pairs
from roadwatch.operators.ordering import flag_late, max_before
from roadwatch.operators.windows import sliding_count_window


def keyed_times(seed, n=300, keys=4, span=400, copies=(1, 1, 1, 5)):
    """Random (key, time) rows made up for the test, some repeated."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        row = (rnd.randrange(keys), rnd.randrange(-span // 4, span))
        rows.extend([row] * rnd.choice(copies))
    return rows


def brute_count_window(rows, size):
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        for i, t in enumerate(ts):
            lo = max(0, i - size + 1)
            out.append((k, t, i - lo + 1, ts[lo]))
    return sorted(out)


def test_count_window_with_copies(spark):
    rows = keyed_times(1)
    df = spark.createDataFrame(rows, "k int, t int")
    for size in (1, 2, 4):
        got = sliding_count_window(df, ["k"], "t", size, chunk=2)
        assert sorted(tuple(r) for r in got.collect()) == brute_count_window(rows, size)


def test_count_window_hot_group_of_copies(spark):
    rows = [(0, 5)] * 50 + [(0, 3)] * 2 + [(0, 9)]
    df = spark.createDataFrame(rows, "k int, t int")
    got = sliding_count_window(df, ["k"], "t", 4, chunk=7)
    assert sorted(tuple(r) for r in got.collect()) == brute_count_window(rows, 4)


def test_max_before_excludes_ties(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(0, 50), rnd.randrange(0, 1000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "arrival long, value int")
    got = max_before(df, ["arrival"], F.floor(F.col("arrival") / 7), "value", "seen")
    expected = []
    for a, v in rows:
        earlier = [w for b, w in rows if b < a]
        expected.append((a, v, max(earlier) if earlier else None))
    assert sorted(tuple(r) for r in got.select("arrival", "value", "seen").collect()) == sorted(expected, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))


def test_flag_late_threshold(spark):
    rows = [(1, 100), (2, 40), (3, 39), (3, 200), (4, 140), (5, 139)]
    df = spark.createDataFrame(rows, "arrival long, t int")
    got = {(r.arrival, r.t): r.late for r in flag_late(df, ["arrival"], F.col("arrival"), "t", 60).collect()}
    assert got == {(1, 100): False, (2, 40): False, (3, 39): True, (3, 200): False, (4, 140): False, (5, 139): True}


def brute_merge(rows):
    by_key = defaultdict(list)
    for k, s, e in rows:
        by_key[k].append((s, e))
    out = []
    for k, iv in by_key.items():
        iv.sort()
        cur = None
        for s, e in iv:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((k, *cur))
                cur = [s, e, 1]
        out.append((k, *cur))
    return sorted(out)


def test_merge_intervals(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(200):
        s = rnd.randrange(0, 2000)
        rows.extend([(rnd.randrange(3), s, s + rnd.randrange(0, 120))] * rnd.choice([1, 1, 2]))
    rows += [(7, 0, 10), (7, 10, 20), (7, 21, 30)]
    df = spark.createDataFrame(rows, "k int, s int, e int")
    got = merge_intervals(df, ["k"], "s", "e", count_col="n")
    assert sorted(tuple(r) for r in got.select("k", "first_time", "last_time", "n").collect()) == brute_merge(rows)


def test_overlapping_pairs(spark):
    rnd = random.Random(13)
    rows = []
    for _ in range(150):
        s = rnd.randrange(0, 1500)
        rows.append((rnd.randrange(2), rnd.randrange(8), s, s + rnd.randrange(0, 400)))
    df = spark.createDataFrame(rows, "place int, id int, s int, e int")
    got = overlapping_pairs(df, ["place"], "id", "s", "e", bucket_seconds=50)
    expected = set()
    for p, a, sa, ea in rows:
        for q, b, sb, eb in rows:
            if p == q and a < b and sa <= eb and sb <= ea:
                expected.add((p, a, b))
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(set(got_rows))
    assert set(got_rows) == expected
