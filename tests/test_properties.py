"""Property tests: operators against plain Python on random small tables."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import telematics as tm
from roadwatch.operators.windows import sliding_count_window
from rows import reports_df

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

times = st.lists(st.tuples(st.integers(0, 3), st.integers(-200, 900)), min_size=1, max_size=60)


@SETTINGS
@given(times)
def test_trips_split_at_gaps(spark, rows):
    data = [(t, vid, 50, 0, 1, 0, (t % 100) // 10, t * 10) for vid, t in rows]
    got = sorted((r.vid, r.time_start, r.time_end, r.reports) for r in tm.vehicle_trips(reports_df(spark, data)).collect())
    by_vid = defaultdict(list)
    for vid, t in rows:
        by_vid[vid].append(t)
    expected = []
    for vid, ts in by_vid.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev >= 120:
                expected.append((vid, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        expected.append((vid, start, prev, n))
    assert got == sorted(expected)


@SETTINGS
@given(times, st.integers(1, 5))
def test_count_windows(spark, rows, size):
    df = spark.createDataFrame(rows, "k int, t int")
    got = sorted(tuple(r) for r in sliding_count_window(df, ["k"], "t", size, chunk=3).collect())
    by_key = defaultdict(list)
    for k, t in rows:
        by_key[k].append(t)
    expected = []
    for k, ts in by_key.items():
        ts.sort()
        for i, t in enumerate(ts):
            lo = max(0, i - size + 1)
            expected.append((k, t, i - lo + 1, ts[lo]))
    assert got == sorted(expected)
