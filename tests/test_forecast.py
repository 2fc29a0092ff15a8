"""Travel times against a direct search, and the forecast's accuracy on the stored reports."""

import random

from pyspark.sql import functions as F

from roadwatch.operators import forecast
from roadwatch.plans.vehicles import travel_time_forecast
from rows import reports_df


def test_times_equal_a_direct_search(spark):
    rng = random.Random(4)
    rows = []
    for vid in range(30):
        t, pos, d = rng.randrange(-500, 500), 50_000, vid % 2
        for _ in range(60):
            rows.append((t, vid, rng.choice([40, 60, None]), 1, 1, d, 3, rng.choice([pos] * 20 + [None])))
            t += rng.choice([30] * 30 + [1, 119, 120])
            pos += (1 if d == 0 else -1) * rng.choice([0, 700, 900, 900, -300, 8045])
    tracks = {}
    for t, vid, spd, _, _, d, _, pos in rows:
        if vid and spd is not None and pos is not None:
            track = tracks.setdefault((vid, d), {})
            track[t] = min(pos, track.get(t, pos))
    want = set()
    for (vid, d), track in tracks.items():
        times = sorted(track)
        for i, t in enumerate(times):
            for before, u in zip(times[i:], times[i + 1:]):
                if u - before >= 120:
                    break
                if (track[u] - track[t]) * (1 if d == 0 else -1) >= 8045:
                    want.add((vid, d, t, u - t))
                    break
    got = forecast.travel_times(reports_df(spark, rows + rows[::5])).select("vid", "dir", "time_s", "actual_seconds").collect()
    assert len(want) > 300 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_forecast_beats_the_mean(spark, sf01):
    got = travel_time_forecast(spark, sf01).cache()
    times = forecast.travel_times(spark.read.parquet(f"{sf01}/position_reports.parquet"))
    mean = times.where("time_s + actual_seconds < 7200").agg(F.avg("actual_seconds")).first()[0]
    error = lambda guess: F.avg(F.abs(F.col("actual_seconds") - guess))
    row = got.agg(F.count("*").alias("n"), error(F.col("predicted_seconds")).alias("ours"), error(F.lit(mean)).alias("plain")).first()
    assert row.n > 5000 and row.ours < 0.5 * row.plain


def test_nothing_learned(spark):
    times = spark.createDataFrame([(1, 1, 0, 9000, 300, 55.0)], "vid int, xway int, dir int, time_s int, actual_seconds int, recent_mph double")
    assert [r.predicted_seconds for r in forecast.forecast(times, forecast.learn(times.limit(0))).collect()] == [None]
    other = times.withColumn("recent_mph", F.lit(2.0)).withColumn("actual_seconds", F.lit(900))
    assert [r.predicted_seconds for r in forecast.forecast(times, forecast.learn(other)).collect()] == [900.0]
