"""Distinct vehicles by span, against exact counts."""

import random

from pyspark.sql import functions as F

from roadwatch.operators import spans
from roadwatch.plans.approx import vehicles_by_span
from roadwatch.session import written
from rows import reports_df


def check(got, quarters, longest):
    """``quarters``: the vehicles of each expressway and quarter."""
    want = {(x, a, b) for x, a in quarters for y, b in quarters if x == y and a <= b < a + longest}
    assert sorted((r.xway, r.from_quarter, r.to_quarter) for r in got) == sorted(want)
    for r in got:
        exact = len(set().union(*(v for (x, q), v in quarters.items() if x == r.xway and r.from_quarter <= q <= r.to_quarter)))
        assert abs(r.vehicles_estimate - exact) <= 0.05 * exact + 1


def test_spans_over_gaps_and_block_ends(spark):
    rng = random.Random(2)
    quarters = {(x, q): {rng.randrange(3000) for _ in range(rng.choice([1, 30, 700]))}
                for x in (0, 1) for q in (-9, -8, -1, 0, 3, 7, 8, 9, 15, 16, 40)}
    rows = [(900 * q + rng.choice([0, 899]), v, None, x, None, v % 2, None, None) for (x, q), ids in quarters.items() for v in ids]
    sketches = written(spans.quarter_sketches(reports_df(spark, rows + rows[:99])), "sketches")
    check(spans.vehicles_by_span(sketches, longest=8).collect(), quarters, 8)


def test_stored_reports(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/position_reports.parquet").groupBy("xway", F.floor(F.col("time_s") / 900).alias("q")).agg(F.collect_set("vid").alias("v")).collect()
    check(vehicles_by_span(spark, sf01).collect(), {(r.xway, r.q): set(r.v) for r in rows}, 96)
