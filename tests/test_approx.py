"""Approximate queries stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from roadwatch.operators import text as tx
from roadwatch.plans import approx, words
from roadwatch.sources.tables import position_reports, text_lines


def test_distinct_words_within_two_percent(spark, sf01):
    est = words.approx_distinct_words(spark, sf01).first()[0]
    exact = tx.word_count(tx.tokens(text_lines(spark, sf01))).count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters(spark, sf01):
    counts = {r.word: r["count"] for r in tx.word_count(tx.tokens(text_lines(spark, sf01))).collect()}
    total = sum(counts.values())
    got = {r.word: r.count_estimate for r in words.approx_top_words(spark, sf01).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.01 * counts[w]


def test_vehicles_per_segment(spark, sf01):
    exact = {
        (r.xway, r.dir, r.seg): r.n
        for r in position_reports(spark, sf01).where(F.col("seg").isNotNull())
        .groupBy("xway", "dir", "seg").agg(F.countDistinct("vid").alias("n")).collect()
    }
    got = {(r.xway, r.dir, r.seg): r.vehicles_estimate for r in approx.approx_vehicles_per_segment(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1


def test_speed_quantiles_rank_error(spark, sf01):
    df = position_reports(spark, sf01).where(F.col("seg").isNotNull() & F.col("spd").isNotNull())
    values = {}
    for r in df.groupBy("xway", "dir", "seg").agg(F.sort_array(F.collect_list("spd")).alias("s")).collect():
        values[(r.xway, r.dir, r.seg)] = r.s
    got = approx.approx_speed_quantiles(spark, sf01).collect()
    assert len(got) == len(values)
    for r in got:
        s = values[(r.xway, r.dir, r.seg)]
        n = len(s)
        assert r.reports == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
