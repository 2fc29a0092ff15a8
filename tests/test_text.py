"""Tokenising and counting words."""

from pyspark.sql import functions as F

from roadwatch.operators import text as tx
from roadwatch.operators.ordering import running_count
from roadwatch.schema import TEXT_LINES_SCHEMA

TIMETABLE = [
    "The bus, the tram and the night bus:--",
    "'twas late; nobody waited at the stop",
    "Tram or bus? Both were late",
]


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")


def test_literal_lines(spark):
    toks = tx.tokens(lines(spark, TIMETABLE))
    assert toks.count() == 21
    counts = dict(tx.word_count(toks).collect())
    assert len(counts) == 14
    assert counts["the"] == 4 and counts["bus"] == 3
    assert counts["tram"] == counts["late"] == 2
    assert sum(1 for v in counts.values() if v == 1) == 10


def test_ascii_word_characters(spark):
    toks = tx.tokens(lines(spark, ["Café don't snake_case 42 Größe", "", "--", None, " \t "]), keep=["line_id"])
    got = [(r.line_id, r.position, r.word) for r in toks.orderBy("line_id", "position").collect()]
    assert got == [(0, i + 1, w) for i, w in enumerate(["caf", "don", "t", "snake_case", "42", "gr", "e"])]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count long")
    got = [tuple(r) for r in tx.top_words(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_running_count_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(400):
        # Copies share every column, like resent lines.
        row = (rnd.choice("abcde"), rnd.randrange(0, 5_000_000), rnd.randrange(3), rnd.randrange(2))
        rows.extend([row] * rnd.choice([1, 1, 1, 4]))
    df = spark.createDataFrame(rows, "word string, t long, line_id long, position int")
    got = running_count(df, ["word"], ["t", "line_id", "position"], F.floor(F.col("t") / 1_000_000), chunk=2)
    got_rows = sorted(tuple(r) for r in got.collect())
    expected = []
    seen = {}
    for row in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        seen[row[0]] = seen.get(row[0], 0) + 1
        expected.append((row[0], row[1], row[2], row[3], seen[row[0]]))
    assert got_rows == sorted(expected)


def test_running_count_spreads_one_second_over_tasks(spark):
    """All lines arrive in the same second, and one word is in each of them."""
    from datetime import datetime, timezone

    from roadwatch.operators.ordering import in_row_buckets
    from roadwatch.plans.words import running_words

    now = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(i, 1, i, now, "road ice road" if i % 2 else f"road w{i}") for i in range(2000)]
    lines = spark.createDataFrame(rows + rows[:7], TEXT_LINES_SCHEMA)
    ranges = in_row_buckets(lines, ["received_at", "line_id"], buckets=8).groupBy("bucket").count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 600
    got = running_words(lines).where("word = 'road'").orderBy("line_id", "position", "count").collect()
    assert [r["count"] for r in got] == list(range(1, 3011))


def test_frequent_word_doesnt_join_in_one_task(spark):
    """The word's rows are split although all have the same key."""
    from roadwatch.operators.text import word_weights

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        words = F.when(F.col("id") % 4 > 0, "road").otherwise(F.concat(F.lit("w"), "id"))
        counts = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("doc_id"), words.alias("word"), F.lit(1).cast("long").alias("count"))
        weights = word_weights(counts)
        assert weights.where("word = 'road'").agg(F.min("docs")).first()[0] == 150_000
        weights.collect()
        plan = weights._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_phrases_by_hand(spark):
    """"night bus" is a phrase; "the" is before many words, and no pair with it is one."""
    texts = ["night bus"] * 6 + [f"the w{i}" for i in range(40)] + ["the bus", "NIGHT, bus!", "alone", "", None]
    pairs = tx.neighbours(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    (row,) = tx.phrases(pairs).collect()
    assert (row.first_word, row.second_word, row["count"]) == ("night", "bus", 7)
    # Cells 7, 0, 1 and 40 of 48 pairs; expected are 7 * 8 / 48 and so on.
    import math

    want = 2 * (7 * math.log(7 * 48 / (7 * 8)) + 1 * math.log(1 * 48 / (41 * 8)) + 40 * math.log(40 * 48 / (41 * 40)))
    assert abs(row.score - want) < 1e-9
    assert tx.phrases(pairs.limit(0)).count() == 0
