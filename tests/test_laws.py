"""Relations that must hold between the queries' results."""

from pyspark.sql import functions as F

from roadwatch.plans import accidents, reports, vehicles, words, zones


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_word_counts_add_up(spark, odd):
    toks = words.tokens(spark, odd)
    counts = words.word_count(spark, odd)
    assert total(counts, "count") == toks.count()
    totals = words.distinct_word_count(spark, odd).first()
    assert totals.tokens == toks.count() and totals.words == counts.count()
    by_doc = words.word_count_by_doc(spark, odd).groupBy("word").agg(F.sum("count").alias("count"))
    assert by_doc.exceptAll(counts).count() == 0 and counts.exceptAll(by_doc).count() == 0
    assert toks.where(~F.col("word").rlike("^[a-z0-9_]+$")).count() == 0


def test_running_counts_end_at_totals(spark, odd):
    last = words.running_word_count(spark, odd).groupBy("word").agg(
        F.max("count").alias("count"), F.count(F.lit(1)).alias("n"))
    assert last.where(F.col("count") != F.col("n")).count() == 0
    counts = words.word_count(spark, odd)
    assert last.select("word", "count").exceptAll(counts).count() == 0


def test_fines_and_alerts_add_up(spark, odd):
    fines = reports.speed_fines(spark, odd).count()
    assert total(vehicles.speeding_by_vehicle(spark, odd), "fines") == fines
    alerts = accidents.accident_alerts(spark, odd).count()
    assert total(accidents.accidents_by_segment(spark, odd), "alerts") == alerts
    assert total(accidents.accident_episodes(spark, odd), "alerts") == alerts


def test_zone_views_agree(spark, odd):
    crossings = zones.zone_crossings(spark, odd)
    fined = {r.vid for r in zones.average_speed_fines(spark, odd).collect()}
    both = {r.vid for r in crossings.where(F.col("in_first") & F.col("in_last")).collect()}
    assert fined <= both
    assert {r.vid for r in zones.zone_average_speed(spark, odd).collect()} <= both


def test_shuffled_input_gives_the_same_alerts(spark, odd):
    from roadwatch.operators import telematics as tm
    from roadwatch.sources.tables import position_reports

    src = position_reports(spark, odd)
    shuffled = src.orderBy(F.rand(3)).repartition(5)
    a, b = tm.accident_alerts(src), tm.accident_alerts(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
