"""Versions of hourly traffic: whole ones or none, and a batch twice changes nothing."""

from datetime import datetime, timezone

from roadwatch.plans import history
from roadwatch.schema import REPORT_LINES_SCHEMA
from roadwatch.sinks.versions import VersionedTable

NOW = datetime(2026, 4, 7, 5, tzinfo=timezone.utc)


def lines(spark, *texts):
    """Made-up feed lines."""
    return spark.createDataFrame([("f.csv", i, NOW, t) for i, t in enumerate(texts, 1)], REPORT_LINES_SCHEMA)


def test_batches_build_on_each_other(spark, scratch):
    table, rejected = VersionedTable(spark, f"{scratch}/traffic"), VersionedTable(spark, f"{scratch}/rejected")
    first = lines(spark, "0,1,50,1,1,0,7,11300", "30,1,60,1,1,0,7,11900", "-1,2,60,1,1,0,7,11900", "bad")
    late = lines(spark, "30,1,60,1,1,0,7,11900", "60,0,10,1,1,0,7,12000", "4000,3,70,1,1,0,8,13000")
    history.add_batch(table, rejected, first, "a")
    for _ in range(2):
        history.add_batch(table, rejected, late, "b")
    history.add_batch(table, rejected, lines(spark, "", "1,2"), "c")  # no accepted line
    history.add_batch(table, rejected, first, "d")  # resent
    read = lambda v: sorted(tuple(r) for r in table.read("traffic", history.TRAFFIC, v).collect())
    assert table.versions() == ["a", "b", "d"]
    assert read("a") == [(1, 0, 7, -1, 1, 1, 60.0), (1, 0, 7, 0, 2, 1, 55.0)]
    assert read("b") == read("d") == [(1, 0, 7, -1, 1, 1, 60.0), (1, 0, 7, 0, 3, 2, 40.0), (1, 0, 8, 1, 1, 1, 70.0)]
    assert table.parts("b") == table.parts("d")
    assert sorted(r.line for r in rejected.read("lines", history.REJECTED).collect()) == ["", "1,2", "bad", "bad"]


def test_unfinished_versions_are_not_seen(spark, scratch):
    """What a writer left behind when it was lost, with or without a torn manifest, doesn't count."""
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.versions() == [] and table.read("x", "n int").count() == 0
    table.commit("1", {"x": [table.write(spark.range(3).selectExpr("int(id) n"), "x")]})
    table.write(spark.range(9).selectExpr("int(id) n"), "x")
    with open(f"{scratch}/t/manifests/manifest-torn.json", "w") as file:
        file.write('{"version": "2", "parts": {"x": ["')
    assert table.versions() == ["1"] and table.read("x", "n int").count() == 3
