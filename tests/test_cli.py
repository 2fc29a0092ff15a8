"""The command line and the query catalogue."""

from roadwatch.__main__ import main


def test_cli_writes_a_query(spark, sf001, scratch):
    assert main(["speeding_by_vehicle", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 5
