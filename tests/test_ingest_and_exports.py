"""Ingest of the feed table, strict mode, and the file outputs."""


import pytest

from roadwatch.plans import reports
from roadwatch.sinks.files import write_csv


def test_export_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    write_csv(df, f"{scratch}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/out")


def test_speed_fine_lines_format(spark):
    from roadwatch.operators import telematics as tm
    from rows import reports_df

    df = reports_df(spark, [(3120, 40213, 97, 0, 1, 1, 55, 88000), (5, 7, 91, 1, 1, 0, None, None), (6, 8, 90, 1, 1, 0, 3, 5000)])
    got = sorted(r.line for r in tm.speed_fine_lines(df).collect())
    assert got == ["3120, 40213, 0, 55, 1, 97", "5, 7, 1, , 0, 91"]


def test_report_export_round_trip(spark, odd):
    from roadwatch.sources.tables import position_reports
    from roadwatch.schema import REPORT_FIELDS

    back = reports.report_export(spark, odd)
    src = position_reports(spark, odd).select(*REPORT_FIELDS)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_plans_push_filters_and_prune_columns(spark, sf001):
    from roadwatch.operators import telematics as tm
    from roadwatch.sources.tables import position_reports

    plan = tm.speed_fines(position_reports(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(spd), GreaterThan(spd,90)]" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
