"""Corrections of notices, on small invented reports and on the stored tables."""

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import enforcement
from roadwatch.plans import enforcement as plans
from roadwatch.plans.reports import with_lateness
from roadwatch.sources.tables import position_reports
from rows import reports_df


def test_each_kind_of_correction(spark):
    def report(time_s, vid, spd, late=False, seg=10):
        return (time_s, vid, spd, 1, int(late), 0, seg, seg * 1609)  # the lane marks late reports

    rows = [
        report(0, 1, 95), report(30, 1, 95, late=True),                                # lasts longer
        report(0, 2, 95), report(30, 2, 95), report(30, 2, 120, late=True),            # was faster
        report(30, 3, 95), report(0, 3, 95, late=True),                                # began earlier
        report(0, 4, 95, late=True),                                                   # was missed
        report(0, 5, 95), report(100, 5, 95), report(50, 5, 60, late=True),            # was two
        report(0, 6, 95), report(0, 6, 95, late=True), report(900, 6, 50, late=True),  # stays
        report(0, 0, 95, late=True),                                                   # not registered
        report(0, 7, 50, seg=52), report(110, 7, 50, seg=56), report(220, 7, 50, seg=56, late=True),
        report(0, 8, 50, seg=52), report(110, 8, 50, seg=54, late=True), report(200, 8, 50, seg=56),
    ]
    flagged = reports_df(spark, rows + rows).withColumn("late", F.col("lane") == 1)
    got = sorted(enforcement.late_report_corrections(flagged).collect())
    assert [tuple(r) for r in got] == [
        (1, "speed", 0, "change", 30, 95),
        (2, "speed", 0, "change", 30, 120),
        (3, "speed", 0, "issue", 30, 95),
        (3, "speed", 30, "withdraw", None, None),
        (4, "speed", 0, "issue", 0, 95),
        (5, "speed", 0, "change", 0, 95),
        (5, "speed", 100, "issue", 100, 95),
        (7, "average", 0, "change", 220, None),
        (8, "average", 0, "issue", 200, None),
    ]


@pytest.mark.parametrize("tables", ["odd", "sf01"])
def test_corrections_lead_to_the_final_notices(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    on_time = with_lateness(position_reports(spark, tables_dir)).where("not late")
    changes = plans.notice_corrections(spark, tables_dir)
    assert changes.count()
    corrected = enforcement.corrected_notices(enforcement.fine_notices(on_time), changes)
    assert sorted(map(str, corrected.collect())) == sorted(map(str, plans.fine_notices(spark, tables_dir).collect()))
