"""Average-speed rules at their boundaries.

Report i of a vehicle is at time 30 i, position start + or - (i mph 1609) div
120 (minus when westbound), and segment position div 1609.
"""

from roadwatch.operators import telematics as tm
from rows import reports_df

# Invented vehicles for the test:
# vid, dir, mph, start, reports, fined by the fixed rule, fined by distance
CASES = [
    (1, 0, 80, 82000, 12, True, True),    # plain offender
    (2, 1, 80, 93000, 12, True, True),    # opposite direction
    (3, 0, 50, 82000, 16, False, False),  # legal
    (4, 0, 60, 83668, 12, True, False),   # exactly at the limit
    (5, 0, 55, 83668, 12, False, False),  # 300 s is not under 300
    (6, 0, 80, 86000, 12, False, False),  # never in segment 52
    (7, 0, 80, 82000, 7, False, False),   # never in segment 56
    (8, 0, 57, 84300, 12, True, False),   # legal, but over the fixed rule
]


def case_rows():
    out = []
    for vid, d, mph, start, n, _, _ in CASES:
        for i in range(n):
            step = (i * mph * 1609) // 120
            pos = start - step if d == 1 else start + step
            out.append((30 * i, vid, mph, 0, 1, d, pos // 1609, pos))
    return out


def test_fixed_rule(spark):
    df = reports_df(spark, case_rows())
    got = {r.vid for r in tm.average_speed_fines(df).collect()}
    assert got == {c[0] for c in CASES if c[5]}


def test_measured_rule(spark):
    df = reports_df(spark, case_rows())
    got = {r.vid for r in tm.average_speed_fines_measured(df).collect()}
    assert got == {c[0] for c in CASES if c[6]}


def test_trips_agree_when_each_vehicle_crosses_once(spark):
    df = reports_df(spark, case_rows())
    a = sorted(tuple(r) for r in tm.average_speed_fines(df).collect())
    b = sorted(tuple(r) for r in tm.average_speed_fines_trips(df).collect())
    assert a == b


def test_speed_and_segment_boundaries(spark):
    rows = [(10 * i, 100 + i, spd, 0, 1, 0, seg, None if seg is None else seg * 1609) for i, (spd, seg) in
            enumerate([(0, 51), (1, 52), (90, 56), (91, 57), (None, 54), (255, None)])]
    df = reports_df(spark, rows)
    assert {r.spd for r in tm.speed_fines(df).collect()} == {91, 255}
    assert {r.vid for r in tm.stationary_reports(df).collect()} == {100}
    assert {r.vid for r in tm.zone_crossings(df).collect()} == {101, 102, 104}
