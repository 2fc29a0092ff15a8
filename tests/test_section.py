"""Section control on invented drives, against exact fractions."""

import random
from fractions import Fraction

import pytest

from roadwatch.operators.section import section_crossings
from rows import reports_df

LOW, HIGH = 83668, 91713


def drive(vid, mph, start=LOW - 5000, seconds=700, every=30, d=0):
    """Reports of a vehicle at a steady speed, at whole metres."""
    sign = 1 if d == 0 else -1
    at = start if d == 0 else LOW + HIGH - start
    return [(t, vid, mph, 1, 2, d, 0, at + sign * (mph * 1609 * t // 3600)) for t in range(0, seconds, every)]


@pytest.mark.parametrize("d", [0, 1])
def test_steady_speeds_are_judged_rightly(spark, d):
    rows = []
    for i in range(60):
        rows += drive(100 + i, 57, LOW - 4000 - 37 * i, d=d) + drive(200 + i, 63, LOW - 4000 - 37 * i, d=d)
    got = section_crossings(reports_df(spark, rows)).collect()
    assert len(got) == 120 and {r.from_seg for r in got} == {52 if d == 0 else 56}
    assert all(r.fined == (r.vid >= 200) and r.avg_mph == pytest.approx(63 if r.fined else 57, abs=0.1) for r in got)


def test_exactly_the_limit_is_not_fined(spark):
    on_limit = [(0, 1, 60, 1, 2, 0, 52, LOW), (-30, 1, 60, 1, 2, 0, 51, LOW - 1)] + [(t, 1, 60, 1, 2, 0, 52, LOW + 26 * t) for t in range(30, 300, 30)]
    rows = on_limit + [(300, 1, 60, 1, 2, 0, 57, HIGH)] + [(*r[:1], 2, *r[2:]) for r in on_limit] + [(299, 2, 60, 1, 2, 0, 57, HIGH)]
    got = sorted(section_crossings(reports_df(spark, rows)).collect())
    assert [(r.vid, r.time_before, r.time_in, r.seconds, r.fined) for r in got] == [(1, -30, 0.0, 300.0, False), (2, -30, 0.0, 299.0, True)]


def direct(rows, gap=120):
    tracks = {}
    for t, vid, _, xway, _, d, _, pos in rows:
        if vid and pos is not None:
            track = tracks.setdefault((vid, xway, d), {})
            track[t] = min(pos, track.get(t, pos))
    found = set()
    for key, track in tracks.items():
        times, passed = sorted(track), []
        for i, (a, b) in enumerate(zip(times, times[1:])):
            ends = [e for e in (LOW, HIGH) if (track[a] < e) != (track[b] < e)]
            for e in ends if track[b] > track[a] else ends[::-1]:
                passed.append((i, e, a, a + Fraction((e - track[a]) * (b - a), track[b] - track[a])))
        for (i, e, before, start), (j, f, _, end) in zip(passed, passed[1:]):
            if e != f and all(times[k + 1] - times[k] < gap for k in range(i, j + 1)):
                found.add((*key, 52 if e == LOW else 56, before, round(float(start), 6), round(float(end - start), 6), end - start < 300))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_exact_fractions_on_wild_drives(spark, seed):
    rng = random.Random(seed)
    rows = []
    for vid in range(40):
        t, pos = 0, rng.randrange(LOW - 3000, HIGH + 3000)
        for _ in range(80):
            t += rng.choice([30, 30, 30, 30, 30, 7, 119, 120])
            pos += rng.choice([rng.randrange(-9000, 9000), 900, 1300, LOW - pos, HIGH - pos, LOW - 1 - pos])
            rows.append((t, vid, 5, 1, 2, vid % 2, 52, rng.choice([pos] * 30 + [None])))
    low, high = -(2**31), 2**31 - 1
    rows += [(t, 99, 5, 1, 2, 0, 52, p) for t, p in ((low, low), (low + 30, high), (high - 50, low), (high, high))]
    got = section_crossings(reports_df(spark, rows + rows[::7])).collect()
    want = direct(rows)
    assert len(want) > 50 and len(got) == len(want)
    assert {(*r[:5], round(r.time_in, 6), round(r.seconds, 6), r.fined) for r in got} == want
    assert all(r.avg_mph == pytest.approx(18000 / r.seconds) for r in got)
