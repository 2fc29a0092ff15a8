"""Trips among reports that share one id: made-up drives, and every pair of reports compared."""

import random

import pytest

from roadwatch.operators.tracks import shared_id_trips
from rows import reports_df


def direct(rows):
    reports = {(x, d, t, pos, spd) for t, vid, spd, x, _, d, _, pos in rows if vid == 0 and spd is not None and pos is not None}
    fits = {}
    for a in reports:
        for b in reports:
            if a[:2] == b[:2] and b[2] == a[2] + 30:
                error = abs(120 * (b[3] - a[3]) * (1 if a[1] == 0 else -1) - 1609 * b[4])
                if error <= 12000:
                    fits[a, b] = error
    best_b = {a: min((e, b[3], b[4], b) for (x, b), e in fits.items() if x == a)[3] for a, _ in fits}
    best_a = {b: min((e, a[3], a[4], a) for (a, y), e in fits.items() if y == b)[3] for _, b in fits}
    after = {a: b for a, b in best_b.items() if best_a[b] == a}
    trips = []
    for start in reports - set(after.values()):
        trip = [start]
        while trip[-1] in after:
            trip.append(after[trip[-1]])
        trips.append((*start, trip[-1][2], trip[-1][3], len(trip), max(r[4] for r in trip)))
    return sorted(trips)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparing_every_pair(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(40):
        t, pos, d, xway = 30 * rng.randrange(12), rng.randrange(5000), rng.randrange(2), rng.randrange(2)
        for _ in range(rng.choice([1, 3, 20])):
            spd = rng.choice([0, 30, 31, 60, 60, None])
            pos += (1 if d == 0 else -1) * round((spd or 0) * 1609 / 120 + rng.choice([0, 0, 5, -60, 99, 101, 130]))
            rows.append((t, rng.choice([0] * 20 + [5]), spd, xway, 1, d, 3, rng.choice([pos] * 30 + [None])))
            t += 30
    got = sorted(tuple(r) for r in shared_id_trips(reports_df(spark, rows + rows[::3])).collect())
    assert got == direct(rows)
    assert max(r[7] for r in got) > 4


def test_planted_vehicles_are_separated(spark):
    """Vehicles on one road at different speeds: nearly all are told apart."""
    rng = random.Random(7)
    drives = []
    for _ in range(300):
        t, pos, spd = rng.randrange(900), rng.randrange(100_000), rng.randrange(35, 75)
        drives.append([(t + 30 * i, 0, spd, 1, 1, 0, 3, pos + spd * 1609 * i // 120) for i in range(20)])
    got = shared_id_trips(reports_df(spark, [r for d in drives for r in d])).collect()
    whole = {(r.time_start, r.pos_start, r.time_end, r.pos_end) for r in got}
    assert sum((d[0][0], d[0][7], d[-1][0], d[-1][7]) in whole for d in drives) >= 0.95 * len(drives)


def test_no_reports(spark):
    assert shared_id_trips(reports_df(spark, [(0, 1, 1, 1, 1, 1, 1, 1)])).count() == 0
