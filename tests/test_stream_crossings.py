"""Zone crossings split at the same gaps in a stream as in batch."""

from roadwatch.operators import telematics as tm
from roadwatch.streaming import jobs
from rows import reports_df


def test_gaps_around_the_limit(spark, scratch):
    rows = [(start + t, vid, 60, 1, 2, 0, seg, seg * 1609)
            for vid, gap in ((1, 119), (2, 120), (3, 121)) for start in (0, 1000) for t, seg in ((0, 52), (gap, 56))]
    rows += [(90_000, 9, 60, 1, 2, 0, 52, 52 * 1609)]  # moves the watermark past all the others
    batch = reports_df(spark, rows)
    for part, folder in ((batch.where("vid < 9"), "batch=0"), (batch.where("vid = 9"), "batch=1")):
        part.coalesce(1).write.parquet(f"{scratch}/on_time/{folder}")
        jobs.run(jobs.start_zone_trips(spark, scratch, f"{scratch}/out", f"{scratch}/state"))
    found = {(r.vid, r.time_start, r.time_end) for r in spark.read.parquet(f"{scratch}/out").collect() if r.vid < 9}
    assert found == {(r.vid, r.time_start, r.time_end) for r in tm.zone_trips(batch).collect() if r.vid < 9}
    assert len(found) == 2 + 4 + 4
