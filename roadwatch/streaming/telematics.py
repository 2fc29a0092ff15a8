"""The streaming telematics job: landed feed files in; speed fines, accident
alerts and average-speed fines out, plus the quarantine and the late reports.

Stage one judges each landed batch of feed lines, publishes the quarantine,
and splits accepted reports into on-time and late in the order of landing
time, file name and line number. Stage two runs three streams over the
on-time reports, each appending to its own headerless CSV folder. Every
stream has its own checkpoint, so running the job again after a stop picks
up exactly where it ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import telematics as tm
from roadwatch.streaming import jobs

OUTPUTS = ["speed_fines", "accident_alerts", "average_speed_fines"]


def run_telematics_stream(spark: SparkSession, landing: str, out_dir: str, available_now: bool = True,
                          max_files: int | None = None) -> list:
    """Run stage one, then the three output streams; return their queries.

    ``max_files`` caps the files that each stream takes per micro-batch.

    With ``available_now=True`` each stage processes what has landed and
    stops before the next starts; otherwise all keep running.
    """
    lateness = f"{out_dir}/lateness"
    first = jobs.start_feed_lateness(spark, landing, lateness, f"{out_dir}/chk/lateness", available_now=available_now,
                                     max_files=max_files)
    if available_now:
        jobs.run(first)
    delay = jobs.watermark_delay()

    def reports() -> DataFrame:
        return jobs.on_time_reports(spark, lateness, max_files, jobs.FEED_REPORT_SCHEMA)

    outputs = {
        "speed_fines": lambda: tm.speed_fines(reports()),
        "accident_alerts": lambda: jobs.sliding_alerts(reports(), delay),
        "average_speed_fines": lambda: jobs.trip_fines(reports(), delay),
    }
    started = [first]
    for name, build in outputs.items():
        q = jobs.start_csv(build(), f"{out_dir}/{name}", f"{out_dir}/chk/{name}", available_now=available_now)
        if available_now:
            jobs.run(q)
        started.append(q)
    return started


def telematics_stream_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written per output: ``output, rows``."""
    parts = [spark.read.text(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("output"), "rows") for name in OUTPUTS]
    for name, folder in (("late", "lateness/late"), ("quarantine", "lateness/quarantine")):
        parts.append(spark.read.parquet(f"{out_dir}/{folder}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"))
    return reduce(DataFrame.unionByName, parts)
