"""Forecasts how long vehicles take for their next miles, learned from earlier ones.

A vehicle's own speed over the last minutes says most about its next miles. So
what is learned is a small table: the median time that vehicles took, by their
recent speed. It can be stored and used for any later reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.enforcement import UNREGISTERED
from roadwatch.schema import METRES_PER_MILE, TRIP_GAP_SECONDS

#: How far ahead the goal is: five miles.
GOAL_METRES = 5 * METRES_PER_MILE
#: The recent speed is the mean over so many seconds, in steps of so many mph.
RECENT_SECONDS = 300
STEP_MPH = 2
TOP_MPH = 255

_TRACK = ["vid", "xway", "dir"]


def travel_times(reports: DataFrame, goal: int = GOAL_METRES, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Each report that is followed by one at or past a point ``goal`` metres ahead:
    ``vid, xway, dir, time_s, actual_seconds`` until the first such report, and ``recent_mph``.

    Reports of one second count as one, with the smallest position. Those are
    left out that reach their goal only after ``gap`` s or more without a
    report. A goal is reached in the step between two reports that leads to or
    past it; steps and goals meet by the mile of road that they are in.
    """
    known = reports.where((F.col("vid") != UNREGISTERED) & F.col("spd").isNotNull() & F.col("pos").isNotNull())
    seconds = known.groupBy(*_TRACK, "time_s").agg(F.min(F.struct("pos", "spd")).alias("_m"))
    t, pos = F.col("time_s").cast("long"), F.col("_m.pos").cast("long")
    seconds = seconds.select(*_TRACK, "time_s", t.alias("_t"), F.when(F.col("dir") == 0, pos).otherwise(-pos).alias("_at"), "_m.spd")
    w = Window.partitionBy(*_TRACK).orderBy("_t")
    starts = F.when(F.coalesce(F.col("_t") - F.lag("_t").over(w) >= gap, F.lit(True)), F.col("_t"))
    trips = seconds.withColumn("_start", starts).withColumn("_trip", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.when(F.col("_start").isNull(), F.lag("_at").over(w))
    recent = F.avg("spd").over(Window.partitionBy(*_TRACK, "_trip").orderBy("_t").rangeBetween(-RECENT_SECONDS, 0))
    rows = trips.withColumn("_before", before).withColumn("recent_mph", recent)

    mile = lambda c: F.floor(c / METRES_PER_MILE)
    steps = rows.where(F.col("_before") < F.col("_at")).select(
        *_TRACK, "_trip", F.col("_t").alias("_reached"), F.col("_before").alias("_from"), F.col("_at").alias("_to"),
        F.explode(F.sequence(mile(F.col("_before") + 1), mile(F.col("_at")))).alias("_mile"))
    goals = rows.withColumn("_goal", F.col("_at") + goal).withColumn("_mile", mile(F.col("_goal")))
    met = goals.join(steps, [*_TRACK, "_trip", "_mile"]).where(
        (F.col("_reached") > F.col("_t")) & (F.col("_from") < F.col("_goal")) & (F.col("_goal") <= F.col("_to")))
    return met.groupBy(*_TRACK, "time_s").agg(
        F.min(F.col("_reached") - F.col("_t")).cast("int").alias("actual_seconds"), F.first("recent_mph").alias("recent_mph"))


def speed_step() -> Column:
    return F.least(F.floor(F.col("recent_mph") / STEP_MPH), F.lit(TOP_MPH // STEP_MPH))


def learn(times: DataFrame) -> DataFrame:
    """The median ``seconds`` by ``step`` of recent speed, and for all speeds together (a null step)."""
    return times.select(speed_step().alias("step"), "actual_seconds").rollup("step").agg(
        F.percentile_approx("actual_seconds", 0.5).cast("double").alias("seconds"))


def forecast(times: DataFrame, learned: DataFrame) -> DataFrame:
    """``times`` with ``predicted_seconds``: what was learned for the recent speed, else for all; null if nothing was.

    ``learned`` has one row per step of speed, so it is small whatever it was learned from.
    """
    overall = learned.where("step is null").first()
    by_speed = F.broadcast(learned.where("step is not null"))
    found = times.withColumn("step", speed_step()).join(by_speed, "step", "left")
    return found.withColumn("predicted_seconds", F.coalesce("seconds", F.lit(overall.seconds if overall else None).cast("double"))).drop("step", "seconds")
