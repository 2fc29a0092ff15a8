"""Section control: how long a vehicle takes from one end of the zone to the other.

The first and last reports in the zone lie somewhere inside it, so the time
between them is too short for the whole length. Here the moments at which a
vehicle passes the two ends are worked out from the reports on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.enforcement import UNREGISTERED
from roadwatch.schema import METRES_PER_MILE, TRIP_GAP_SECONDS, ZONE_FIRST_SEGMENT, ZONE_LAST_SEGMENT, ZONE_LIMIT_MPH

_TRACK = ["vid", "xway", "dir"]


def section_crossings(reports: DataFrame, first: int = ZONE_FIRST_SEGMENT, last: int = ZONE_LAST_SEGMENT,
                      limit_mph: int = ZONE_LIMIT_MPH, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """One row per crossing from one end of segments ``first`` to ``last`` to the other.

    Returns ``vid, xway, dir, from_seg, time_before, time_in, seconds, avg_mph,
    fined``. A vehicle drives at constant speed between two reports; one second
    has one report, that with the smallest position. Crossings during which no
    report came for ``gap`` s or more are left out, and so are unregistered
    vehicles. The limit is judged in whole numbers, so nobody at exactly
    ``limit_mph`` is fined.
    """
    low, high = first * METRES_PER_MILE, (last + 1) * METRES_PER_MILE
    known = reports.where((F.col("vid") != UNREGISTERED) & F.col("pos").isNotNull())
    seconds = known.groupBy(*_TRACK, "time_s").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy(*_TRACK).orderBy("time_s")
    t0, p0, t, p = F.lag("time_s").over(w).cast("long"), F.lag("pos").over(w).cast("long"), F.col("time_s").cast("long"), F.col("pos").cast("long")
    steps = seconds.select(*_TRACK, t0.alias("t0"), p0.alias("p0"), (t - t0).alias("dt"), (p - p0).alias("dp"))
    so_far = Window.partitionBy(*_TRACK).orderBy("t0").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("gaps", F.count(F.when(F.col("dt") >= gap, 1)).over(so_far))

    def passed(end: int) -> Column:
        return F.when((F.col("p0") < end) != (F.col("p0") + F.col("dp") < end), F.lit(end).cast("long"))

    ends = F.when(F.col("dp") > 0, F.array(passed(low), passed(high))).otherwise(F.array(passed(high), passed(low)))
    passings = (steps.where(F.col("p0").isNotNull() & F.coalesce(passed(low), passed(high)).isNotNull())
                .select("*", F.posexplode(F.array_compact(ends)).alias("nth", "end")))
    here = F.struct("t0", "p0", "dt", "dp", "gaps", "end")
    before = F.lag(here).over(Window.partitionBy(*_TRACK).orderBy("t0", "nth"))
    pairs = passings.select(*_TRACK, before.alias("a"), here.alias("b"))
    whole = pairs.where((F.col("a.end") != F.col("b.end")) & (F.col("a.dt") < gap) & (F.col("a.gaps") == F.col("b.gaps")))

    # A moment is t0 + part / dp. The time between two of them, over the common denominator:
    part = lambda s: exact(F.col(f"{s}.end") - F.col(f"{s}.p0")) * exact(F.col(f"{s}.dt"))
    a, b = exact(F.col("a.dp")), exact(F.col("b.dp"))
    denominator = a * b
    elapsed = exact(F.col("b.t0") - F.col("a.t0")) * denominator + part("b") * a - part("a") * b
    sign = F.when(denominator < 0, -1).otherwise(1)
    miles = last + 1 - first
    took = elapsed.cast("double") / denominator.cast("double")
    return whole.select(
        *_TRACK, F.when(F.col("a.end") == low, first).otherwise(last).alias("from_seg"), F.col("a.t0").cast("int").alias("time_before"),
        (F.col("a.t0") + part("a").cast("double") / a.cast("double")).alias("time_in"), took.alias("seconds"),
        (miles * 3600 / took).alias("avg_mph"), (elapsed * sign * limit_mph < denominator * sign * (miles * 3600)).alias("fined"))


def exact(number: Column) -> Column:
    """A difference of two 32-bit numbers, of which three can be multiplied without overflow."""
    return number.cast("decimal(10,0)")

