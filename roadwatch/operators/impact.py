"""How accidents slow down the traffic behind them.

Accidents and reports meet on a grid of road cells and time cells. An accident
is copied to the cells that the stretch behind it and its time touch; a report
lies in exactly one. So no report is compared with accidents elsewhere or at
other times, and none is counted twice for one accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.schema import LOCATION, METRES_PER_MILE

#: Seconds of traffic before an accident that are compared with its own time.
BEFORE_SECONDS = 300

_ACCIDENT = [*LOCATION, "first_time"]


def accidents(alerts: DataFrame) -> DataFrame:
    """Alerts at one place whose times overlap, directly or through others, as
    one accident: place, first_time, last_time and the number of vehicles.

    Only the latest end of the alerts that begin in one second matters, so a
    place's window holds one row per second, however many vehicles stop there.
    """
    begun = alerts.groupBy(*LOCATION, "time_start").agg(F.max("time_end").alias("_end"))
    w = Window.partitionBy(*LOCATION).orderBy("time_start")
    reach = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(reach.isNull() | (F.col("time_start") > reach), F.col("time_start"))
    begun = begun.withColumn("_first", first).withColumn(
        "first_time", F.max("_first").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    members = alerts.select(*LOCATION, "time_start", "vid").distinct().join(begun, [*LOCATION, "time_start"])
    return members.groupBy(*_ACCIDENT).agg(F.max("_end").alias("last_time"), F.countDistinct("vid").alias("vehicles"))


def _along(pos: str = "pos") -> Column:
    """The position in driving direction, growing as a vehicle moves on."""
    return F.when(F.col("dir") == 0, F.col(pos).cast("long")).otherwise(-F.col(pos).cast("long"))


def traffic_behind(accidents: DataFrame, reports: DataFrame, metres: int = METRES_PER_MILE,
                   before: int = BEFORE_SECONDS) -> DataFrame:
    """``accidents`` with the number and mean speed of the reports up to ``metres``
    behind each, in the ``before`` seconds ahead of it and while it lasted.

    Adds reports_before, avg_before, reports_during and avg_during. Stopped
    vehicles and repeated reports count; reports without a speed or position
    don't. ``accidents`` is read twice, so pass a table.
    """
    cell, slot = (lambda c: F.floor(c / metres)), (lambda c: F.floor(c / before))
    since = F.col("first_time").cast("long") - before
    spread = accidents.select("xway", "dir", "seg", "pos", "first_time", "last_time", _along().alias("_at"), since.alias("_since"))
    spread = spread.withColumn("_cell", F.explode(F.sequence(cell(F.col("_at") - metres), cell(F.col("_at") - 1))))
    spread = spread.withColumn("_slot", F.explode(F.sequence(slot(F.col("_since")), slot(F.col("last_time")))))
    seen = reports.where(F.col("spd").isNotNull() & F.col("pos").isNotNull()).select(
        "xway", "dir", "time_s", "spd", _along().alias("_pos"))
    seen = seen.withColumn("_cell", cell(F.col("_pos"))).withColumn("_slot", slot(F.col("time_s")))
    near = spread.join(seen, ["xway", "dir", "_cell", "_slot"]).where(
        (F.col("_at") - F.col("_pos")).between(1, metres) & F.col("time_s").between(F.col("_since"), F.col("last_time")))
    earlier = F.col("time_s") < F.col("first_time")
    counted = near.groupBy(*_ACCIDENT).agg(
        F.count(F.when(earlier, 1)).alias("reports_before"), F.avg(F.when(earlier, F.col("spd"))).alias("avg_before"),
        F.count(F.when(~earlier, 1)).alias("reports_during"), F.avg(F.when(~earlier, F.col("spd"))).alias("avg_during"))
    return accidents.join(counted, _ACCIDENT, "left").select(
        *LOCATION, "first_time", "last_time", "vehicles",
        F.coalesce("reports_before", F.lit(0)).alias("reports_before"), "avg_before",
        F.coalesce("reports_during", F.lit(0)).alias("reports_during"), "avg_during")
