"""Separates the reports of vehicles that share one id into trips of single vehicles.

A vehicle's next report comes 30 seconds later, about as far on as its speed
says. Reports that are each other's best match are linked, and chains of links
are trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.enforcement import UNREGISTERED
from roadwatch.schema import METRES_PER_MILE, REPORT_INTERVAL_SECONDS
from roadwatch.session import written

#: Largest difference between the distance covered and the one that the speed gives.
MAX_ERROR_METRES = 100

_REPORT = ["time_s", "pos", "spd"]


def links(reports: DataFrame, interval: int = REPORT_INTERVAL_SECONDS, max_error: int = MAX_ERROR_METRES) -> DataFrame:
    """``xway, dir, a, b`` where report ``b`` follows ``a`` (structs of time_s, pos and spd).

    ``reports`` are distinct. Both meet in cells of the road in which ``b``'s
    speed says that it was ``interval`` seconds earlier, so a report isn't
    compared with all others of its second. Errors are compared in whole
    numbers; of equal ones, that of the smaller pos, then spd, is the best.
    """
    parts = 3600 // interval  # an error is counted in this fraction of a metre
    along = F.when(F.col("dir") == 0, F.col("pos").cast("long")).otherwise(-F.col("pos").cast("long")) * parts
    most, report = max_error * parts, F.struct(*_REPORT)
    cell = lambda place: F.floor(place / (2 * most))
    before = reports.select("xway", "dir", (F.col("time_s").cast("long") + interval).alias("_t"), report.alias("a"),
                            along.alias("_at"), cell(along).alias("_cell"))
    origin = along - F.col("spd").cast("long") * METRES_PER_MILE
    after = reports.select("xway", "dir", F.col("time_s").cast("long").alias("_t"), report.alias("b"), origin.alias("_origin"),
                           F.explode(F.sequence(cell(origin - most), cell(origin + most))).alias("_cell"))
    error = F.abs(F.col("_origin") - F.col("_at"))
    fits = before.join(after, ["xway", "dir", "_t", "_cell"]).where(error <= most)
    fits = written(fits.select("xway", "dir", "a", "b", error.alias("error")), "fitting-reports")
    best = lambda of, other: fits.groupBy("xway", "dir", of).agg(
        F.min(F.struct("error", f"{other}.pos", f"{other}.spd", F.col(other).alias("best")))["best"].alias(other))
    return best("a", "b").join(best("b", "a"), ["xway", "dir", "a", "b"])


def shared_id_trips(reports: DataFrame, vid: int = UNREGISTERED) -> DataFrame:
    """The trips of the vehicles that share the id ``vid``, one row each.

    Returns ``xway, dir``, time, position and speed of the first report, time
    and position of the last, the number of ``reports`` and ``max_spd``. Each
    distinct report with a speed and position is in one trip, if need be alone.

    Every report points to the one before it. Pointers are followed twice as
    far in each round until all point to a first report, so the rounds grow
    with the logarithm of the longest trip.
    """
    place, report = ["xway", "dir"], F.struct(*_REPORT)
    known = reports.where((F.col("vid") == vid) & F.col("spd").isNotNull() & F.col("pos").isNotNull())
    known = written(known.select(*place, *_REPORT).distinct(), "shared-id-reports")
    linked = links(known).withColumnRenamed("b", "report")
    heads = known.select(*place, report.alias("report")).join(linked, [*place, "report"], "left")
    heads = written(heads.select(*place, "report", F.coalesce("a", "report").alias("first"), F.lit(True).alias("moved")), "trip-heads")
    while not heads.where("moved").isEmpty():
        further = heads.select(*place, F.col("report").alias("first"), F.col("first").alias("further"))
        heads = heads.join(further, [*place, "first"]).select(
            *place, "report", F.col("further").alias("first"), (F.col("further") != F.col("first")).alias("moved"))
        heads = written(heads, "trip-heads")
    last = F.max("report")
    return heads.groupBy(*place, "first").agg(last.alias("last"), F.count("*").alias("reports"), F.max("report.spd").alias("max_spd")).select(
        *place, F.col("first.time_s").alias("time_start"), F.col("first.pos").alias("pos_start"), F.col("first.spd").alias("spd_start"),
        F.col("last.time_s").alias("time_end"), F.col("last.pos").alias("pos_end"), "reports", "max_spd")
