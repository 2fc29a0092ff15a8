"""Trips between segments, notices per offence, and uneven traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.timecols import window_floor
from roadwatch.operators.sessions import gap_sessions
from roadwatch.operators.telematics import average_speed_fines_trips, span
from roadwatch.operators.windows import with_sliding_windows
from roadwatch.schema import SPEED_LIMIT_MPH, TRIP_GAP_SECONDS, WINDOW_SECONDS, WINDOW_SLIDE_SECONDS

#: The id that all unregistered transponders share.
UNREGISTERED = 0


def speed_variance_alerts(reports: DataFrame, threshold: int = 20, size: int = WINDOW_SECONDS,
                          slide: int = WINDOW_SLIDE_SECONDS) -> DataFrame:
    """Segments and sliding windows whose speeds have a population standard
    deviation above ``threshold`` mph.

    Reports are summed per segment and ``slide`` seconds first, and only these
    sums are copied to the windows. ``size`` is a multiple of ``slide``. The
    limit is judged in whole numbers, so a spread of exactly ``threshold``
    never alerts.
    """
    spd = F.col("spd").cast("decimal(10,0)")
    panes = reports.where("seg is not null and spd is not null").groupBy("xway", "dir", "seg", window_floor(F.col("time_s"), slide).alias("_pane")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("spd").cast("long")).alias("_sum"), F.sum(spd * spd).alias("_squares"),
        F.min("spd").alias("_min"), F.max("spd").alias("_max"),
    )
    windows = with_sliding_windows(panes, "_pane", size, slide).groupBy("xway", "dir", "seg", "window_start").agg(
        F.sum("_n").alias("reports"), F.min("_min").alias("min_spd"), F.max("_max").alias("max_spd"),
        F.sum("_sum").alias("_sum"), F.sum("_squares").cast("decimal(30,0)").alias("_squares"),
    )
    n, total = F.col("reports").cast("decimal(18,0)"), F.col("_sum").cast("decimal(19,0)")
    above = n * F.col("_squares") - total * total  # the variance times n squared
    return windows.where(above > n * n * F.lit(threshold * threshold)).select(
        "xway", "dir", "seg", "window_start", "reports", "min_spd", "max_spd",
        (F.col("_sum") / F.col("reports")).alias("avg_spd"), (F.sqrt(above.cast("double")) / F.col("reports")).alias("spread"),
    )


def origin_destination(reports: DataFrame, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """Trips from each segment to each other one, with mean and median duration.

    Trips are split where a vehicle's reports on an expressway and direction
    are ``gap`` s or more apart. Unregistered vehicles are left out, as their
    reports can't be told apart.
    """
    known = reports.where((F.col("vid") != UNREGISTERED) & F.col("seg").isNotNull())
    trips = gap_sessions(
        known, ["vid", "xway", "dir"], "time_s", gap, [F.min("seg").alias("_seg")],
        [F.min_by("_seg", "time_s").alias("from_seg"), F.max_by("_seg", "time_s").alias("to_seg"), F.max("time_s").alias("time_end")],
    )
    seconds = span("time_start", "time_end")
    return trips.groupBy("xway", "dir", "from_seg", "to_seg").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(seconds).alias("avg_seconds"), F.median(seconds).alias("median_seconds"))


def fine_notices(reports: DataFrame, limit: int = SPEED_LIMIT_MPH, gap: int = TRIP_GAP_SECONDS) -> DataFrame:
    """One notice per registered vehicle and offence: ``vid, kind, time_start, time_end, max_spd``.

    A 'speed' offence lasts while the vehicle's seconds with a speed are all
    above ``limit`` and less than ``gap`` s apart. An 'average' offence is one
    crossing of the control zone that was too fast, without a ``max_spd``.
    """
    known = reports.where(F.col("vid") != UNREGISTERED)
    seconds = known.where(F.col("spd").isNotNull()).groupBy("vid", "time_s").agg(F.max("spd").alias("_spd"))
    w = Window.partitionBy("vid").orderBy("time_s")
    goes_on = (F.lag("_spd").over(w) > limit) & (F.col("time_s").cast("long") - F.lag("time_s").over(w) < gap)
    marked = seconds.withColumn("_start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("time_s")))
    started = marked.withColumn("time_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    speed = started.where(F.col("_spd") > limit).groupBy("vid", "time_start").agg(
        F.max("time_s").alias("time_end"), F.max("_spd").alias("max_spd"))
    average = average_speed_fines_trips(known).withColumn("max_spd", F.lit(None).cast("int"))
    columns = ["vid", "kind", "time_start", "time_end", "max_spd"]
    return speed.withColumn("kind", F.lit("speed")).select(columns).union(average.withColumn("kind", F.lit("average")).select(columns))


_NOTICE = ["vid", "kind", "time_start"]


def notice_changes(sent: DataFrame, final: DataFrame) -> DataFrame:
    """What turns the notices ``sent`` into the ``final`` ones: ``vid, kind,
    time_start, action, time_end, max_spd``.

    'issue' adds a notice, 'withdraw' removes one, and 'change' gives one a new
    ``time_end`` and ``max_spd``. Notices that agree give no row.
    """
    old = sent.select(*_NOTICE, F.struct("time_end", "max_spd").alias("_old"))
    new = final.select(*_NOTICE, F.struct("time_end", "max_spd").alias("_new"))
    action = F.when(F.col("_old").isNull(), "issue").when(F.col("_new").isNull(), "withdraw").otherwise("change")
    both = old.join(new, _NOTICE, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(*_NOTICE, action.alias("action"), "_new.time_end", "_new.max_spd")


def corrected_notices(sent: DataFrame, changes: DataFrame) -> DataFrame:
    """The notices that hold once ``changes`` are applied to those ``sent``."""
    kept = sent.join(changes.where("action != 'issue'"), _NOTICE, "left_anti")
    return kept.unionByName(changes.where("action != 'withdraw'").drop("action"))


def late_report_corrections(flagged: DataFrame) -> DataFrame:
    """Changes to the notices made from reports on time, once the ``late`` ones count too.

    Only vehicles with a late report can have any, so only their reports are
    judged again. ``flagged`` is read several times, so pass a table.
    """
    affected = flagged.where(F.col("late") & (F.col("vid") != UNREGISTERED)).select("vid").distinct()
    again = flagged.join(affected, "vid", "left_semi")
    return notice_changes(fine_notices(again.where(~F.col("late"))), fine_notices(again))
