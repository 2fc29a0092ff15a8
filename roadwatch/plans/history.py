"""Hourly traffic per segment, kept up to date as feed files land, with every earlier version."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.ingest import judge_lines
from roadwatch.schema import REPORT_FIELDS
from roadwatch.session import run_dir, written
from roadwatch.sinks.versions import VersionedTable
from roadwatch.sources.tables import report_lines

CELL = ["xway", "dir", "seg", "hour"]
REPORTS = ", ".join(f"{c} int" for c in [*REPORT_FIELDS, "hour"])
TRAFFIC = ", ".join(f"{c} int" for c in CELL) + ", reports bigint, vehicles bigint, avg_spd double"
REJECTED = "file_name string, line_no bigint, line string, reason string"


def add_batch(table: VersionedTable, rejected: VersionedTable, lines: DataFrame, version: str) -> None:
    """Bring the traffic up to date with newly landed ``lines``, as a new ``version``.

    Reports that an earlier file had already, as resent files do, add nothing.
    Only segments and hours with a new report are counted again. Rejected lines
    go to their own table. A batch without an accepted line makes no version of
    the traffic, and one that is published already is left alone.
    """
    if version in table.versions():
        return
    judged = written(judge_lines(lines), "judged-lines")
    bad = judged.where("not accepted").select("file_name", "line_no", "line", "reason")
    if version not in rejected.versions():
        rejected.commit(version, {"lines": [*rejected.parts().get("lines", []), rejected.write(bad, "rejected")]})
    hour = F.floor(F.col("time_s") / 3600).cast("int").alias("hour")
    accepted = judged.where("accepted").select(*REPORT_FIELDS, hour)
    if accepted.isEmpty():
        return
    parts, known = table.parts(), table.read("reports", REPORTS)
    new = table.write(accepted.distinct().join(known, [*REPORT_FIELDS, "hour"], "left_anti"), "reports")
    reports = {"reports": [*parts.get("reports", []), new]}
    changed = written(table.spark.read.schema(REPORTS).parquet(new).select(*CELL).distinct(), "changed-cells")
    if parts and changed.isEmpty():
        table.commit(version, parts)
        return
    every = table.spark.read.schema(REPORTS).parquet(*reports["reports"])
    counted = every.join(changed, CELL, "left_semi").groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("vid").alias("vehicles"), F.avg("spd").alias("avg_spd"))
    same = table.read("traffic", TRAFFIC).join(changed, CELL, "left_anti")
    table.commit(version, reports | {"traffic": [table.write(same.unionByName(counted), "traffic")]})


def all_versions(table: VersionedTable) -> DataFrame:
    """The traffic of every version, with its name as a timestamp."""
    found = [table.read("traffic", TRAFFIC, v).select(F.lit(v).cast("timestamp").alias("version"), "*") for v in table.versions()]
    return reduce(DataFrame.unionByName, found or [table.spark.createDataFrame([], f"version timestamp, {TRAFFIC}")])


def traffic_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per segment and hour after each hour in which feed files landed."""
    lines, out = report_lines(spark, tables_dir), run_dir(spark, "traffic_history")
    table, rejected = VersionedTable(spark, f"{out}/traffic"), VersionedTable(spark, f"{out}/rejected")
    hour = F.floor(F.unix_seconds("landed_at") / 3600)
    for row in sorted(lines.select(hour.alias("hour")).distinct().collect()):
        start, end = (F.timestamp_seconds(F.lit(h * 3600)) for h in (row.hour, row.hour + 1))
        version = datetime.fromtimestamp(row.hour * 3600, timezone.utc).isoformat()
        add_batch(table, rejected, lines.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)), version)
    return all_versions(table)
