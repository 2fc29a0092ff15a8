"""The batch telematics job: feed lines in, fines, alerts and an export out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import telematics as tm
from roadwatch.plans.ingest import ingest_lines
from roadwatch.schema import REPORT_FIELDS
from roadwatch.sinks.files import write_csv
from roadwatch.session import run_dir
from roadwatch.sources.tables import report_lines


def run_telematics(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest ``lines`` and write every output under ``out_dir``.

    The accepted reports are written once as a Parquet table, which cuts the
    lineage: the four outputs are computed from that table rather than by
    parsing the feed again. Returns the folder of each output.
    """
    ok, bad = ingest_lines(lines, f"{out_dir}/ingest")
    reports = spark.read.parquet(ok).select(*REPORT_FIELDS)
    outputs = {
        "speed_fines": write_csv(tm.speed_fines(reports), f"{out_dir}/speed_fines"),
        "accident_alerts": write_csv(tm.accident_alerts(reports), f"{out_dir}/accident_alerts"),
        "average_speed_fines": write_csv(tm.average_speed_fines(reports), f"{out_dir}/average_speed_fines"),
        "report_export": write_csv(reports, f"{out_dir}/report_export"),
        "quarantine": bad,
    }
    return outputs


def output_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """Rows written per output: ``output, rows``."""
    parts = []
    for name, path in outputs.items():
        if name == "quarantine":
            df = _maybe_parquet(spark, path)
        else:
            df = spark.read.text(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def telematics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch telematics job on the feed lines and report rows per output."""
    out = run_dir(spark, "telematics_job")
    outputs = run_telematics(spark, report_lines(spark, tables_dir), out)
    return output_counts(spark, outputs)


def _maybe_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "reason string")
