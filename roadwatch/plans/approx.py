"""Approximate per-segment statistics with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import spans
from roadwatch.session import written
from roadwatch.sources.tables import position_reports

# Relative standard error of the distinct-vehicle sketch (HyperLogLog++).
VEHICLES_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_vehicles_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicle ids per expressway, direction and segment."""
    reports = position_reports(spark, tables_dir).where(F.col("seg").isNotNull())
    return reports.groupBy("xway", "dir", "seg").agg(
        F.approx_count_distinct("vid", VEHICLES_RSD).cast("double").alias("vehicles_estimate")
    )


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report count and approximate median and 90th-percentile speed per segment."""
    reports = position_reports(spark, tables_dir).where(F.col("seg").isNotNull() & F.col("spd").isNotNull())
    q = F.percentile_approx("spd", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = reports.groupBy("xway", "dir", "seg").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
    return agg.select("xway", "dir", "seg", "reports",
                      F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def vehicles_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per expressway between any two quarter-hours up to a day apart."""
    return spans.vehicles_by_span(written(spans.quarter_sketches(position_reports(spark, tables_dir)), "quarter-sketches"))
