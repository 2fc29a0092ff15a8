"""Small report tables built inside tests."""

from pyspark.sql import functions as F

from roadwatch.schema import REPORT_SCHEMA


def reports_df(spark, rows):
    """Position reports from (time_s, vid, spd, xway, lane, dir, seg, pos) tuples
    that a test makes up."""
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    return df.withColumn("received_at", F.timestamp_seconds(F.col("time_s").cast("long") + 1))


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())
