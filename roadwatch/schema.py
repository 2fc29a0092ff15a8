"""Column names, schemas and default thresholds for position reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a position report, in feed order.
REPORT_FIELDS = ["time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

# Header names of a report CSV export, in the same order as REPORT_FIELDS.
REPORT_HEADER = ["Time", "VID", "Spd", "XWay", "Lane", "Dir", "Seg", "Pos"]

REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType(), True) for name in REPORT_FIELDS]
)

POSITION_REPORTS_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)]
)

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

def int_schema(names: list[str]) -> T.StructType:
    """A schema of nullable 32-bit integer columns."""
    return T.StructType([T.StructField(n, T.IntegerType(), True) for n in names])


# Location of a stopped vehicle: expressway, direction, segment and position.
LOCATION = ["xway", "dir", "seg", "pos"]

# Default thresholds of the telematics rules.
SPEED_LIMIT_MPH = 90
ZONE_FIRST_SEGMENT = 52
ZONE_LAST_SEGMENT = 56
ZONE_LIMIT_MPH = 60
METRES_PER_MILE = 1609
ZONE_MIN_SECONDS = 300  # five one-mile segments at 60 mph
ACCIDENT_REPORTS = 4
ACCIDENT_SECONDS = 120
TRIP_GAP_SECONDS = 120
REPORT_INTERVAL_SECONDS = 30
WINDOW_SECONDS = 120
WINDOW_SLIDE_SECONDS = 30
LATE_SECONDS = 60
