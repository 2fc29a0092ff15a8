"""roadwatch: highway telematics and word counts as Spark DataFrame jobs.

Position reports from vehicles (time, vehicle, speed, expressway, lane,
direction, segment, position) are ingested from raw feed lines, checked, and
turned into speed fines, stopped-vehicle reports, accident alerts and
average-speed fines, in batch and with Structured Streaming. Free text lines
feed batch and running word counts.

Layout:
    sources/    readers for report tables, raw feed lines and text
    sinks/      CSV and text writers
    functions/  column expressions (feed-line grammar, words, event time)
    operators/  DataFrame -> DataFrame transformations
    plans/      named queries: (spark, tables_dir) -> DataFrame
    streaming/  Structured Streaming jobs over landed files
"""

__version__ = "0.1.0"
