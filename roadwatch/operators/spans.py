"""Distinct vehicles in any span of time, from one small sketch per quarter-hour.

Sketches of single quarters can be merged into that of a longer span, in which
a vehicle seen in several quarters still counts once. So reports are read once
to store the sketches, and every span is answered from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTER_SECONDS = 900
#: The longest span: a day.
MAX_QUARTERS = 96
#: Registers of a sketch, as a power of two; the standard error is then 0.8%.
SKETCH_BITS = 14


def quarter_sketches(reports: DataFrame) -> DataFrame:
    """A sketch of the vehicle ids per expressway and quarter-hour: ``xway, quarter, vehicles``."""
    quarter = F.floor(F.col("time_s") / QUARTER_SECONDS).cast("int")
    return reports.groupBy("xway", quarter.alias("quarter")).agg(F.hll_sketch_agg("vid", F.lit(SKETCH_BITS)).alias("vehicles"))


def vehicles_by_span(sketches: DataFrame, longest: int = MAX_QUARTERS) -> DataFrame:
    """The estimated number of vehicles in each span of 1 to ``longest`` quarters
    that begins and ends with a quarter in ``sketches``.

    Quarters are dealt into blocks of ``longest``, each with the block after
    it, so that a task never holds more than two blocks of an expressway. From
    each quarter on, the sketches are merged one after the other.
    """
    block = F.floor(F.col("quarter") / longest)
    dealt = sketches.withColumn("_block", F.explode(F.array(block, block - 1)))
    quarters = dealt.groupBy("xway", "_block").agg(F.sort_array(F.collect_list(F.struct("quarter", "vehicles"))).alias("_all"))

    def spans(first):
        nothing = F.struct(F.lit(None).cast("binary").alias("sketch"), F.array().cast("array<struct<to_quarter:int,n:bigint>>").alias("found"))

        def add(done, q):
            sketch = F.when(done["sketch"].isNull(), q["vehicles"]).otherwise(F.hll_union(done["sketch"], q["vehicles"]))
            span = F.struct(q["quarter"].alias("to_quarter"), F.hll_sketch_estimate(sketch).alias("n"))
            return F.struct(sketch.alias("sketch"), F.concat(done["found"], F.array(span)).alias("found"))

        after = F.filter("_all", lambda q: q["quarter"].between(first["quarter"], first["quarter"].cast("long") + longest - 1))
        return F.struct(first["quarter"].alias("from_quarter"), F.aggregate(after, nothing, add, lambda done: done["found"]).alias("spans"))

    own = F.filter("_all", lambda q: F.floor(q["quarter"] / longest) == F.col("_block"))
    begun = quarters.select("xway", F.explode(F.transform(own, spans)).alias("s"))
    return begun.select("xway", "s.from_quarter", F.explode("s.spans").alias("t")).select(
        "xway", "from_quarter", "t.to_quarter", F.col("t.n").cast("double").alias("vehicles_estimate"))
