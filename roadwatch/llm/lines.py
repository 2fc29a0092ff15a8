"""Removes lines that repeat across documents, keeping each in one document.

What has been seen is an index of line hashes in sorted runs, kept in levels
like a log-structured merge tree. Documents go through in batches, the largest
ids first: the hashes of a batch are merge-joined against the runs, those not
found there are new, and they become a run of their own. Whenever a level has
``FANOUT`` runs, they are merged into one run of the next level, so a batch
never meets more than a few runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import BLANKS, ascii_lower, free_name, written
from roadwatch.session import run_dir

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FANOUT = 2


class SortedRuns:
    """Runs of ``(key, keeper)`` rows, each bucketed and sorted by key, so that joins with them read them in order."""

    def __init__(self, spark):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.paths: dict[str, str] = {}

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose key is in no run."""
        return reduce(lambda left, run: left.join(run, "key", "left_anti"), self.tables(), rows)

    def add(self, rows: DataFrame, level: int = 0) -> None:
        """``rows``, whose keys are new, become a run; a full level is merged into the next one."""
        name = f"line_run_{uuid.uuid4().hex}"
        self.paths[name] = run_dir(self.spark, "line-run")
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", self.paths[name]).saveAsTable(name))
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            if len(self.levels) == level + 1:
                self.levels.append([])
            merged = reduce(DataFrame.union, [self.spark.table(n) for n in self.levels[level]])
            self.levels[level], done = [], self.levels[level]
            self.add(merged, level + 1)
            self._forget(done)

    def _forget(self, names: list[str]) -> None:
        for name in names:  # only the names: the files lie outside the catalog
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> DataFrame:
        """All rows, as plain files: a join with them can split the rows of a frequent key, which buckets would keep together."""
        names = [name for level in self.levels for name in level]
        schema = self.spark.table(names[0]).schema
        self._forget(names)
        return self.spark.read.schema(schema).parquet(*(self.paths[name] for name in names))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES,
                into: str = "lines") -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and a struct column ``into``: ``n_lines`` before, ``n_dropped``.

    Lines are compared without blanks at their ends and with A-Z in lower
    case. One of at least ``min_chars`` characters that is in ``min_docs`` or
    more documents stays only in the document with the largest ``doc_id``,
    there as often as it was. A null text stays null and counts as one empty
    line. Rows with the same id are one document; a row without an id isn't
    counted as a document, but loses repeated lines. A column already named
    ``into`` is replaced.
    """
    row = F.xxhash64("text").alias("row")
    key = F.btrim("line", F.lit(BLANKS))
    lines = (docs.select("doc_id", row, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "row", "pos", key.alias("line")).filter(F.char_length("line") >= min_chars)
             .select("doc_id", "row", "pos", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("key")))
    lines = written(lines, "lines")
    repeated = (lines.select("key", "doc_id").dropna().distinct()  # first by both, so that no task gets all of a frequent line
                .groupBy("key").count().filter(F.col("count") >= min_docs))
    repeated = written(repeated.select("key"), "repeated-keys")
    steps = [i / batches for i in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", steps, 1000)).first()[0] if steps else []
    batch = reduce(lambda a, b: a + b, [F.when(F.col("doc_id") > b, 1).otherwise(0) for b in bounds or []], F.lit(0))
    found = written(lines.join(repeated, "key", "left_semi").withColumn("batch", batch), "repeated-lines", "batch")

    runs = SortedRuns(docs.sparkSession)
    for b in reversed(range(batches)):
        here = found.filter(F.col("batch") == b).dropna(subset="doc_id").groupBy("key").agg(F.max("doc_id").alias("keeper"))
        runs.add(runs.unseen(here))

    drops = (found.join(runs.close(), "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("doc_id", "row").agg(F.collect_set("pos").alias("dropped")))
    rest, parts, dropped, of, of_row = (free_name(docs, n) for n in ("row", "parts", "dropped", "of", "of_row"))
    drops = drops.select(F.col("doc_id").alias(of), F.col("row").alias(of_row), F.col("dropped").alias(dropped))
    # The lines are an array before the join, so that the steps after it don't split the text for every line.
    split = docs.withColumns({rest: row, parts: F.split("text", "\n")}).drop("text")
    same = split["doc_id"].eqNullSafe(drops[of]) & (split[rest] == drops[of_row])
    joined = split.join(drops.hint("shuffle_hash"), same, "left")
    n = F.when(F.col(parts).isNull(), 1).otherwise(F.size(parts))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(dropped)), lambda i: F.get(F.col(parts), i))
    text = F.array_join(F.when(F.col(dropped).isNull(), F.col(parts)).otherwise(kept), "\n")
    counts = F.struct(n.cast("long").alias("n_lines"),
                      F.when(F.col(dropped).isNull(), 0).otherwise(F.size(dropped)).cast("long").alias("n_dropped"))
    columns = [c for c in docs.columns if c != into]
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), counts.alias(into))
