"""Word-count queries over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.timecols import micros
from roadwatch.operators import text as tx
from roadwatch.operators.ordering import in_row_buckets, running_count
from roadwatch.session import run_dir, written
from roadwatch.sources.tables import text_lines

# Relative standard error of the distinct-word sketch (HyperLogLog++): 2^15
# registers, a standard error near 0.57%, so a 2% error is 3.5 of them.
DISTINCT_WORDS_RSD = 0.007
# Share of all occurrences that makes a word a heavy hitter, and the support
# used to gather candidates (a little lower, so no heavy hitter is missed).
HEAVY_SHARE = 0.001
CANDIDATE_SUPPORT = 0.0009


def _tokens(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    return tx.tokens(text_lines(spark, tables_dir), keep=keep)


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, doc_id, position, word."""
    return _tokens(spark, tables_dir, ["line_id", "doc_id"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per distinct word, written as a CSV folder and read back."""
    counts = tx.word_count(_tokens(spark, tables_dir, []))
    out = run_dir(spark, "word_count")
    counts.write.mode("errorifexists").csv(out)
    return spark.read.schema("word string, count bigint").csv(out)


def word_count_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per document and distinct word."""
    return tx.word_count(_tokens(spark, tables_dir, ["doc_id"]), by=["doc_id"])


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occurrence, the running count of its word in arrival order.

    Arrival order is received_at, then line_id, then position.
    """
    return running_words(text_lines(spark, tables_dir)).select("line_id", "position", "word", "count")


def running_words(lines: DataFrame) -> DataFrame:
    """The words of ``lines`` with their running count in arrival order.

    Resent lines are first made one row with a count. The lines are then dealt
    into ranges of the arrival order with equally many lines, and each word is
    numbered per range, so a frequent word is spread over many tasks even
    where all lines arrive in the same second.
    """
    arrived = lines.groupBy(micros(F.col("received_at")).alias("_us"), "line_id", "text").agg(F.count(F.lit(1)).alias("_copies"))
    words = tx.tokens(in_row_buckets(arrived, ["_us", "line_id"], "_range"), keep=["_us", "line_id", "_range", "_copies"])
    return running_count(words, ["word"], ["_us", "line_id", "position"], F.col("_range"), copies="_copies")


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words, ranked."""
    return tx.top_words(tx.word_count(_tokens(spark, tables_dir, [])), 100)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, word occurrences and distinct words."""
    lines = text_lines(spark, tables_dir)
    counts = tx.word_count(tx.tokens(lines))
    per_lines = lines.agg(F.count(F.lit(1)).alias("lines"), F.lit(0).cast("long").alias("tokens"),
                          F.lit(0).cast("long").alias("words"))
    per_words = counts.agg(F.lit(0).cast("long").alias("lines"), F.sum("count").cast("long").alias("tokens"),
                           F.count(F.lit(1)).alias("words"))
    both = per_lines.unionByName(per_words)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in ["lines", "tokens", "words"]])


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++ sketch)."""
    toks = _tokens(spark, tables_dir, [])
    return toks.agg(F.approx_count_distinct("word", DISTINCT_WORDS_RSD).cast("double").alias("words_estimate"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all occurrences, with their counts.

    Candidates come from a one-pass frequent-items sketch, which keeps at
    most 1 / support counters and never misses an item above the support.
    That candidate list (bounded by 1 / support, so safe to broadcast) is
    joined to the occurrences, and a second pass counts each candidate and
    all other occurrences together, giving exact counts and the total.
    """
    toks = _tokens(spark, tables_dir, [])
    candidates = toks.freqItems(["word"], CANDIDATE_SUPPORT).select(
        F.explode("word_freqItems").alias("word"), F.lit(True).alias("_cand")
    )
    flagged = toks.join(F.broadcast(candidates), "word", "left")
    # One row per candidate plus one row counting every other occurrence.
    grouped = flagged.groupBy(F.when(F.col("_cand"), F.col("word")).alias("word")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    total = F.sum("_c").over(Window.partitionBy())
    return grouped.withColumn("_total", total).where(
        F.col("word").isNotNull() & (F.col("_c") >= F.col("_total") * HEAVY_SHARE)
    ).select("word", F.col("_c").cast("double").alias("count_estimate"))


def document_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every word in every document; resent lines count once."""
    lines = text_lines(spark, tables_dir).select("line_id", "doc_id", "text").dropDuplicates(["line_id"])
    out = run_dir(spark, "document_words")
    counts = tx.word_count(tx.tokens(lines, keep=["doc_id"]), ["doc_id"])
    counts.write.parquet(out)
    return tx.word_weights(spark.read.schema(counts.schema).parquet(out))


def word_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring words that occur together far more often than by chance; resent lines count once."""
    lines = text_lines(spark, tables_dir).select("line_id", "text").dropDuplicates(["line_id"])
    return tx.phrases(written(tx.neighbours(lines), "word-pairs"))
