"""Tokens and word counts over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.words import words
from roadwatch.session import written


def tokens(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position`` (1-based) and ``word``."""
    keep = keep or []
    return df.select(*keep, F.posexplode(words(F.col(text_col))).alias("_p", "word")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("position"), "word"
    )


def word_count(token_df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per distinct word (per ``by`` group when given)."""
    by = by or []
    return token_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: rank, word, count; ties by word."""
    from pyspark.sql import Window

    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def word_weights(counts: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """TF-IDF weights from the word ``count`` per document: adds ``docs``, the
    number of documents with the word, and ``weight``, ``count * ln(N / docs)``
    for N documents with words. ``counts`` is read three times, so pass a table.

    The numbers of documents are written before they are joined, so that the
    rows of a word that is in every document are spread over several tasks."""
    n_docs = counts.select(doc_col).distinct().count()
    docs = written(counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs")), "word-documents")
    weight = F.col("count") * F.log(F.lit(float(n_docs)) / F.col("docs"))
    return counts.join(docs, "word").select(doc_col, "word", "count", "docs", weight.alias("weight"))


#: Lower limits for phrases: occurrences, and the score that chance exceeds once in a thousand pairs.
PHRASE_COUNT = 5
PHRASE_SCORE = 10.83


def neighbours(df: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word is followed by each other one in a line: ``first_word, second_word, count``."""
    lines = df.select(words(F.col(text_col)).alias("_w"))
    pairs = F.arrays_zip(F.slice("_w", 1, F.size("_w") - 1).alias("first_word"), F.slice("_w", 2, F.size("_w") - 1).alias("second_word"))
    return lines.where(F.size("_w") > 1).select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))


def phrases(pairs: DataFrame, min_count: int = PHRASE_COUNT, min_score: float = PHRASE_SCORE) -> DataFrame:
    """The ``pairs`` of words that occur together more often than by chance, with their log-likelihood ``score``.

    The score compares the pair's count, and those of either word without the
    other and of neither, with what independent words would give. ``pairs`` is
    read several times, so pass a table. Totals per word are written before
    they are joined, so that the pairs of a frequent word are spread over tasks.
    """
    n = pairs.agg(F.sum("count")).first()[0] or 0
    firsts = written(pairs.groupBy("first_word").agg(F.sum("count").alias("_row")), "first-words")
    seconds = written(pairs.groupBy("second_word").agg(F.sum("count").alias("_column")), "second-words")
    both = pairs.where(F.col("count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    row, column, count = (F.col(c).cast("double") for c in ("_row", "_column", "count"))
    cells = [(count, row, column), (row - count, row, n - column), (column - count, n - row, column), (n - row - column + count, n - row, n - column)]
    parts = [F.when(actual > 0, actual * F.log(actual * n / (r * c))).otherwise(0.0) for actual, r, c in cells]
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    often = exact("count") * F.lit(n).cast("decimal(19,0)") > exact("_row") * exact("_column")
    scored = both.where(often).withColumn("score", 2 * (parts[0] + parts[1] + parts[2] + parts[3]))
    return scored.where(F.col("score") >= min_score).select("first_word", "second_word", "count", "score")
