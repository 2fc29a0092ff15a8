"""An exact histogram of documents by their length in tokens, with totals for every context limit."""

from __future__ import annotations

import base64
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How the encoding splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_count(ranks: bytes):
    """A column function: the number of tokens of a text, 0 if null. ``ranks``: the contents of a rank file."""

    def count(texts: pa.Array) -> pa.Array:
        encode = encoding(ranks).encode_ordinary
        return pa.array([len(encode(text)) if text else 0 for text in texts.to_pylist()], type=pa.int64())

    return F.arrow_udf(count, "long")


def length_histogram(docs: DataFrame, ranks: bytes, by: list[str] | None = None) -> DataFrame:
    """One row per encoded length that occurs, and per value of the columns ``by``, with suffix sums.

    ``n_docs`` documents have ``n_tokens`` tokens; ``docs_from`` and
    ``tokens_from`` sum over all documents at least as long; ``share`` is the
    part of documents that are no longer; ``truncated_tokens`` is the total if
    every text were cut after ``n_tokens`` tokens. A null or empty text has
    length 0, and null is a value of ``by`` like any other. The sums run over
    lengths, not documents, so one group has no more rows than its longest
    text has tokens.
    """
    by = by or []
    lengths = docs.select(*by, token_count(ranks)(F.col("text")).alias("n_tokens"))
    counts = lengths.groupBy(*by, "n_tokens").agg(F.count("*").alias("n_docs"))
    group = Window.partitionBy(*by)
    longer = group.orderBy(F.desc("n_tokens"))
    tokens = F.col("n_docs") * F.col("n_tokens")
    return (counts
            .withColumns({"docs_from": F.sum("n_docs").over(longer), "tokens_from": F.sum(tokens).over(longer),
                          "docs": F.sum("n_docs").over(group), "tokens": F.sum(tokens).over(group)})
            .withColumn("share", (F.col("docs") - F.col("docs_from") + F.col("n_docs")) / F.col("docs"))
            .withColumn("truncated_tokens", truncated(F.col("n_tokens"))))


def truncated(limit: Column) -> Column:
    """The total at ``limit``, from the row of the shortest length that reaches it."""
    return F.col("tokens") - F.col("tokens_from") + limit * F.col("docs_from")


def totals_at(histogram: DataFrame, limits: list[int], by: list[str] | None = None) -> DataFrame:
    """For any context limits: how many documents reach them, and the tokens left when texts are cut there."""
    asked = histogram.withColumn("limit", F.explode(F.array(*map(F.lit, limits))))
    reach = F.col("n_tokens") >= F.col("limit")
    first = asked.groupBy(*(by or []), "limit").agg(
        F.min_by(F.when(reach, F.col("docs_from")), F.when(reach, F.col("n_tokens"))).alias("docs_from"),
        F.min_by(F.when(reach, truncated(F.col("limit"))), F.when(reach, F.col("n_tokens"))).alias("cut"),
        F.max("tokens").alias("tokens"))
    return first.select(*(by or []), "limit", F.coalesce("docs_from", F.lit(0)).alias("docs_reaching"),
                        F.coalesce("cut", "tokens").alias("truncated_tokens"))
