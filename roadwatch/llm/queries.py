"""The text operators applied to a folder of tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (
    contamination, infilling, language_model, licenses, lines, mixing, near_duplicates, personal, quality, search,
    token_lengths, webpages,
)
from roadwatch.llm.texts import read_documents


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats itself and whether it passes the quality rules."""
    judged = quality.with_repetition(read_documents(spark, tables_dir).select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the personal data in its text: plain identifiers counted by kind, and all spans, disguised ones too."""
    found = personal.with_personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    plain, disguised = F.col("personal.plain"), F.col("personal.disguised")
    counts = [F.size(of_kind(plain, kind)).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    every = F.concat(plain, disguised)
    ordered = F.flatten(F.array(*(F.array_sort(of_kind(every, kind)) for kind in personal.KINDS)))
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(ordered).alias("spans"), F.size(disguised).cast("long").alias("n_disguised"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def token_counts(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Per language, the exact histogram of document lengths in tokens, with the totals for every context limit.

    ``ranks``: path of a rank file; without it, byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    file = Path(ranks or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_lengths.length_histogram(read_documents(spark, tables_dir), file.read_bytes(), by=["lang"])


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and of which items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = contamination.with_matches(docs, benchmark)
    items, n_hit = F.col("matches.items"), contamination.hit_words(F.col("matches.spans"))
    return found.select("doc_id", F.col("matches.n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its lines go because a later document has them too, and a digest of the text that stays."""
    kept = lines.dedup_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "lines.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and line with the text of a licence, the licence that it resembles most."""
    return licenses.find_licenses(read_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "match.*")


#: Target weights of the training mixture; names that are missing weigh 1.
MIXTURE = {"domain": {"crawl": 1, "curated": 2}, "lang": {"en": 6, "de": 2, "fr": 2, "es": 2}}


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with the root of the mixture's tree: the general crawl, ``src0``, and all curated sources."""
    return docs.withColumn("domain", F.when(F.col("source") == "src0", "crawl").otherwise("curated"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a mixture with target weights by domain, language and source, one row for each use."""
    docs = with_domain(read_documents(spark, tables_dir).select("doc_id", "text", "lang", "source"))
    return mixing.mix(docs, ["domain", "lang", "source"], MIXTURE).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the smallest id in its group of similar documents."""
    return near_duplicates.group_similar(read_documents(spark, tables_dir))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the log10 probability of its text by single words and by the mixed n-gram model."""
    scored = language_model.score_texts(read_documents(spark, tables_dir).select("doc_id", "text"))
    return scored.select("doc_id", "score.*").withColumnsRenamed({"base": "base_score", "model": "score"})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, the text of its article."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return webpages.with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how it was rearranged for filling in its middle, with digests of the new text and of the original made from it."""
    docs = infilling.fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    text, form = F.col("infilling.text"), F.col("infilling.form")
    return docs.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                       F.sha2(text, 256).alias("output_sha256"), F.sha2(infilling.restored(text, form), 256).alias("restored_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item, the documents that are most like it by their words."""
    return search.search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
