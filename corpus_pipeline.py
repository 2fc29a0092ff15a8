"""Turns raw documents into a training mixture, stage by stage.

Each stage takes the documents that the one before it kept, read from the
table in which they were written, and applies one operator of
``roadwatch.llm``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import contamination, lines, mixing, near_duplicates, quality
from roadwatch.llm.queries import MIXTURE, with_domain
from roadwatch.llm.texts import read_documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are too short or mostly repeat themselves go."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents have stay in one of them; a document of which nothing is left goes."""
    kept = lines.dedup_lines(docs, into="lines")
    changed = F.col("lines")["n_dropped"] > 0
    n_chars = F.when(changed, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return kept.filter(~changed | (F.trim("text") != "")).withColumn("n_chars", n_chars).select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones stays."""
    return near_duplicates.keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Benchmark passages are cut out; documents that largely consist of them go."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are drawn for the target weights of domains, languages and sources, one row for each use."""
    return mixing.mix(with_domain(docs), ["domain", "lang", "source"], MIXTURE)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture made from the ``documents`` in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
