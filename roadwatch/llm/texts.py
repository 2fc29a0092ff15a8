"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadwatch.session import run_dir

#: The characters that separate words: space, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def each_text(function: Callable[[str], tuple], schema: str) -> Callable[[Column], Column]:
    """A column function: ``function`` gets each text (null as empty) and returns the fields of a struct.

    Only the text column travels to Python, in Arrow batches; all other
    columns stay where they are.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([function(text or "") for text in texts.to_pylist()], type=kind)

    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def written(df: DataFrame, name: str, *by: str, codec: str = "snappy") -> DataFrame:
    """``df`` as a table in the cluster's shared folder, so that later steps don't compute it again.

    With ``by``, the table has a folder for each value of those columns.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    (df.write.partitionBy(*by) if by else df.write).parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
