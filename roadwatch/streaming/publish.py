"""Write a micro-batch's output once, and make it visible all at once.

Output of batch ``n`` is written under ``<base>/_staging/<part>-<attempt>``
(ignored by readers, which skip names starting with ``_``) and then renamed
to ``<base>/<part>`` in one step. A batch replayed after a restart finds its
output already published and leaves it alone, so a stream reading ``<base>``
never sees a half-written batch or the same rows twice. Every attempt writes
to a staging folder of its own, so nothing is ever deleted; a failed
attempt's folder stays under ``_staging``.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so streams reading it can start before the first batch."""
    fs, p, _ = file_system(spark, path)
    fs.mkdirs(p)


def is_published(spark: SparkSession, base: str, part: str) -> bool:
    fs, p, _ = file_system(spark, f"{base}/{part}")
    return fs.exists(p)


def publish(spark: SparkSession, base: str, part: str, write: Callable[[str], None]) -> None:
    """Write via ``write(staging_path)`` then rename into ``<base>/<part>``,
    unless that part is already published."""
    if is_published(spark, base, part):
        return
    staging = f"{base}/_staging/{part}-{uuid.uuid4().hex}"
    fs, src, jvm = file_system(spark, staging)
    write(staging)
    dst = jvm.org.apache.hadoop.fs.Path(f"{base}/{part}")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {base}/{part}")


def publish_parquet(df: DataFrame, base: str, part: str) -> None:
    publish(df.sparkSession, base, part, lambda path: df.write.mode("errorifexists").parquet(path))


def publish_in_order(df: DataFrame, base: str, part: str, order: list[str], keep: list[str], rows_per_file: int) -> None:
    """Publish ``keep`` of ``df`` as files that follow each other in ``order``, rows equal in it together.

    A stream reads files by their modification time, so these rise with the
    order, from the time the writing began. It may then take the files in
    several batches and still sees rows in order.
    """
    spark = df.sparkSession

    def write(path: str) -> None:
        began = time.time_ns() // 1_000_000
        files = max(1, math.ceil(df.count() / rows_per_file))
        df.repartitionByRange(files, *order).select(*keep).write.mode("errorifexists").parquet(path)
        written = list_files(spark, path, ".parquet")
        took = time.time_ns() // 1_000_000 - began
        for i, file in enumerate(written):
            fs, p, _ = file_system(spark, file)
            fs.setTimes(p, began + took * i // len(written), -1)

    publish(spark, base, part, write)


def move_file(spark: SparkSession, src: str, dst: str, mtime_ms: int | None = None) -> None:
    """Rename ``src`` to ``dst`` on any Hadoop file system, optionally setting
    its modification time (file stream sources read files in that order)."""
    fs, p, jvm = file_system(spark, src)
    target = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise RuntimeError(f"could not move {src} to {dst}")
    if mtime_ms is not None:
        fs.setTimes(target, mtime_ms, -1)


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files directly in ``folder`` ending in ``suffix``, sorted."""
    fs, p, _ = file_system(spark, folder)
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if str(s.getPath().getName()).endswith(suffix))
