"""Exact lateness in a stream: split each micro-batch into on-time and late rows.

A row is late when its time is more than ``allowed`` seconds below the
largest time among rows that arrived strictly earlier. Spark's watermark
only moves between micro-batches, so this is computed per batch instead:
the batch's own arrival-order scan (``flag_late``) is combined with the
largest time of all earlier batches, which each batch records under its id.
Each batch's outputs are published under its id (see ``publish``), so a
batch re-run after a restart neither adds rows nor exposes partial ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.ordering import flag_late
from roadwatch.streaming.publish import ensure_folder, is_published, publish_in_order, publish_parquet

#: Reports in one file of those on time; later streams may take them file by file.
ROWS_PER_FILE = 500_000


def _carried_max(spark: SparkSession, progress: str, batch_id: int):
    """Largest time of all batches before ``batch_id``.

    Each batch records the running maximum, so the previous batch's record
    is enough; all records are read only when it is missing.
    """
    if batch_id == 0:
        return None
    if is_published(spark, progress, f"batch={batch_id - 1}"):
        return spark.read.parquet(f"{progress}/batch={batch_id - 1}").agg(F.max("max_time")).first()[0]
    try:
        prev = spark.read.parquet(progress).where(F.col("batch") < batch_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return prev.agg(F.max("max_time")).first()[0]


def split_late_batch(batch: DataFrame, batch_id: int, out_dir: str, order: list[str], bucket: Column,
                     time_col: str, allowed: int, keep: list[str]) -> None:
    """Write one micro-batch's on-time and late rows under ``out_dir``."""
    spark = batch.sparkSession
    progress = f"{out_dir}/progress"
    part = f"batch={batch_id}"
    if all(is_published(spark, f"{out_dir}/{d}", part) for d in ("on_time", "late", "progress")):
        return
    carried = _carried_max(spark, progress, batch_id)
    flagged = flag_late(batch, order, bucket, time_col, allowed, seen_col="_seen", late_col="_late_in_batch")
    seen = F.greatest(F.col("_seen"), F.lit(carried).cast("int")) if carried is not None else F.col("_seen")
    flagged = flagged.withColumn("max_seen", seen).withColumn(
        "late", F.coalesce(F.col(time_col) < F.col("max_seen").cast("long") - allowed, F.lit(False))
    )
    flagged = flagged.persist()
    try:
        publish_in_order(flagged.where(~F.col("late")), f"{out_dir}/on_time", part, order, keep, ROWS_PER_FILE)
        publish_parquet(flagged.where(F.col("late")).select(*keep, F.col("max_seen").cast("int").alias("max_seen")),
                        f"{out_dir}/late", part)
        # The running maximum after this batch, written straight from the batch.
        progress_row = flagged.agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.greatest(F.max(time_col), F.lit(carried).cast("int")).alias("max_time"),
        )
        publish_parquet(progress_row, f"{out_dir}/progress", part)
    finally:
        flagged.unpersist()


def start_late_split(stream: DataFrame, out_dir: str, checkpoint: str, order: list[str], bucket: Column,
                     time_col: str = "time_s", allowed: int = 60, keep: list[str] | None = None,
                     available_now: bool = True):
    """Start the stream that writes ``on_time``, ``late`` and ``progress`` under ``out_dir``."""
    keep = keep or stream.columns
    for folder in ("on_time", "late", "progress"):
        ensure_folder(stream.sparkSession, f"{out_dir}/{folder}")

    def each(batch: DataFrame, batch_id: int) -> None:
        split_late_batch(batch, batch_id, out_dir, order, bucket, time_col, allowed, keep)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
