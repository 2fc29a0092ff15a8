"""Spark session helpers and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "roadwatch",
                  driver_memory: str = "16g") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI).

    In local mode the driver JVM runs every task, so its heap is the memory
    of the whole cluster; ``driver_memory`` only applies when this call
    starts the JVM.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session with neither set gets a fresh temporary
    folder, which is then registered as its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="roadwatch-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique(name: str) -> str:
    """``name`` with a suffix that no other folder or file has."""
    return f"{name}-{uuid.uuid4().hex[:16]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/roadwatch/{unique(name)}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table under the shared folder: later steps read it instead of
    computing it again, and joins with it can be split where a key is frequent."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Needed where Python functions run on workers, such as the stateful count
    window; it does what ``--py-files`` does at submit time.
    """
    import shutil
    from pathlib import Path

    import roadwatch

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(roadwatch.__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="roadwatch-code-")
    archive = shutil.make_archive(f"{folder}/roadwatch", "zip", root_dir=pkg.parent, base_dir=pkg.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
