"""Session helpers: the shared working folder and a default session builder."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by every executor, taken from ``spark.checkpoint.dir``.

    On a cluster that setting must name a shared file system (HDFS, S3, ...).
    When it is unset and Spark runs in local mode, a folder under the system
    temporary directory is chosen and registered as the checkpoint folder, so
    tests and laptop runs work without configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        import tempfile

        path = tempfile.mkdtemp(prefix="fundlens-")
        spark.sparkContext.setCheckpointDir(path)
    if ":/" not in path:
        path = os.path.abspath(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from it.

    For jobs that scan the same derived rows several times: the rows are
    computed once, and a lost executor costs a re-read of a file split, not
    a recompute.  (Parquet is far cheaper to write and read back than an
    RDD checkpoint of the same rows.)
    """
    path = f"{shared_dir(df.sparkSession)}/fundlens/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table, on whichever file system Spark reads it from.

    A folder left by a first write that was stopped holds none.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/fundlens/{job}/{uuid.uuid4().hex}"


def build_session(app_name: str = "fundlens", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, skew
    join splitting is on, and the session time zone is UTC so that dates and
    timestamps read from Parquet keep their wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
