"""Batch-keyed sinks for streaming queries and readers of their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_compacted"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to its own folder.

    The folder is named after the batch id, so a batch replayed after a
    restart replaces exactly what its first attempt wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id up to which the change log has been compacted, if ever."""
    snaps = _read_or_none(spark, f"{path}/{SNAPSHOTS}")
    if snaps is None:
        return None
    return snaps.agg(F.max("upto")).first()[0]


def _latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a change-log sink: per key, the row of the latest batch.

    Keys are compared null-safely through the grouping window, so a NULL
    key is a key like any other.  After a compaction only the snapshot and
    the batches after it are read (the older folders are pruned).
    """
    log = spark.read.parquet(path)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snapshot = spark.read.parquet(f"{path}/{SNAPSHOTS}").where(F.col("upto") == upto)
        snapshot = snapshot.drop("upto").withColumn(BATCH_COLUMN, F.lit(upto).cast(log.schema[BATCH_COLUMN].dataType))
        log = snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > upto))
    return _latest_rows(log, keys).drop(BATCH_COLUMN)


def compact_change_log(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Snapshot the current rows of a change log up to its latest batch.

    Call it while the writing query is stopped (the jobs here stop after
    each run).  Batch folders are never modified, so a replayed batch cannot
    clash with the snapshot; readers skip the batches the snapshot covers.
    """
    log = spark.read.parquet(path)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == _latest_snapshot(spark, path):
        return
    read_latest(spark, path, keys).write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/upto={upto}")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
