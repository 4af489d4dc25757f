"""Stream readers for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.session import table_exists
from fundlens.sources.schemas import RAW_TABLES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store (state spills to disk, not heap).

    Only applied when the session still has the default provider; the
    provider of an existing checkpoint is taken from the checkpoint itself.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landing folder.

    ``path`` may be a folder of files or one file; a single file is streamed
    from its folder with a file-name filter, since a file stream watches a
    directory.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_feed_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw feed ``name`` from ``source``.

    ``source`` is either a folder of tables (``<name>.parquet`` inside it)
    or the landing folder of that one feed.
    """
    table = f"{source.rstrip('/')}/{name}.parquet"
    target = table if table_exists(spark, table) else source
    return read_stream(spark, target, RAW_TABLES[name], max_files_per_trigger)
