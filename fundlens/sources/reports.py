"""Text reports on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, on any file system Spark can reach.

    The new file is written beside the old one and renamed over it, so readers
    find either the old report or the new one, also if the job stops half-way.
    """
    jvm, configuration = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(configuration)
    target = files.makeQualified(hadoop.Path(path))
    fresh = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    stream = files.create(fresh, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), configuration).rename(fresh, target, overwrite)
