"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (
    decontamination,
    line_runs,
    near_duplicates,
    personal_data,
    piece_tokenizer,
    quality,
    sharding,
    simhash,
    toxicity,
    vector_search,
    whitening,
)
from fundlens.session import run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    return vector_search.nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, written with the whole documents; ``law`` names what they hold to.

    Sizes and checksums are those of the texts in the written shards.
    """
    written = sharding.write_shards(_table(spark, source_dir, "documents"), run_dir(spark, "document_shards"), shards=40)
    text = F.col("text")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + sharding.ROW_BYTES).cast("long").alias("size")
    return written.select(
        "doc_id", size, F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of lines in the documents that repeat earlier ones."""
    return line_runs.repeated_runs(_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return piece_tokenizer.token_digests(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of the documents that match a benchmark item."""
    return decontamination.benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, in hex, and the component it belongs to."""
    found = simhash.simhash_duplicates(_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight whitened components of every embedding; a deviation too large for a long is null."""
    found = whitening.whitened_components(_table(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
