"""Prepare the documents of a folder for training, stage by stage.

Low-quality documents go first, then repeated line runs, near duplicates and
documents that hold benchmark items; what is left is tokenized.  Each stage is
written before the next one reads it, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import decontamination, line_runs, near_duplicates, piece_tokenizer, quality
from fundlens.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scored = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scored.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines seen before, and their new lengths."""
    cleaned = line_runs.delete_repeated_runs(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component, and one row of it if its id is repeated."""
    found = materialize(near_duplicates.near_duplicates(docs).select("doc_id", "kept"))
    repeated = materialize(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept")).where("rows > 1"))
    gone = found.where("not kept").select("doc_id").union(repeated.select("doc_id"))
    once = docs.join(repeated.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return piece_tokenizer.tokenize(docs).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
