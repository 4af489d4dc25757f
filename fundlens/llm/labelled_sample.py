"""Rows that a text classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One document in this many never takes part in learning.
HELD_OUT_FOLDS = 5
#: Texts learnt from hold at most this many bytes together, which bounds what reaches Spark's driver.
TRAINING_BYTES = 64 << 20
#: A text longer than this is scored but not learnt from.
LONGEST_BYTES = TRAINING_BYTES // 64


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from learning, decided by its id alone."""
    return F.crc32(id_column.cast("string")) % HELD_OUT_FOLDS == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``rows`` labelled texts (text, label), chosen by a hash of the id.

    Together they hold at most ``TRAINING_BYTES``; texts of more than
    ``LONGEST_BYTES`` are passed over.  Chosen texts are whole.  Held-out
    documents and rows with a null label or id are left out.
    """
    truth = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")).where("label is not null")
    chosen = truth.where(~held_out(F.col("id"))).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    # Only ids and sizes, at most ``rows`` of them, are put in order and broadcast; the texts stay where they are.
    sizes = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"))
    upto = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))
    kept = sizes.where(F.col("size") <= LONGEST_BYTES).withColumn("upto", upto).where(F.col("upto") <= TRAINING_BYTES)
    return texts.join(F.broadcast(kept.select("id", "label")), "id").select("text", "label")
