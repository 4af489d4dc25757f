"""The corpus pipeline on a small folder with null, empty, repeated and nearly equal documents."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents; ``kept`` has the name of a column that a stage makes."""
    passage, item = prose(1, 70), prose(2, 30)
    texts = {k: prose(100 + k, 80) for k in range(20)}
    texts |= {20: None, 21: "", 22: texts[3], 23: texts[4].replace(texts[4].split()[40], "changed", 1)}
    texts |= {24: prose(3, 60) + "\n" + passage, 25: prose(4, 60) + "\n" + passage, 26: prose(5, 40) + " " + item + " " + prose(6, 40)}
    rows = [(k, t, "en", "s", len(t or ""), "x") for k, t in texts.items()]
    path = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows + rows[5:7] + rows[3:4], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    ids = sorted(r.doc_id for r in once.collect())
    # One row of the documents that came twice, and neither the copy nor the near copy.
    assert ids == [k for k in range(27) if k not in (22, 23)] and once.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == set(range(27)) - {26}
    lines = {r.doc_id: r for r in corpus_pipeline.delete_repeated_lines(spark, docs, folder).collect()}
    assert lines[24].text.endswith(prose(1, 70)) and lines[25].text == prose(4, 60) and lines[25].n_chars == len(prose(4, 60))
    assert lines[20].text is None


def test_the_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    ids = sorted(r.doc_id for r in found.collect())
    assert len(ids) == len(set(ids)) and set(range(20)) <= set(ids) and not {22, 23, 26} & set(ids)
    assert found.where(F.size("token_ids") != F.col("n_tokens")).isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_of_no_documents(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], DOCUMENTS), folder).isEmpty()
