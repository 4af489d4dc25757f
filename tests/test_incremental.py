"""The incremental load equals the cleaned table, however it is cut or stopped."""

import os

import pytest
from pyspark.sql import functions as F

from fundlens.operators.cleaning import clean_transaction_rows, dedupe_rows
from fundlens.plans import incremental
from fundlens.plans.cleaning_sql import CLEAN_TRANSACTIONS
from fundlens.plans.incremental import load_new_transactions, upsert_batch
from fundlens.sources.tables import read_raw
from tests.oracle import assert_matches_sql


@pytest.fixture
def raw(spark, odd_dir):
    return read_raw(spark, odd_dir, "investor_transactions")


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "fact_transactions")


def cleaned(rows):
    return clean_transaction_rows(dedupe_rows(rows))


def test_two_runs_cut_at_an_arbitrary_id(spark, odd_dir, raw, table):
    middle = raw.approxQuantile("transaction_id", [0.537], 0.001)[0]
    load_new_transactions(spark, raw.where(F.col("transaction_id") <= int(middle)), table)
    assert_matches_sql(load_new_transactions(spark, raw, table), CLEAN_TRANSACTIONS, odd_dir)
    years = {r.year for r in spark.read.parquet(table).select("year").distinct().collect()}
    assert None in years and 2024 in years
    # Nothing new and a batch sent again both leave the table as it is.
    assert_matches_sql(load_new_transactions(spark, raw, table), CLEAN_TRANSACTIONS, odd_dir)
    upsert_batch(spark, cleaned(raw.where(F.col("transaction_id") % 5 == 0)), table)
    assert_matches_sql(spark.read.parquet(table).drop("year"), CLEAN_TRANSACTIONS, odd_dir)


def test_a_row_moves_to_another_year_and_empties_its_own(spark, raw, table):
    rows = cleaned(raw).where("transaction_date is not null").orderBy("transaction_id").limit(3)
    at = lambda date: rows.withColumn("transaction_date", F.lit(date).cast("date"))
    upsert_batch(spark, at("2023-05-01"), table)
    upsert_batch(spark, at("2024-05-01"), table)
    found = spark.read.parquet(table).select("transaction_id", "year").collect()
    assert len(found) == 3 and {r.year for r in found} == {2024}


def test_resumes_after_a_stop_in_the_first_write(spark, odd_dir, raw, table):
    os.makedirs(f"{table}/_temporary")  # what a stopped first write leaves
    assert_matches_sql(load_new_transactions(spark, raw, table), CLEAN_TRANSACTIONS, odd_dir)


def test_resumes_after_a_stop_in_the_swap(spark, odd_dir, raw, table, monkeypatch):
    load_new_transactions(spark, raw, table)
    whole = incremental._swap_in

    def stop(spark, table_path, staged):
        # Half of a swap: one year's rows are gone.
        spark.read.parquet(table_path).drop("year").limit(0).write.mode("overwrite").parquet(f"{table_path}/year=2024")
        raise KeyboardInterrupt

    monkeypatch.setattr(incremental, "_swap_in", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert_batch(spark, cleaned(raw.where(F.col("transaction_id") % 7 == 0)), table)
    monkeypatch.setattr(incremental, "_swap_in", whole)
    assert_matches_sql(load_new_transactions(spark, raw, table), CLEAN_TRANSACTIONS, odd_dir)
