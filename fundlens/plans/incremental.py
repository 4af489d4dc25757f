"""Incremental load of cleaned transactions into a year-partitioned fact table.

Transaction ids are assigned on arrival, so a run loads everything after the
last id that the log names, as one batch, and then logs the new last id.  Each
batch is upserted by id: new ids are appended to their year partitions, and
where ids are known already, the partitions touched are rebuilt in a staging
folder and swapped in.

A stopped run can be repeated.  Ids that it had written are known and replaced,
and a swap that began is logged before it starts, so the next run finishes it
from the staged copy before it does anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import clean_transaction_rows, dedupe_long_table
from fundlens.plans import inputs
from fundlens.session import run_dir, table_exists

FACT_COLUMNS = [
    "transaction_id",
    "investor_id",
    "amfi_code",
    "transaction_date",
    "transaction_type",
    "amount",
    "units",
    "state",
    "kyc_status",
    "age_group",
]

LOG_SCHEMA = "event string, last_id long, staged string"


def _log_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_load_log"


def _write_log(spark: SparkSession, table_path: str, event: str, last_id: int | None = None, staged: str | None = None) -> None:
    spark.createDataFrame([(event, last_id, staged)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(table_path))


def last_loaded_id(spark: SparkSession, table_path: str) -> int | None:
    """The highest transaction id of the feed that a finished run has loaded."""
    if not table_exists(spark, _log_path(table_path)):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table_path)).where("event = 'loaded'").agg(F.max("last_id")).first()[0]


def _by_year(rows: DataFrame) -> DataFrameWriter:
    """Writer of the year partitions.

    It sorts a task's rows by year, so they are dealt anew: one split of the
    compressed files can hold millions.
    """
    return rows.repartition(*rows.columns).write.partitionBy("year")


def _swap_in(spark: SparkSession, table_path: str, staged: str) -> None:
    """Replace the staged year partitions; a year that lost its last row becomes empty."""
    rows = spark.read.parquet(f"{staged}/rows")
    _by_year(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path)
    emptied = spark.read.parquet(f"{staged}/years").join(rows.select("year").distinct(), F.expr("touched <=> year"), "left_anti")
    for (year,) in emptied.collect():  # a few calendar years
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        rows.drop("year").limit(0).write.mode("overwrite").parquet(f"{table_path}/year={folder}")
    _write_log(spark, table_path, "swapped", staged=staged)


def finish_swap(spark: SparkSession, table_path: str) -> None:
    """Repeat a swap of partitions that was stopped half-way, if there is one."""
    if table_exists(spark, _log_path(table_path)):
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(table_path))
        done = log.where("event = 'swapped'").select("staged")
        for (staged,) in log.where("event = 'swap'").join(done, "staged", "left_anti").select("staged").collect():
            _swap_in(spark, table_path, staged)  # at most one: no run goes on before it is finished


def replace_years(spark: SparkSession, table_path: str, staged: str) -> None:
    """Put the rows under ``staged/rows`` in place of the years under ``staged/years``.

    The swap is logged first, so :func:`finish_swap` can end it after a stop.
    """
    _write_log(spark, table_path, "swap", staged=staged)
    _swap_in(spark, table_path, staged)


def upsert_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert one batch of cleaned rows into the table by transaction id.

    Only rows with one of the batch's ids can be replaced, and those lie in the
    batch's own id range, so the lookup filters the table on that range.
    """
    finish_swap(spark, table_path)
    staged = f"{table_path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    # Clean the batch once: the lookup and the writes all read this copy.
    batch.select(*FACT_COLUMNS, F.year("transaction_date").alias("year")).write.parquet(f"{staged}/batch")
    rows = spark.read.parquet(f"{staged}/batch")
    if not table_exists(spark, table_path):
        _by_year(rows).mode("overwrite").parquet(table_path)
        return
    low, high = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if low is None:
        return
    table = spark.read.parquet(table_path).select(*FACT_COLUMNS, "year")
    ids = rows.select("transaction_id").distinct()
    known = table.where(F.col("transaction_id").between(low, high)).join(ids, "transaction_id", "left_semi").select("year").distinct()
    if known.isEmpty():
        _by_year(rows).mode("append").parquet(table_path)
        return
    known.union(rows.select("year")).distinct().withColumnRenamed("year", "touched").write.parquet(f"{staged}/years")
    years = spark.read.parquet(f"{staged}/years")
    kept = table.join(years, F.expr("year <=> touched"), "left_semi").join(ids, "transaction_id", "left_anti")
    kept.select(*FACT_COLUMNS, "year").unionByName(rows).write.parquet(f"{staged}/rows")
    replace_years(spark, table_path, staged)


def load_new_transactions(spark: SparkSession, raw_txns: DataFrame, table_path: str) -> DataFrame:
    """Load the raw transactions that arrived since the last run; return the table.

    Rows sent again with a changed value carry an old id; give them to
    :func:`upsert_batch`, cleaned.
    """
    finish_swap(spark, table_path)
    last = last_loaded_id(spark, table_path)
    new = raw_txns if last is None else raw_txns.where(F.col("transaction_id") > last)
    newest = new.agg(F.max("transaction_id")).first()[0]
    if newest is not None:
        new = new.where(F.col("transaction_id") <= newest)
        upsert_batch(spark, clean_transaction_rows(dedupe_long_table(new, "transaction_id")), table_path)
        _write_log(spark, table_path, "loaded", last_id=newest)
    elif last is None:  # nothing has arrived yet, and there is no table
        return clean_transaction_rows(new).select(*FACT_COLUMNS)
    return spark.read.parquet(table_path).select(*FACT_COLUMNS)


def transactions_incremental_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load what is new in the raw transaction feed into the fact table."""
    out = output_dir or run_dir(spark, "fact_transactions")
    return load_new_transactions(spark, inputs.raw(spark, source_dir, "investor_transactions"), out)
