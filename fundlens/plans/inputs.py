"""Shared inputs of the jobs: raw reads and the common derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import cleaning, metrics, returns
from fundlens.sources.tables import read_raw


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund master with exact repeated rows once."""
    return cleaning.dedupe_rows(raw(spark, source_dir, "fund_master"))


def observed_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.observed_nav(raw(spark, source_dir, "nav_history"))


def filled_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-filled NAV (the cleaned daily NAV table, computed lazily)."""
    return cleaning.clean_nav_history(raw(spark, source_dir, "nav_history"))


def transactions(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Cleaned transactions (computed lazily): all columns, or the id, the amount and those named."""
    return cleaning.clean_transactions(raw(spark, source_dir, "investor_transactions"), columns or None)


def factsheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_scheme_performance(raw(spark, source_dir, "scheme_performance"))


def bench_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.benchmark_daily_returns(raw(spark, source_dir, "benchmark_indices"))


def aligned(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.benchmark_aligned_returns(
        raw(spark, source_dir, "nav_history"), raw(spark, source_dir, "benchmark_indices")
    )


def fund_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.fund_metrics(aligned(spark, source_dir), master(spark, source_dir))
