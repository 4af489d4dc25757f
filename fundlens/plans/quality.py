"""Data-quality jobs over the raw feeds as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import quality
from fundlens.plans import inputs
from fundlens.sources.schemas import RAW_TABLES


def raw_dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, column, NULL and repeat counts of every raw table."""
    tables = {name: inputs.raw(spark, source_dir, name) for name in RAW_TABLES}
    return quality.profile_tables(tables)


def enum_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transaction type and KYC values outside their enums."""
    return quality.enum_violations(inputs.raw(spark, source_dir, "investor_transactions"))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys, orphaned fund codes and conflicting NAVs."""
    names = ["fund_master", "investor_transactions", "nav_history", "portfolio_holdings", "scheme_performance"]
    return quality.key_violations(*[inputs.raw(spark, source_dir, n) for n in names])
