"""Portfolio jobs over quarter-end holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import cleaning
from fundlens.operators import portfolio as pf
from fundlens.plans import inputs


def _holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedupe_rows(inputs.raw(spark, source_dir, "portfolio_holdings"))


def portfolio_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-level Herfindahl index per fund and date."""
    return pf.portfolio_hhi(_holdings(spark, source_dir), inputs.master(spark, source_dir))


def sector_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector-level Herfindahl index per fund and date."""
    return pf.sector_hhi(_holdings(spark, source_dir), inputs.master(spark, source_dir))


def sector_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and share of every sector per disclosure date."""
    return pf.sector_allocation(_holdings(spark, source_dir))


def top_holdings_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten heaviest stocks of each fund at its latest disclosure."""
    return pf.top_holdings_latest(_holdings(spark, source_dir))


def stock_crowding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds holding each stock per disclosure date."""
    return pf.stock_crowding(_holdings(spark, source_dir))


def fund_pair_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio overlap of funds of the same sub-category."""
    return pf.fund_pair_overlap(_holdings(spark, source_dir), inputs.master(spark, source_dir))


def sector_weight_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector weight changes between consecutive disclosures."""
    return pf.sector_weight_drift(_holdings(spark, source_dir))


def holdings_weight_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disclosure completeness per fund and date."""
    return pf.holdings_weight_totals(_holdings(spark, source_dir))
