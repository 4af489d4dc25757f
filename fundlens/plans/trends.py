"""Industry trend, category and factsheet comparison jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleaning, portfolio
from fundlens.operators import investors as inv
from fundlens.operators import trends as tr
from fundlens.operators import warehouse as wh
from fundlens.operators.findings import findings_markdown, market_findings
from fundlens.plans import inputs
from fundlens.session import materialize, run_dir
from fundlens.sources.reports import replace_text_file


def _deduped(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return cleaning.dedupe_rows(inputs.raw(spark, source_dir, name))


def nav_trend_labeled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily NAV with fund name and market phase."""
    return tr.nav_trend(inputs.filled_nav(spark, source_dir), inputs.master(spark, source_dir))


def aum_by_house_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean AUM per fund house and year."""
    return tr.aum_by_house_year(_deduped(spark, source_dir, "house_aum"))


def sip_inflow_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly industry SIP inflows with latest and peak marked."""
    return tr.sip_inflow_trend(inputs.raw(spark, source_dir, "sip_inflows"))


def category_inflow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category by month grid of net inflows."""
    return tr.category_inflow_matrix(_deduped(spark, source_dir, "category_inflows"))


def folio_growth_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry folios by month with growth since the first month."""
    return tr.folio_trend(inputs.raw(spark, source_dir, "folio_counts"))


def house_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share and rank of each fund house at every snapshot."""
    return tr.house_market_share(_deduped(spark, source_dir, "house_aum"))


def category_flow_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of every category by net inflow within each month."""
    return tr.category_flow_ranks(_deduped(spark, source_dir, "category_inflows"))


def category_risk_return_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average return, risk and cost per sub-category."""
    return tr.category_risk_return_summary(inputs.fund_metrics(spark, source_dir), inputs.master(spark, source_dir))


def direct_regular_cost_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense and return gap between Regular and Direct plans."""
    return tr.direct_regular_cost_gap(inputs.master(spark, source_dir), inputs.fund_metrics(spark, source_dir))


def expense_ratio_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense ratio changes between consecutive factsheets."""
    return tr.expense_ratio_changes(inputs.factsheets(spark, source_dir))


def trailing_returns_vs_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported versus NAV-computed one-year returns."""
    return tr.trailing_returns_vs_reported(inputs.filled_nav(spark, source_dir), inputs.factsheets(spark, source_dir))


def return_correlation_first10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation matrix of daily returns of the first ten funds by name."""
    return tr.return_correlation(inputs.observed_nav(spark, source_dir), inputs.master(spark, source_dir))


def market_findings_report(spark: SparkSession, source_dir: str, report_path: str | None = None) -> DataFrame:
    """Compute the findings of the management report and write it as Markdown, in place of the last one."""
    txns = materialize(inputs.transactions(spark, source_dir, "age_group", "state", "transaction_type"))
    findings = materialize(
        market_findings(
            inputs.observed_nav(spark, source_dir),
            _deduped(spark, source_dir, "house_aum"),
            _deduped(spark, source_dir, "sip_inflows"),
            _deduped(spark, source_dir, "category_inflows"),
            inv.age_group_mix(txns),
            txns.where(F.col("transaction_type") == inv.SIP_TYPE),
            wh.state_totals(txns),
            tr.folio_trend(_deduped(spark, source_dir, "folio_counts")),
            portfolio.sector_allocation(_deduped(spark, source_dir, "portfolio_holdings")),
        )
    )
    path = report_path or f"{run_dir(spark, 'market_findings_report')}/findings.md"
    replace_text_file(spark, path, findings_markdown(findings.collect()))  # one row for each section
    return findings
