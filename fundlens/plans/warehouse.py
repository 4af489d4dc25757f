"""The star schema: full refresh and the warehouse queries.

``warehouse_full_refresh`` writes the six tables.  The query jobs read them
from ``warehouse_dir`` if it is given.  Without it they derive the tables they
need from the sources, which gives the same rows as a fresh warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import cleaning, quality
from fundlens.operators import warehouse as wh
from fundlens.plans import inputs
from fundlens.session import run_dir
from fundlens.sources.calendar import build_date_dim
from fundlens.sources.tables import write_table


def _table(spark: SparkSession, source_dir: str, warehouse_dir: str | None, name: str, *columns: str) -> DataFrame:
    """One warehouse table: stored, or derived from the sources.

    ``columns`` are those of the transactions that a job needs besides the
    amount; only they are read and shuffled.
    """
    if warehouse_dir:
        return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}")
    derive = {
        "dim_fund": lambda: wh.dim_fund(inputs.master(spark, source_dir)),
        "dim_date": lambda: build_date_dim(spark),
        "fact_nav": lambda: wh.fact_nav(inputs.filled_nav(spark, source_dir)),
        "fact_transactions": lambda: wh.fact_transactions(inputs.transactions(spark, source_dir, *columns)),
        "fact_performance": lambda: wh.fact_performance(inputs.factsheets(spark, source_dir)),
        "fact_aum": lambda: wh.fact_aum(inputs.factsheets(spark, source_dir)),
    }
    return derive[name]()


def warehouse_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all six tables and reconcile rows offered against rows loaded.

    The cleaned sources are written first and the tables are built from
    those files, so every source is computed once.  Each table is replaced
    on every run.
    """
    out = output_dir or run_dir(spark, "warehouse")
    clean = f"{out}/cleaned"
    master = write_table(cleaning.dedupe_rows(inputs.raw(spark, source_dir, "fund_master")), f"{clean}/fund_master")
    nav = write_table(inputs.filled_nav(spark, source_dir), f"{clean}/nav_history")
    txns = write_table(inputs.transactions(spark, source_dir), f"{clean}/investor_transactions")
    perf = write_table(inputs.factsheets(spark, source_dir), f"{clean}/scheme_performance")
    dates = build_date_dim(spark)
    plan = [
        ("dim_fund", master, wh.dim_fund(master)),
        ("dim_date", dates, dates),
        ("fact_nav", nav, wh.fact_nav(nav)),
        ("fact_transactions", txns, wh.fact_transactions(txns)),
        ("fact_performance", perf, wh.fact_performance(perf)),
        ("fact_aum", perf, wh.fact_aum(perf)),
    ]
    checks = []
    for name, offered, table in plan:
        loaded = write_table(table, f"{out}/{name}")
        checks.append(quality.reconcile_counts(offered, loaded, name))
    return reduce(lambda a, b: a.unionByName(b), checks)


def top_funds_by_aum(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five largest AUM rows of the AUM fact."""
    return wh.top_funds_by_aum(_table(spark, source_dir, warehouse_dir, "fact_aum"))


def monthly_avg_nav(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Average NAV per fund and month of the NAV fact."""
    return wh.monthly_avg_nav(_table(spark, source_dir, warehouse_dir, "fact_nav"))


def yearly_sip_totals(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """SIP capital per calendar year with growth over the prior year."""
    txns = _table(spark, source_dir, warehouse_dir, "fact_transactions", "transaction_date", "transaction_type")
    return wh.yearly_sip_totals(txns, _table(spark, source_dir, warehouse_dir, "dim_date"))


def state_totals(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Gross transaction value and count per investor state."""
    return wh.state_totals(_table(spark, source_dir, warehouse_dir, "fact_transactions", "state"))


def low_expense_funds(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Funds whose latest expense ratio is below one percent."""
    return wh.low_expense_funds(_table(spark, source_dir, warehouse_dir, "fact_performance"))


def risk_grade_exposure(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Transactions and pooled capital per fund risk grade."""
    txns = _table(spark, source_dir, warehouse_dir, "fact_transactions", "amfi_code")
    return wh.risk_grade_exposure(txns, _table(spark, source_dir, warehouse_dir, "dim_fund"))


def kyc_unverified_transactions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Transactions whose investor KYC status is No."""
    txns = _table(spark, source_dir, warehouse_dir, "fact_transactions", "investor_id", "amfi_code", "kyc_status")
    return wh.kyc_unverified(txns)


def top_funds_by_5y_return(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five funds with the highest reported five-year return."""
    return wh.top_funds_by_5y_return(_table(spark, source_dir, warehouse_dir, "fact_performance"))


def redemption_outflows(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Total redemption outflow per fund."""
    return wh.redemption_outflows(_table(spark, source_dir, warehouse_dir, "fact_transactions", "amfi_code", "transaction_type"))


def category_scheme_counts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Number of schemes per broad category in the fund dimension."""
    return wh.category_scheme_counts(_table(spark, source_dir, warehouse_dir, "dim_fund"))


def fund_asset_walk(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Each fund's monthly change in assets by money flows and market, from the stored warehouse.

    Without ``warehouse_dir``, a warehouse is built from the sources first.
    """
    if warehouse_dir is None:
        warehouse_dir = run_dir(spark, "warehouse")
        warehouse_full_refresh(spark, source_dir, warehouse_dir)
    table = lambda name: _table(spark, source_dir, warehouse_dir, name)
    return wh.fund_asset_walk(table("fact_transactions"), table("fact_nav"))
