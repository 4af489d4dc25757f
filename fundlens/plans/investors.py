"""Investor analytics jobs over cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import investors as inv
from fundlens.operators import ranking
from fundlens.operators import lookthrough, nav_effects
from fundlens.operators.gains import realised_gains
from fundlens.operators.xirr import investor_xirr as solve_xirr
from fundlens.plans import inputs
from fundlens.plans.payloads import payload_source, upsert_nav
from fundlens.session import materialize


def investor_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts by year of first transaction with SIP ticket and total invested."""
    return inv.investor_cohorts(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type", "amfi_code"))


def sip_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between consecutive SIPs of investors with at least six SIPs."""
    return inv.sip_gaps(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type"))


def sip_continuity_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active or At-Risk per regular SIP investor."""
    return inv.sip_continuity(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type"))


def age_group_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of transactions per age group."""
    return inv.age_group_mix(inputs.transactions(spark, source_dir, "age_group"))


def sip_ticket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact box-plot statistics of SIP amounts per age group."""
    return inv.sip_ticket_distribution(inputs.transactions(spark, source_dir, "age_group", "transaction_type"))


def approx_sip_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles of SIP amounts per age group."""
    return inv.approx_sip_ticket_quantiles(inputs.transactions(spark, source_dir, "age_group", "transaction_type"))


def investor_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and money in and out per investor and fund."""
    return inv.investor_positions(inputs.transactions(spark, source_dir, "investor_id", "amfi_code", "transaction_type", "units"))


def _portfolio_value(spark: SparkSession, source_dir: str, txns: DataFrame) -> DataFrame:
    # The calendar fill ends on each fund's last valid date, so its latest
    # filled NAV is the observed NAV of that date: no need to fill the days.
    return inv.investor_portfolio_value(inv.investor_positions(txns), inputs.observed_nav(spark, source_dir))


def investor_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market value at the latest NAV and net money invested per investor."""
    return _portfolio_value(spark, source_dir, inputs.transactions(spark, source_dir))


def investor_xirr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money-weighted annual return per investor.

    The cleaned transactions feed both the cash flows and the positions, so
    they are materialised once.
    """
    txns = materialize(inputs.transactions(spark, source_dir))
    return solve_xirr(txns, _portfolio_value(spark, source_dir, txns))


def sip_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention triangle of SIP investors."""
    return inv.sip_cohort_retention(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type"))


def monthly_active_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, SIP-paying and new investors per month."""
    return inv.monthly_active_investors(inputs.transactions(spark, source_dir, "investor_id", "transaction_date", "transaction_type"))


def fund_distinct_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct investors, buyers and redeemers per fund."""
    return inv.fund_distinct_investors(inputs.transactions(spark, source_dir, "amfi_code", "investor_id", "transaction_type"))


def approx_fund_distinct_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct investors per fund."""
    return inv.approx_fund_distinct_investors(inputs.transactions(spark, source_dir, "amfi_code", "investor_id", "transaction_type"))


def fund_monthly_net_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIP, lumpsum and redemption money per fund and month."""
    return inv.fund_monthly_net_flows(inputs.transactions(spark, source_dir, "amfi_code", "transaction_date", "transaction_type"))


def fund_house_monthly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inflow, outflow, net flow and investors per fund house and month."""
    return inv.fund_house_monthly_flows(inputs.transactions(spark, source_dir, "amfi_code", "investor_id", "transaction_date", "transaction_type"), inputs.master(spark, source_dir))


def fund_flow_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of positive-flow months and the longest positive run per fund."""
    return inv.fund_flow_persistence(inputs.transactions(spark, source_dir, "amfi_code", "transaction_date", "transaction_type"))


def investor_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors who emptied a holding, per fund house and month."""
    return inv.investor_churn(inputs.transactions(spark, source_dir, "amfi_code", "investor_id", "transaction_date", "transaction_type", "units"), inputs.master(spark, source_dir))


def realised_gains_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised gain of every redemption, selling the units bought first."""
    return realised_gains(inputs.transactions(spark, source_dir, "investor_id", "amfi_code", "transaction_date", "transaction_type", "units"))


def unit_allotment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose units don't fit the fund's NAV of that day."""
    txns = inputs.transactions(spark, source_dir, "investor_id", "amfi_code", "transaction_date", "units")
    return inv.unit_allotment_audit(txns, inputs.observed_nav(spark, source_dir))


def investor_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three funds for every investor, from the category of their largest holding and not held yet."""
    latest = inv.latest_nav(inputs.observed_nav(spark, source_dir))
    scores = ranking.fund_scorecard(inputs.fund_metrics(spark, source_dir))
    return ranking.recommend_to_investors(investor_positions(spark, source_dir), latest, inputs.master(spark, source_dir), scores)


def investor_sector_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each investor's money per sector, looked up in the holdings of their funds."""
    held = lookthrough.held_funds(investor_positions(spark, source_dir), inv.latest_nav(inputs.observed_nav(spark, source_dir)))
    return lookthrough.sector_exposure(held, inputs.raw(spark, source_dir, "portfolio_holdings").distinct())


def nav_correction_repricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions priced at a NAV that fetched payloads correct, and the units to settle."""
    txns = inputs.transactions(spark, source_dir, "investor_id", "amfi_code", "transaction_date", "transaction_type")
    observed = inputs.observed_nav(spark, source_dir)
    corrected = upsert_nav(observed.withColumn("origin", F.lit("history")), payload_source(spark, source_dir))
    return nav_effects.units_due_after_correction(txns, observed, corrected)


def investor_expense_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund expenses borne through the daily NAV, per investor, fund and year."""
    ratios = inputs.raw(spark, source_dir, "scheme_performance").where("expense_ratio_pct is not null and not isnan(expense_ratio_pct)")
    ratios = ratios.groupBy("amfi_code", F.col("as_of").alias("date")).agg(F.max("expense_ratio_pct").alias("expense_ratio_pct"))
    first = ratios.agg(F.min("date")).first()[0]
    last = inputs.raw(spark, source_dir, "nav_history").agg(F.max("date")).first()[0]
    txns = inputs.transactions(spark, source_dir, "investor_id", "amfi_code", "transaction_date", "transaction_type", "units")
    return nav_effects.expenses_borne(txns, inputs.filled_nav(spark, source_dir), ratios, first, last)
