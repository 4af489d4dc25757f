"""The findings of the management report, each computed from the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: Section title of each finding, and the sentence that states it.
SECTIONS = {
    "bull_run_gainers": ("Bull run", "Over {subject}, {value:.1f} % of funds gained."),
    "correction_losers": ("Correction", "From March to June {subject}, {value:.1f} % of funds lost value."),
    "largest_house": ("Largest fund house", "{subject} reached the highest assets of all houses: {value:,.0f} crore INR."),
    "sip_peak": ("SIP record", "SIP inflows peaked in {subject} at {value:,.0f} crore INR."),
    "top_inflow_category": ("Most sought category", "{subject} funds took in the most money, {value:,.0f} crore INR net."),
    "top_age_group": ("Most active age group", "Investors aged {subject} made {value:.1f} % of all transactions."),
    "top_ticket_age_group": ("Largest SIP tickets", "Investors aged {subject} paid the largest instalments, {value:,.0f} INR on average."),
    "top_state": ("Leading state", "{subject} had the highest gross sales, {value:,.0f} INR."),
    "folio_growth": ("Growth of folios", "By {subject}, the number of folios had grown by {value:.1f} %."),
    "top_sector": ("Leading sector", "{subject} had the largest weight in the latest portfolios, {value:.1f} %."),
}


def winner(finding: str, rows: DataFrame, subject: str, value: str | Column) -> DataFrame:
    """The subject with the highest value; ties go to the first in code-point order."""
    value = F.col(value) if isinstance(value, str) else value
    known = rows.select(F.col(subject).alias("subject"), value.cast("double").alias("value")).dropna()
    best = known.agg(F.min(F.struct((-F.col("value")).alias("minus"), "subject")).alias("best"))
    return best.select(F.lit(finding).alias("finding"), "best.subject", (-F.col("best.minus")).alias("value"))


def _share_of_funds(finding: str, observed: DataFrame, subject: str, start: str, end: str, rose: bool) -> DataFrame:
    """Percentage of funds whose NAV rose (or fell) between two days, among those with a NAV in force on both."""
    until = F.date_sub(F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date")), 1)
    spans = observed.select("amfi_code", "date", "nav", F.coalesce(until, "date").alias("until"))
    on = lambda day: F.max(F.when(F.lit(day).cast("date").between(F.col("date"), F.col("until")), F.col("nav")))
    funds = spans.groupBy("amfi_code").agg(on(start).alias("first"), on(end).alias("last")).dropna()
    moved = F.col("last") > F.col("first") if rose else F.col("last") < F.col("first")
    share = F.try_divide(100 * F.count_if(moved), F.count(F.lit(1)))
    return funds.agg(share.alias("value")).select(F.lit(finding).alias("finding"), F.lit(subject).alias("subject"), "value")


def market_findings(
    observed_nav: DataFrame,
    house_aum: DataFrame,
    sip_inflows: DataFrame,
    category_inflows: DataFrame,
    age_mix: DataFrame,
    sips: DataFrame,
    state_totals: DataFrame,
    folio_trend: DataFrame,
    sectors: DataFrame,
) -> DataFrame:
    """One row per finding with its subject and figure; both NULL without data."""
    by_category = category_inflows.groupBy("category").agg(F.sum("net_inflow_crore").alias("inflow"))
    tickets = sips.groupBy("age_group").agg(F.avg("amount").alias("ticket"))
    latest = folio_trend.agg(F.max_by(F.struct("month", "growth_pct"), "month").alias("last"))
    latest_sectors = sectors.withColumn("latest", F.max("portfolio_date").over(Window.partitionBy())).where("portfolio_date = latest")
    found = [
        _share_of_funds("bull_run_gainers", observed_nav, "2023", "2023-01-01", "2023-12-31", rose=True),
        _share_of_funds("correction_losers", observed_nav, "2024", "2024-03-01", "2024-06-30", rose=False),
        winner("largest_house", house_aum, "fund_house", "aum_crore"),
        winner("sip_peak", sip_inflows, "month", "sip_inflow_crore"),
        winner("top_inflow_category", by_category, "category", "inflow"),
        winner("top_age_group", age_mix, "age_group", "share_pct"),
        winner("top_ticket_age_group", tickets, "age_group", "ticket"),
        winner("top_state", state_totals, "state", "geographical_gross_sales"),
        latest.select(F.lit("folio_growth").alias("finding"), F.col("last.month").alias("subject"), F.col("last.growth_pct").alias("value")),
        winner("top_sector", latest_sectors, "sector", "share_pct"),
    ]
    return reduce(DataFrame.unionByName, found)


def findings_markdown(findings: list[Row]) -> str:
    """The findings as a Markdown report with one section each."""
    found = {row.finding: row for row in findings}
    lines = ["# Market findings"]
    for name, (title, sentence) in SECTIONS.items():
        row = found.get(name)
        known = row is not None and row.subject is not None and row.value is not None
        lines += ["", f"## {title}", "", sentence.format(subject=row.subject, value=row.value) if known else "No data."]
    return "\n".join(lines) + "\n"
