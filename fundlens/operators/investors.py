"""Investor analytics over cleaned transactions.

Transactions are the largest table and one fund may hold a large share of
its rows, so nothing here windows or joins the raw rows by fund: fund-level
results are aggregated (partially, before the shuffle) from finer keys such
as (fund, investor).  Windows are keyed by investor, whose rows are bounded
by how often one person transacts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.asof import as_of
from fundlens.session import materialize

BUY_TYPES = ["SIP", "Lumpsum"]
SELL_TYPE = "Redemption"
SIP_TYPE = "SIP"


def _is_buy():
    return F.col("transaction_type").isin(BUY_TYPES)


def _is_sell():
    return F.col("transaction_type") == SELL_TYPE


def _month(c: str = "transaction_date"):
    return F.date_format(c, "yyyy-MM")


def dated_sips(txns: DataFrame) -> DataFrame:
    return txns.where((F.col("transaction_type") == SIP_TYPE) & F.col("transaction_date").isNotNull())


def investor_cohorts(txns: DataFrame) -> DataFrame:
    """Cohort = year of the investor's first dated transaction.

    Two aggregations: per investor, then per cohort.  No window and no join.
    """
    per_investor = txns.groupBy("investor_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.sum("amount").alias("total"),
        F.sum(F.when(F.col("transaction_type") == SIP_TYPE, F.col("amount"))).alias("sip_sum"),
        F.count_if(F.col("transaction_type") == SIP_TYPE).alias("sip_n"),
    ).where(F.col("first_date").isNotNull())
    return per_investor.groupBy(F.year("first_date").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("investors"),
        F.try_divide(F.sum("sip_sum"), F.sum("sip_n")).alias("avg_sip_amount"),
        F.sum("total").alias("total_invested"),
    )


def sip_gaps(txns: DataFrame, min_sips: int = 6) -> DataFrame:
    """Days since the investor's previous SIP, for investors with enough SIPs.

    Rows are ordered by date then id.  The ordered window runs per investor
    and month, so even an investor holding a large share of all rows is
    spread over many tasks.  Each month's first row takes its predecessor
    from a small per-(investor, month) table: the last SIP of the investor's
    previous month with SIPs, and the investor's SIP count for the filter.
    """
    sips = dated_sips(txns).withColumn("_m", F.trunc("transaction_date", "month"))
    in_month = Window.partitionBy("investor_id", "_m").orderBy("transaction_date", "transaction_id")
    rows = sips.select(
        "transaction_id",
        "investor_id",
        "transaction_date",
        "_m",
        F.lag("transaction_date").over(in_month).alias("_prev_in_month"),
    )
    months = sips.groupBy("investor_id", "_m").agg(
        F.max("transaction_date").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_investor = Window.partitionBy("investor_id")
    carry = months.select(
        "investor_id",
        "_m",
        F.lag("_last").over(by_investor.orderBy("_m")).alias("_prev_month_last"),
        F.sum("_n").over(by_investor).alias("_sips"),
    ).where(F.col("_sips") >= min_sips)
    joined = rows.join(carry, ["investor_id", "_m"])
    prev = F.coalesce(F.col("_prev_in_month"), F.col("_prev_month_last"))
    return joined.select(
        "transaction_id",
        "investor_id",
        "transaction_date",
        F.datediff("transaction_date", prev).alias("gap_days"),
    )


def sip_continuity(txns: DataFrame, max_gap: float = 35, min_sips: int = 6) -> DataFrame:
    """Active or At-Risk per regular SIP investor from the mean gap.

    The mean of consecutive gaps equals (last - first) / (count - 1), so a
    plain aggregation per investor gives it without any window.
    """
    per = dated_sips(txns).groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("sip_count"),
        F.datediff(F.max("transaction_date"), F.min("transaction_date")).alias("_span"),
    )
    kept = per.where(F.col("sip_count") >= min_sips)
    mean_gap = (F.col("_span") / (F.col("sip_count") - 1)).alias("mean_gap_days")
    return kept.select("investor_id", "sip_count", mean_gap).withColumn(
        "status", F.when(F.col("mean_gap_days") > max_gap, "At-Risk").otherwise("Active")
    )


def age_group_mix(txns: DataFrame) -> DataFrame:
    """Transactions and their share per age group (NULL group left out)."""
    counts = txns.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    total = F.sum("transactions").over(Window.partitionBy())
    return counts.withColumn("share_pct", 100 * F.col("transactions") / total)


def sip_ticket_distribution(txns: DataFrame) -> DataFrame:
    """Box-plot statistics of SIP amounts per age group.

    Rows are first counted per age group and amount, so equal amounts, however
    many, are one row from there on.  Quartiles are read off the running count.
    """
    sips = txns.where((F.col("transaction_type") == SIP_TYPE) & F.col("age_group").isNotNull() & F.col("amount").isNotNull())
    counts = materialize(sips.groupBy("age_group", "amount").agg(F.count(F.lit(1)).alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy("age_group").orderBy("amount"))
    ranked = counts.withColumn("upto", upto).withColumn("n", F.sum("rows").over(Window.partitionBy("age_group")))

    def quantile(p: float) -> Column:
        place = F.col("n") * p - p
        value = lambda k: F.min(F.when(F.col("upto") > k, F.col("amount")))
        low = value(F.floor(place))
        return low + F.max(place - F.floor(place)) * (value(F.ceil(place)) - low)

    q = ranked.groupBy("age_group").agg(
        F.max("n").alias("n"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = counts.join(q, "age_group")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A value below the lower whisker (the smallest value at or above the
    # lower fence) is exactly a value below the fence, so outliers come from
    # the same pass as the whiskers.
    whiskers = fenced.groupBy("age_group").agg(
        F.min(F.when(F.col("amount") >= lo_fence, F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(F.col("amount") <= hi_fence, F.col("amount"))).alias("upper_whisker"),
        F.sum(F.when((F.col("amount") < lo_fence) | (F.col("amount") > hi_fence), F.col("rows")).otherwise(0)).alias("outliers"),
    )
    return q.join(whiskers, "age_group").select(
        "age_group",
        F.col("n").alias("sip_rows"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def approx_sip_ticket_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of SIP amounts per age group (rank error n/accuracy)."""
    sips = txns.where((F.col("transaction_type") == SIP_TYPE) & F.col("age_group").isNotNull())
    agg = sips.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("sip_rows"),
        F.percentile_approx("amount", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("_q"),
    )
    return agg.select(
        "age_group",
        "sip_rows",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def investor_positions(txns: DataFrame) -> DataFrame:
    """Units and money in and out per investor and fund (NULL units as 0)."""
    units = F.coalesce(F.col("units"), F.lit(0.0))
    zero = F.lit(0.0)
    pos = txns.groupBy("investor_id", "amfi_code").agg(
        F.sum(F.when(_is_buy(), units).otherwise(zero)).alias("units_bought"),
        F.sum(F.when(_is_sell(), units).otherwise(zero)).alias("units_redeemed"),
        F.sum(F.when(_is_buy(), F.col("amount")).otherwise(zero)).alias("amount_invested"),
        F.sum(F.when(_is_sell(), F.col("amount")).otherwise(zero)).alias("amount_redeemed"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return pos.select(
        "investor_id",
        "amfi_code",
        "units_bought",
        "units_redeemed",
        (F.col("units_bought") - F.col("units_redeemed")).alias("net_units"),
        "amount_invested",
        "amount_redeemed",
        "transactions",
    )


def latest_nav(nav: DataFrame) -> DataFrame:
    """Each fund's NAV on its last date (one row per fund).

    Calendar-filled and observed NAV give the same answer: filling stops at
    the fund's last valid date.
    """
    return nav.groupBy("amfi_code").agg(F.max_by("nav", "date").alias("latest_nav"))


def investor_portfolio_value(positions: DataFrame, nav: DataFrame) -> DataFrame:
    """Market value at each fund's latest NAV and net money invested per investor.

    The latest-NAV table has one row per fund, so Spark broadcasts it when
    its measured size allows; otherwise AQE splits the hot fund's partition.
    """
    priced = positions.join(latest_nav(nav), "amfi_code", "left")
    return priced.groupBy("investor_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("latest_nav").isNotNull(), F.col("net_units") * F.col("latest_nav"))),
            F.lit(0.0),
        ).alias("market_value"),
        F.sum(F.col("amount_invested") - F.col("amount_redeemed")).alias("net_invested"),
        F.count_if(F.col("net_units") > 0).alias("funds_held"),
        F.count_if(F.col("latest_nav").isNull()).alias("unpriced_positions"),
    )


def sip_cohort_retention(txns: DataFrame, end_month: str = "2026-12") -> DataFrame:
    """Monthly retention triangle of SIP investors by month of first SIP.

    The triangle's cells come from a ``sequence`` per cohort (a handful of
    rows), not from a cross join of cohorts and months.
    """
    months = dated_sips(txns).select(
        "investor_id", F.trunc("transaction_date", "month").alias("m")
    ).distinct()
    with_cohort = months.withColumn("cohort", F.min("m").over(Window.partitionBy("investor_id")))
    since = F.months_between("m", "cohort").cast("int")
    active = with_cohort.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_investors")
    )
    sizes = with_cohort.where(F.col("m") == F.col("cohort")).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    end = F.to_date(F.lit(end_month + "-01"))
    grid = sizes.where(F.col("cohort") <= end).select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(end, "cohort").cast("int"))).alias("months_since"),
    )
    cells = grid.join(active, ["cohort", "months_since"], "left")
    active_n = F.coalesce(F.col("active_investors"), F.lit(0)).cast("bigint")
    return cells.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        active_n.alias("active_investors"),
        (active_n / F.col("cohort_size")).alias("retention"),
    )


def monthly_active_investors(txns: DataFrame) -> DataFrame:
    """Active, SIP-paying and new investors and transactions per month.

    Per (month, investor) rows are formed first, so the distinct counts per
    month are plain counts of an already-reduced table.
    """
    dated = txns.where(F.col("transaction_date").isNotNull())
    per = dated.groupBy(_month().alias("month"), "investor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("transaction_type") == SIP_TYPE).alias("paid_sip"),
    )
    first = per.withColumn("first_month", F.min("month").over(Window.partitionBy("investor_id")))
    return first.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_investors"),
        F.count_if("paid_sip").alias("sip_investors"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_investors"),
        F.sum("n").alias("transactions"),
    )


def fund_distinct_investors(txns: DataFrame) -> DataFrame:
    """Exact distinct investors, buyers and redeemers per fund.

    Reduced to one row per (fund, investor) first, a key that spreads a hot
    fund over many tasks; the per-fund step is then a partial aggregation.
    """
    per = txns.groupBy("amfi_code", "investor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(_is_buy()).alias("bought"),
        F.max(_is_sell()).alias("redeemed"),
    )
    return per.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("investors"),
        F.count_if("bought").alias("purchasers"),
        F.count_if("redeemed").alias("redeemers"),
        F.sum("n").alias("transactions"),
    )


def approx_fund_distinct_investors(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct investors per fund (mergeable sketch)."""
    return txns.groupBy("amfi_code").agg(
        F.approx_count_distinct("investor_id", rsd).cast("double").alias("investors_estimate")
    )


def _flow_sums():
    zero = F.lit(0.0)
    return [
        F.sum(F.when(F.col("transaction_type") == SIP_TYPE, F.col("amount")).otherwise(zero)).alias("sip_inflow"),
        F.sum(F.when(F.col("transaction_type") == "Lumpsum", F.col("amount")).otherwise(zero)).alias("lumpsum_inflow"),
        F.sum(F.when(_is_sell(), F.col("amount")).otherwise(zero)).alias("redemption_outflow"),
    ]


def fund_monthly_net_flows(txns: DataFrame) -> DataFrame:
    """SIP, lumpsum and redemption money per fund and month, and net flow."""
    dated = txns.where(F.col("transaction_date").isNotNull())
    agg = dated.groupBy("amfi_code", _month().alias("month")).agg(
        *_flow_sums(), F.count(F.lit(1)).alias("transactions")
    )
    net = F.col("sip_inflow") + F.col("lumpsum_inflow") - F.col("redemption_outflow")
    return agg.select(
        "amfi_code",
        "month",
        "sip_inflow",
        "lumpsum_inflow",
        "redemption_outflow",
        net.alias("net_flow"),
        "transactions",
    )


def fund_house_monthly_flows(txns: DataFrame, master: DataFrame) -> DataFrame:
    """Gross inflow, outflow, net flow and distinct investors per house and month.

    Most investors trade once a month in a fund, so sums per fund would be as
    many as the transactions: each row gets its house first, and one
    aggregation by investor serves the count and the sums.
    """
    dated = txns.where(F.col("transaction_date").isNotNull())
    zero = F.lit(0.0)
    houses = master.select("amfi_code", "fund_house").distinct()
    per_investor = dated.join(houses, "amfi_code").groupBy("fund_house", _month().alias("month"), "investor_id").agg(
        F.sum(F.when(_is_buy(), F.col("amount")).otherwise(zero)).alias("inflow"),
        F.sum(F.when(_is_sell(), F.col("amount")).otherwise(zero)).alias("outflow"),
    )
    agg = per_investor.groupBy("fund_house", "month").agg(
        F.sum("inflow").alias("gross_inflow"),
        F.sum("outflow").alias("outflow"),
        F.count(F.lit(1)).alias("investors"),
    )
    return agg.select(
        "fund_house",
        "month",
        "gross_inflow",
        "outflow",
        (F.col("gross_inflow") - F.col("outflow")).alias("net_flow"),
        "investors",
    )


def fund_flow_persistence(txns: DataFrame) -> DataFrame:
    """How steadily money flows into each fund, month after month.

    Per fund: months with dated transactions, months with a positive net
    flow, their share, and the longest run of consecutive calendar months
    with a positive net flow.  Runs are found as islands: for positive
    months in order, month number minus position is constant within a run.
    Works on the monthly aggregates (one row per fund and month), so the
    windows never see raw transactions.
    """
    monthly = fund_monthly_net_flows(txns).select(
        "amfi_code",
        "month",
        (F.col("net_flow") > 0).alias("positive"),
    )
    month_no = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    pos = monthly.where("positive").withColumn(
        "_island",
        month_no - F.row_number().over(Window.partitionBy("amfi_code").orderBy("month")),
    )
    runs = pos.groupBy("amfi_code", "_island").agg(F.count(F.lit(1)).alias("_run"))
    longest = runs.groupBy("amfi_code").agg(F.max("_run").alias("longest_positive_run"))
    counts = monthly.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.count_if("positive").alias("positive_months"),
    )
    return counts.join(longest, "amfi_code", "left").select(
        "amfi_code",
        "active_months",
        "positive_months",
        (F.col("positive_months") / F.col("active_months")).alias("positive_share"),
        F.coalesce(F.col("longest_positive_run"), F.lit(0)).cast("bigint").alias("longest_positive_run"),
    )


def investor_churn(txns: DataFrame, master: DataFrame) -> DataFrame:
    """Investors who emptied a holding, per fund house and month.

    A churn event is a month in which an investor's running net units in a
    fund (purchases minus redemptions, NULL units as 0) end at or below
    zero after ending above zero in their previous month with activity in
    that fund.  Units are summed per (investor, fund, month) first, so the
    running window sees one row per month of a holding.
    """
    dated = txns.where(F.col("transaction_date").isNotNull())
    units = F.coalesce(F.col("units"), F.lit(0.0))
    signed = F.when(_is_sell(), -units).otherwise(units)
    monthly = dated.groupBy("investor_id", "amfi_code", _month().alias("month")).agg(F.sum(signed).alias("_delta"))
    w = Window.partitionBy("investor_id", "amfi_code").orderBy("month")
    held = monthly.withColumn(
        "_units", F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_prev_units", F.lag("_units").over(w))
    churned = held.where((F.col("_units") <= 0) & (F.col("_prev_units") > 0))
    houses = master.select("amfi_code", "fund_house").distinct()
    return (
        churned.join(houses, "amfi_code")
        .groupBy("fund_house", "month")
        .agg(F.count_distinct("investor_id").alias("churned_investors"))
    )


def unit_allotment_audit(txns: DataFrame, observed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Transactions whose booked units don't fit the fund's NAV of that day.

    ``problem`` is 'no_nav' (the fund has no NAV in force that day),
    'missing_units', or 'mismatch' if the units are off by more than
    ``tolerance`` of amount / NAV.  Other transactions have no row.
    """
    priced = as_of(txns.where(F.col("transaction_date").isNotNull()), observed, "amfi_code", "nav", on="transaction_date")
    priced = priced.withColumn("expected_units", F.col("amount") / F.col("nav"))
    missing = F.col("units").isNull() | F.isnan("units")
    off = F.abs(F.col("units") - F.col("expected_units")) > tolerance * F.col("expected_units")
    problem = F.when(F.col("nav").isNull(), "no_nav").when(missing, "missing_units").when(off, "mismatch")
    columns = ["transaction_id", "investor_id", "amfi_code", "transaction_date", "problem", "units", "expected_units"]
    return priced.withColumn("problem", problem).where("problem is not null").select(*columns)
