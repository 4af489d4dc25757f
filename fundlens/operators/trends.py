"""Industry trends, category summaries and factsheet comparisons.

The industry tables (house AUM, SIP inflows, category inflows, folio
counts) are fixed-size feeds, so whole-table windows over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.returns import union_dates

# Market phases shaded on the NAV trend chart: (label, first day, last day).
MARKET_PHASES = [
    ("2023 Bull Run", "2023-01-01", "2023-12-31"),
    ("2024 Correction", "2024-03-01", "2024-06-30"),
]


def nav_trend(filled: DataFrame, master: DataFrame, phases=MARKET_PHASES) -> DataFrame:
    """Daily NAV with the fund name and the market phase label of the day."""
    label = None
    for name, start, end in phases:
        cond = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    names = master.select("amfi_code", "scheme_name").distinct()
    return filled.join(names, "amfi_code", "left").select(
        "amfi_code", "date", "nav", "scheme_name", label.alias("period")
    )


def aum_by_house_year(aum: DataFrame) -> DataFrame:
    """Mean AUM per house and calendar year over that year's snapshots."""
    return aum.groupBy(F.year("date").alias("year"), "fund_house").agg(
        F.avg("aum_crore").alias("mean_aum_crore"), F.count(F.lit(1)).alias("snapshots")
    )


def sip_inflow_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP inflows with the latest month and the peak month(s) marked."""
    everyone = Window.partitionBy()
    return sip.select(
        "month",
        "sip_inflow_crore",
        (F.col("month") == F.max("month").over(everyone)).alias("is_latest"),
        F.coalesce(F.col("sip_inflow_crore") == F.max("sip_inflow_crore").over(everyone), F.lit(False)).alias(
            "is_peak"
        ),
    )


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Category x month grid of net inflows; empty cells are NULL.

    The grid is a pivot over the months seen (a short list bounded by the
    calendar), unpivoted back to long form, so no cross join is needed.
    """
    wide = inflows.groupBy("category").pivot("month").agg(F.sum("net_inflow_crore"))
    months = [c for c in wide.columns if c != "category"]
    if not months:
        return inflows.select("category", "month", "net_inflow_crore").limit(0)
    return wide.unpivot("category", months, "month", "net_inflow_crore")


def folio_trend(folios: DataFrame) -> DataFrame:
    """Total folios per month with growth since the first reported month."""
    first = F.min_by("total_folios_crore", "month").over(Window.partitionBy())
    return folios.select(
        "month", "total_folios_crore", (100 * (F.col("total_folios_crore") / first - 1)).alias("growth_pct")
    )


def house_market_share(aum: DataFrame) -> DataFrame:
    """Each house's share of the day's AUM and its rank (NULL AUM gets NULLs)."""
    by_date = Window.partitionBy("date")
    rank = F.rank().over(by_date.orderBy(F.col("aum_crore").desc_nulls_last()))
    has = F.col("aum_crore").isNotNull()
    return aum.select(
        "date",
        "fund_house",
        "aum_crore",
        F.when(has, 100 * F.col("aum_crore") / F.sum("aum_crore").over(by_date)).alias("share_pct"),
        F.when(has, rank).cast("int").alias("aum_rank"),
    )


def category_flow_ranks(inflows: DataFrame) -> DataFrame:
    """Rank of each category by net inflow within its month, and its share."""
    cells = inflows.groupBy("month", "category").agg(F.sum("net_inflow_crore").alias("net_inflow_crore"))
    by_month = Window.partitionBy("month")
    positive = F.sum(F.when(F.col("net_inflow_crore") > 0, F.col("net_inflow_crore"))).over(by_month)
    share = F.when(F.col("net_inflow_crore") > 0, 100 * F.col("net_inflow_crore") / positive)
    return cells.select(
        "month",
        "category",
        "net_inflow_crore",
        F.rank().over(by_month.orderBy(F.col("net_inflow_crore").desc())).cast("int").alias("flow_rank"),
        share.alias("share_of_positive_pct"),
    )


def category_risk_return_summary(metrics: DataFrame, master: DataFrame) -> DataFrame:
    """Mean return, risk and cost of the funds in each sub-category."""
    subcat = master.select("amfi_code", "sub_category").distinct()
    return metrics.join(subcat, "amfi_code").groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("funds"),
        F.avg("cagr").alias("mean_cagr"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.avg("max_drawdown").alias("mean_max_drawdown"),
        F.avg("tracking_error").alias("mean_tracking_error"),
        F.avg("expense_ratio_pct").alias("mean_expense_ratio_pct"),
    )


def base_scheme_name(name):
    """Scheme name with its first 'Regular Plan' or 'Direct Plan' made 'Plan'."""
    pattern = r"^(.*?)(Regular Plan|Direct Plan)(.*)$"
    return F.when(
        name.rlike(pattern),
        F.concat(F.regexp_extract(name, pattern, 1), F.lit("Plan"), F.regexp_extract(name, pattern, 3)),
    ).otherwise(name)


def direct_regular_cost_gap(master: DataFrame, metrics: DataFrame) -> DataFrame:
    """Expense and CAGR gap between the Regular and Direct plan of a scheme."""
    named = master.where(F.col("scheme_name").isNotNull()).select(
        "amfi_code", "fund_house", "plan", "expense_ratio_pct", base_scheme_name(F.col("scheme_name")).alias("base")
    )
    groups = named.groupBy("fund_house", "base").agg(
        F.count_if(F.col("plan") == "Regular").alias("_r"),
        F.count_if(F.col("plan") == "Direct").alias("_d"),
        F.max(F.when(F.col("plan") == "Regular", F.col("amfi_code"))).alias("regular_code"),
        F.max(F.when(F.col("plan") == "Direct", F.col("amfi_code"))).alias("direct_code"),
        F.max(F.when(F.col("plan") == "Regular", F.col("expense_ratio_pct"))).alias("_er"),
        F.max(F.when(F.col("plan") == "Direct", F.col("expense_ratio_pct"))).alias("_ed"),
    )
    pairs = groups.where((F.col("_r") == 1) & (F.col("_d") == 1))
    cagr = metrics.select("amfi_code", "cagr")
    reg = cagr.select(F.col("amfi_code").alias("regular_code"), F.col("cagr").alias("_cr"))
    dire = cagr.select(F.col("amfi_code").alias("direct_code"), F.col("cagr").alias("_cd"))
    joined = pairs.join(reg, "regular_code", "left").join(dire, "direct_code", "left")
    return joined.select(
        "regular_code",
        "direct_code",
        (F.col("_er") - F.col("_ed")).alias("expense_gap"),
        (F.col("_cd") - F.col("_cr")).alias("cagr_gap"),
    )


def expense_ratio_changes(factsheets: DataFrame) -> DataFrame:
    """Every change of a fund's expense ratio between consecutive factsheets."""
    w = Window.partitionBy("amfi_code").orderBy("as_of")
    prev = factsheets.select(
        "amfi_code",
        "as_of",
        F.lag("as_of").over(w).alias("prev_as_of"),
        F.lag("expense_ratio_pct").over(w).alias("old_expense"),
        F.col("expense_ratio_pct").alias("new_expense"),
    )
    changed = prev.where(
        F.col("old_expense").isNotNull() & F.col("new_expense").isNotNull() & (F.col("old_expense") != F.col("new_expense"))
    )
    return changed.withColumn("change", F.col("new_expense") - F.col("old_expense"))


def trailing_returns_vs_reported(filled: DataFrame, factsheets: DataFrame, days: int = 365) -> DataFrame:
    """Reported one-year return next to the one computed from the NAV.

    The NAV table is joined only to the factsheet keys it needs (two inner
    joins whose small side is the factsheet key list), and the factsheets
    then pick up those few values with left joins among small tables.
    """
    keys = factsheets.select("amfi_code", "as_of")
    now = filled.join(keys.withColumnRenamed("as_of", "date"), ["amfi_code", "date"]).select(
        "amfi_code", F.col("date").alias("as_of"), F.col("nav").alias("_now")
    )
    back = keys.withColumn("date", F.date_sub("as_of", days))
    then = filled.join(back, ["amfi_code", "date"]).select("amfi_code", "as_of", F.col("nav").alias("_then"))
    joined = factsheets.select("amfi_code", "as_of", "return_1y").join(now, ["amfi_code", "as_of"], "left").join(
        then, ["amfi_code", "as_of"], "left"
    )
    computed = (F.col("_now") / F.col("_then") - 1) * 100
    return joined.select(
        "amfi_code",
        "as_of",
        computed.alias("computed_1y"),
        F.col("return_1y").alias("reported_1y"),
        (F.col("return_1y") - computed).alias("difference"),
    )


def return_correlation(observed: DataFrame, master: DataFrame, n: int = 10) -> DataFrame:
    """Pearson correlation of daily returns for the first ``n`` funds by name.

    NAVs are forward-filled on the union of those funds' dates (``lead`` and
    ``sequence`` over date positions), returns are taken on that grid, and
    the pairwise matrix is a self-join on date of ``n`` series, bounded by
    n^2 x dates.
    """
    named = master.where(F.col("scheme_name").isNotNull()).select("amfi_code", "scheme_name").distinct()
    first = named.orderBy("scheme_name", "amfi_code").limit(n).select("amfi_code")
    navs = observed.join(F.broadcast(first), "amfi_code", "left_semi")
    dates = union_dates(navs)
    w = Window.partitionBy("amfi_code").orderBy("date")
    positioned = navs.join(F.broadcast(dates), "date").withColumn(
        "_last", F.coalesce(F.lead("pos").over(w) - 1, F.col("n_dates"))
    )
    grid = positioned.select("amfi_code", "nav", F.explode(F.sequence("pos", "_last")).alias("pos")).join(
        F.broadcast(dates.select("pos", "date")), "pos"
    )
    rets = grid.select("amfi_code", "date", (F.col("nav") / F.lag("nav").over(w) - 1).alias("r")).where(
        F.col("r").isNotNull()
    )
    a = rets.alias("a")
    b = rets.alias("b")
    pairs = a.join(b, "date").select(
        F.col("a.amfi_code").alias("fund_a"), F.col("b.amfi_code").alias("fund_b"),
        F.col("a.r").alias("ra"), F.col("b.r").alias("rb"),
    )
    stats = pairs.groupBy("fund_a", "fund_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_pop("ra", "rb").alias("_cov"),
        F.var_pop("ra").alias("_va"),
        F.var_pop("rb").alias("_vb"),
    )
    corr = F.when(
        (F.col("_n") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0),
        F.col("_cov") / F.sqrt(F.col("_va") * F.col("_vb")),
    )
    cells = _all_pairs(first)
    return cells.join(stats.select("fund_a", "fund_b", corr.alias("corr")), ["fund_a", "fund_b"], "left")


def _all_pairs(funds: DataFrame) -> DataFrame:
    """Every ordered pair of the (at most ``n``) selected funds, diagonal included.

    Built from a per-fund array of all codes and ``explode``: the list has
    at most ``n`` entries by construction.
    """
    codes = funds.agg(F.collect_list("amfi_code").alias("codes"))
    return codes.select(F.explode("codes").alias("fund_a"), "codes").select(
        "fund_a", F.explode("codes").alias("fund_b")
    )
