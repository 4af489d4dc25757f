"""Percentile ranks, the composite scorecard and peer recommendations.

Ranks are computed over one row per fund, so the ordered windows here run on
reduced data whose size is the number of funds, never on a fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

# Composite score weights over the percentile ranks.
SCORE_WEIGHTS = {
    "rank_cagr": 0.30,
    "rank_sharpe": 0.25,
    "rank_alpha": 0.20,
    "rank_expense": 0.15,
    "rank_drawdown": 0.10,
}

# Metric column -> (rank column, True when larger values are better).
RANKED_METRICS = [
    ("cagr", "rank_cagr", True),
    ("sharpe_ratio", "rank_sharpe", True),
    ("alpha", "rank_alpha", True),
    ("max_drawdown", "rank_drawdown", True),
    ("expense_ratio_pct", "rank_expense", False),
]


def average_rank(value: Column, higher_is_better: bool = True, decimals: int = 10, within: tuple[str, ...] = ()) -> Column:
    """Average-tie position of ``value`` divided by the non-NULL count.

    Positions start at 1 with the worst value; tied values share the mean of
    their positions; NULL keeps a NULL rank.  Values are rounded first so
    floating-point noise does not split ties.  Rows are ranked among those
    equal in the ``within`` columns, by default among all.  Built from two ``rank``s
    (ascending and descending): the lowest and highest position of a tie.
    """
    v = F.round(value, decimals)
    if not higher_is_better:
        v = -v
    everyone = Window.partitionBy(*within)
    low = F.rank().over(everyone.orderBy(v.asc_nulls_last()))
    high_from_top = F.rank().over(everyone.orderBy(v.desc_nulls_last()))
    n = F.count(v).over(everyone)
    avg_pos = (low + (n - high_from_top + 1)) / 2
    return F.when(v.isNotNull(), avg_pos / n)


def metric_percentile_ranks(metrics: DataFrame) -> DataFrame:
    """One row per fund with the five percentile ranks, higher is better."""
    cols = [average_rank(F.col(m), better).alias(r) for m, r, better in RANKED_METRICS]
    return metrics.select("amfi_code", *cols)


def composite_score(ranks: DataFrame, weights: dict[str, float] = SCORE_WEIGHTS) -> Column:
    total = None
    for col, weight in weights.items():
        term = F.col(col) * weight
        total = term if total is None else total + term
    return (total * 100).alias("composite_score")


def fund_scorecard(metrics: DataFrame, weights: dict[str, float] = SCORE_WEIGHTS, within: tuple[str, ...] = ()) -> DataFrame:
    """Composite 0-100 score per fund with its headline metrics.

    ``within`` names columns, kept in the result, that part the funds into
    groups ranked on their own.
    """
    cols = [m for m, _, _ in RANKED_METRICS]
    ranked = metrics.select(
        *within,
        "amfi_code",
        "scheme_name",
        "sortino_ratio",
        *cols,
        *[average_rank(F.col(m), better, within=within).alias(r) for m, r, better in RANKED_METRICS],
    )
    return ranked.select(
        *within,
        "amfi_code",
        "scheme_name",
        composite_score(ranked, weights),
        "cagr",
        "sharpe_ratio",
        "sortino_ratio",
    )


def top_scored_funds(scorecard: DataFrame, n: int = 5) -> DataFrame:
    """Highest composite scores, ties by amfi_code, NULL scores last."""
    w = Window.orderBy(F.col("composite_score").desc_nulls_last(), F.col("amfi_code"))
    top = scorecard.orderBy(F.col("composite_score").desc_nulls_last(), "amfi_code").limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "amfi_code",
        "scheme_name",
        "composite_score",
    )


def recommend_peers(master: DataFrame, scorecard: DataFrame, n: int = 3, targets: DataFrame | None = None) -> DataFrame:
    """For every scored fund, the ``n`` best other funds of its category.

    ``targets``, a table with an ``amfi_code``, limits the funds that get
    recommendations; a code that is not scored gets none.

    Peers are ordered by score descending, expense ascending and code, NULLs
    last.  Each category is first cut to its best ``n + 1`` funds, so the
    join to the targets produces at most ``n + 1`` rows per target instead of
    a self-join of the whole category.
    """
    pool = (
        master.select("amfi_code", "category", "expense_ratio_pct")
        .distinct()
        .join(scorecard.select("amfi_code", "scheme_name", "composite_score"), "amfi_code")
    )
    order = [
        F.col("composite_score").desc_nulls_last(),
        F.col("expense_ratio_pct").asc_nulls_last(),
        F.col("amfi_code").asc(),
    ]
    best = pool.withColumn(
        "_cat_rank", F.row_number().over(Window.partitionBy("category").orderBy(*order))
    ).where(F.col("_cat_rank") <= n + 1)
    wanted = pool if targets is None else pool.join(targets.select("amfi_code"), "amfi_code", "left_semi")
    cand = wanted.select(F.col("amfi_code").alias("target_amfi_code"), "category").join(best, "category").where(F.col("amfi_code") != F.col("target_amfi_code"))
    ranked = cand.withColumn(
        "peer_rank",
        F.row_number().over(Window.partitionBy("target_amfi_code").orderBy("_cat_rank")).cast("int"),
    ).where(F.col("peer_rank") <= n)
    return ranked.select(
        "target_amfi_code",
        "peer_rank",
        "amfi_code",
        "scheme_name",
        "composite_score",
        "expense_ratio_pct",
    )


def rebase(series: DataFrame, key: str, value: str, start: str) -> DataFrame:
    """Scale each series to 100 at its first row on or after ``start``."""
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    s = series.where(F.col("date") >= F.lit(start).cast("date"))
    return s.select(
        F.col(key).alias("series"),
        "date",
        (F.col(value) / F.first(value).over(w) * 100).alias("rebased"),
    )


def rebased_comparison(
    observed: DataFrame,
    top: DataFrame,
    bench_returns: DataFrame,
    start: str = "2023-01-01",
    index_name: str = "NIFTY50",
) -> DataFrame:
    """The top funds' NAV and one index, each rebased to 100 from ``start``."""
    funds = observed.join(top.select("amfi_code"), "amfi_code", "left_semi").select(
        F.col("amfi_code").cast("string").alias("key"), "date", F.col("nav").alias("value")
    )
    index = bench_returns.where(F.col("index_name") == index_name).select(
        F.lit(index_name).alias("key"), "date", F.col("close_value").alias("value")
    )
    return rebase(funds.unionByName(index), "key", "value", start)


def recommend_to_investors(positions: DataFrame, latest_nav: DataFrame, master: DataFrame, scorecard: DataFrame, n: int = 3) -> DataFrame:
    """For every investor, the ``n`` best funds they don't hold, in the category of their largest holding.

    Funds are numbered within their category from the best score down.  An
    investor who holds h funds of a category finds the ``n`` best others among
    its first h + n numbers, so only those numbers are looked up, and no
    investor is joined with a whole category.
    """
    pool = (
        master.select("amfi_code", "category", "expense_ratio_pct")
        .distinct()
        .join(scorecard.select("amfi_code", "scheme_name", "composite_score"), "amfi_code")
    )
    best_first = [F.round("composite_score", 9).desc_nulls_last(), F.col("expense_ratio_pct").asc_nulls_last(), F.col("amfi_code").asc()]
    pool = pool.withColumn("number", F.row_number().over(Window.partitionBy("category").orderBy(*best_first)))
    pool = materialize(pool.select("amfi_code", "category", "number", "scheme_name", "composite_score"))

    held = positions.where(F.col("net_units") > 0.0005).select("investor_id", "amfi_code", "net_units")
    held = held.join(pool.select("amfi_code", "category", "number").join(latest_nav, "amfi_code", "left"), "amfi_code")
    size = F.struct((F.col("net_units") * F.col("latest_nav")).alias("value"), (-F.col("amfi_code")).alias("code"), "category")
    investors = held.groupBy("investor_id").agg(F.max(size).alias("top"), F.collect_list(F.struct("category", "number")).alias("held"))
    own = F.transform(F.filter("held", lambda h: h["category"] == F.col("top.category")), lambda h: h["number"])
    wanted = F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + n), "own"), 1, n)
    wanted = investors.withColumn("own", own).select(
        "investor_id", (-F.col("top.code")).alias("target_amfi_code"), F.col("top.category").alias("category"), F.posexplode(wanted).alias("place", "number")
    )
    return wanted.join(pool, ["category", "number"]).select(
        "investor_id", (F.col("place") + 1).alias("position"), "target_amfi_code", "amfi_code", "scheme_name", "composite_score"
    )
