"""Portfolio concentration, allocation and overlap from quarter-end holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

#: Funds of a sub-category that are compared with each other, or with as many others, at once.
HOLDERS_A_PART = 500
#: Fund pairs counted by one task, on average.
PAIRS_A_TASK = 500_000


def _names(master: DataFrame) -> DataFrame:
    return master.select("amfi_code", "scheme_name").distinct()


def portfolio_hhi(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Herfindahl index of stock rows per fund and date (lots count apart)."""
    per = holdings.groupBy("amfi_code", "portfolio_date").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum(F.pow(F.col("weight_pct") / 100, 2)).alias("hhi"),
    )
    return per.join(_names(master), "amfi_code").select(
        "amfi_code", "portfolio_date", "scheme_name", "holdings", "hhi"
    )


def sector_weights(holdings: DataFrame) -> DataFrame:
    """Weight per fund, date and sector (NULL sector is one group)."""
    return holdings.groupBy("amfi_code", "portfolio_date", "sector").agg(
        F.sum("weight_pct").alias("sector_weight")
    )


def sector_hhi(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Herfindahl index of sector weights per fund and date."""
    per = sector_weights(holdings).groupBy("amfi_code", "portfolio_date").agg(
        F.count(F.lit(1)).alias("sectors"),
        F.sum(F.pow(F.col("sector_weight") / 100, 2)).alias("sector_hhi"),
    )
    return per.join(_names(master), "amfi_code").select(
        "amfi_code", "portfolio_date", "scheme_name", "sectors", "sector_hhi"
    )


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Total weight per sector and date across funds, and its share of the date."""
    rows = holdings.where(F.col("sector").isNotNull() & F.col("weight_pct").isNotNull())
    per = rows.groupBy("portfolio_date", "sector").agg(F.sum("weight_pct").alias("total_weight_pct"))
    day_total = F.sum("total_weight_pct").over(Window.partitionBy("portfolio_date"))
    return per.withColumn("share_pct", 100 * F.col("total_weight_pct") / day_total)


def stock_weights(holdings: DataFrame) -> DataFrame:
    """Weight per fund, date and stock over its lots, NULL weights as 0."""
    return holdings.groupBy("amfi_code", "portfolio_date", "stock_symbol").agg(
        F.sum(F.coalesce(F.col("weight_pct"), F.lit(0.0))).alias("weight_pct"),
        F.min("stock_name").alias("stock_name"),
    )


def top_holdings_latest(holdings: DataFrame, n: int = 10) -> DataFrame:
    """Each fund's ``n`` heaviest stocks at its latest disclosure date.

    Spark plans the per-fund ``row_number`` filter as a window group limit,
    so each fund keeps only its top rows before the final window.
    """
    latest = holdings.withColumn(
        "_latest", F.max("portfolio_date").over(Window.partitionBy("amfi_code"))
    ).where(F.col("portfolio_date") == F.col("_latest"))
    w = Window.partitionBy("amfi_code").orderBy(F.col("weight_pct").desc(), F.col("stock_symbol"))
    ranked = stock_weights(latest).withColumn("holding_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("holding_rank") <= n).select(
        "amfi_code", "portfolio_date", "holding_rank", "stock_symbol", "stock_name", "weight_pct"
    )


def stock_crowding(holdings: DataFrame) -> DataFrame:
    """Funds holding each stock, and their combined value and weight, per date."""
    return holdings.groupBy("stock_symbol", "portfolio_date").agg(
        F.count_distinct("amfi_code").alias("funds_holding"),
        F.sum("market_value_cr").alias("total_market_value_cr"),
        F.sum("weight_pct").alias("total_weight_pct"),
    )


def fund_pair_overlap(holdings: DataFrame, master: DataFrame) -> DataFrame:
    """Overlap of every two funds of one sub-category that share a stock.

    The funds of each date and sub-category are dealt to parts of about
    ``HOLDERS_A_PART``, and a task gets all holdings of two parts.  It lists
    the holders of every stock and adds up their pairs itself, so only
    holdings are shuffled: once for each part, never once for each pair.
    """
    subcat = master.select("amfi_code", "sub_category").distinct().where(F.col("sub_category").isNotNull())
    w = materialize(
        stock_weights(holdings).join(subcat, "amfi_code").select("portfolio_date", "sub_category", "stock_symbol", "amfi_code", "weight_pct")
    )
    group = ["portfolio_date", "sub_category"]
    funds = w.groupBy(*group).agg(F.count_distinct("amfi_code").alias("funds"))
    pairs = funds.agg(F.sum(F.col("funds") * F.col("funds") / 2)).first()[0] or 0
    parts = funds.select(*group, F.ceil(F.col("funds") / HOLDERS_A_PART).cast("int").alias("parts"))

    part = F.pmod(F.xxhash64("amfi_code"), F.col("parts")).cast("int")
    dealt = w.join(parts, group).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = [*group, "low", "high"]
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    dealt = dealt.select(*keys, "part", "stock_symbol", "amfi_code", "weight_pct").repartition(int(pairs // PAIRS_A_TASK) + 1, *keys)

    holder = F.struct("amfi_code", "weight_pct")
    holders = dealt.groupBy(*keys, "stock_symbol").agg(
        F.collect_list(F.when(F.col("part") == F.col("low"), holder)).alias("lows"),
        F.collect_list(F.when(F.col("part") == F.col("high"), holder)).alias("highs"),
    )
    common = holders.select(*keys, F.explode("lows").alias("a"), "highs").select(*keys, "a", F.explode("highs").alias("b"))
    common = common.where((F.col("low") < F.col("high")) | (F.col("a.amfi_code") < F.col("b.amfi_code")))
    overlap = common.groupBy(
        *keys,
        F.least("a.amfi_code", "b.amfi_code").alias("fund_a"),
        F.greatest("a.amfi_code", "b.amfi_code").alias("fund_b"),
    ).agg(
        F.count(F.lit(1)).alias("common_stocks"),
        F.sum(F.least("a.weight_pct", "b.weight_pct")).alias("overlap_pct"),
    )
    return overlap.select("portfolio_date", "fund_a", "fund_b", "common_stocks", "overlap_pct")


def sector_weight_drift(holdings: DataFrame) -> DataFrame:
    """Change of each sector's weight between a fund's consecutive dates.

    Current and previous weights are stacked and grouped, which keeps the
    NULL sector as one group without a null-safe outer join.
    """
    sw = sector_weights(holdings)
    dates = sw.select("amfi_code", "portfolio_date").distinct().withColumn(
        "prev_date", F.lag("portfolio_date").over(Window.partitionBy("amfi_code").orderBy("portfolio_date"))
    ).where(F.col("prev_date").isNotNull())
    cur = sw.join(dates, ["amfi_code", "portfolio_date"]).select(
        "amfi_code", "portfolio_date", "prev_date", "sector",
        F.col("sector_weight").alias("w"), F.lit(True).alias("is_cur"),
    )
    prev = sw.withColumnRenamed("portfolio_date", "prev_date").join(dates, ["amfi_code", "prev_date"]).select(
        "amfi_code", "portfolio_date", "prev_date", "sector",
        F.col("sector_weight").alias("w"), F.lit(False).alias("is_cur"),
    )
    both = cur.unionByName(prev).groupBy("amfi_code", "portfolio_date", "prev_date", "sector").agg(
        F.max(F.col("is_cur").cast("int")).alias("_has_cur"),
        F.min(F.col("is_cur").cast("int")).alias("_has_prev_inv"),
        F.max(F.when(F.col("is_cur"), F.col("w"))).alias("_w_cur"),
        F.max(F.when(~F.col("is_cur"), F.col("w"))).alias("_w_prev"),
    )
    sector_weight = F.when(F.col("_has_cur") == 1, F.col("_w_cur")).otherwise(F.lit(0.0))
    prev_weight = F.when(F.col("_has_prev_inv") == 0, F.col("_w_prev")).otherwise(F.lit(0.0))
    return both.select(
        "amfi_code",
        "portfolio_date",
        "prev_date",
        "sector",
        sector_weight.alias("sector_weight"),
        prev_weight.alias("prev_weight"),
        (sector_weight - prev_weight).alias("change"),
    )


def holdings_weight_totals(holdings: DataFrame) -> DataFrame:
    """Disclosure completeness per fund and date."""
    return holdings.groupBy("amfi_code", "portfolio_date").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.count_distinct("stock_symbol").alias("distinct_stocks"),
        F.sum("weight_pct").alias("total_weight_pct"),
        F.count_if(F.col("weight_pct").isNull()).alias("null_weights"),
        F.sum("market_value_cr").alias("total_market_value_cr"),
    )
