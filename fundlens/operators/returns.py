"""Daily returns of funds and indices, and their alignment on index dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.asof import as_of
from fundlens.operators.cleaning import observed_nav

MARKET_INDEX = "NIFTY50"
GILT_INDEX = "CRISIL_GILT"


def daily_returns(nav: DataFrame, value: str = "nav") -> DataFrame:
    """``nav / previous nav - 1`` per fund over the rows given; first is NULL."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    return nav.withColumn("daily_return", F.col(value) / F.lag(value).over(w) - 1)


def daily_fund_returns(nav_raw: DataFrame) -> DataFrame:
    """Return between consecutive observed NAV dates of every fund."""
    return daily_returns(observed_nav(nav_raw)).select("amfi_code", "date", "nav", "daily_return")


def union_dates(bench: DataFrame) -> DataFrame:
    """Dates with a close for any index, numbered 1..n in date order.

    The numbering is a window over the distinct dates only.  Their count is
    bounded by the calendar (one row per day of the covered span), not by the
    data volume, so a single ordered partition is cheap at any scale.
    """
    dates = bench.select("date").distinct()
    w = Window.orderBy("date")
    return dates.select(
        "date",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_dates"),
    )


def benchmark_daily_returns(bench_raw: DataFrame) -> DataFrame:
    """Index closes on the union of index dates, forward-filled, with returns.

    Each index starts at its own first close.  A close is carried to the
    union dates up to the index's next close with a ``lead`` and a
    ``sequence`` of date positions, which is an equi-join on the position and
    needs no cross join of dates and indices.
    """
    closes = (
        bench_raw.where(F.col("close_value").isNotNull())
        .groupBy("date", "index_name")
        .agg(F.max("close_value").alias("close_value"))
    )
    dates = union_dates(closes)
    # Bounded by the number of calendar days covered: safe to broadcast.
    dates_b = F.broadcast(dates)
    w = Window.partitionBy("index_name").orderBy("date")
    with_next = closes.join(dates_b, "date").withColumn(
        "_last_pos", F.coalesce(F.lead("pos").over(w) - 1, F.col("n_dates"))
    )
    spans = with_next.select(
        "index_name",
        "close_value",
        F.explode(F.sequence(F.col("pos"), F.col("_last_pos"))).alias("pos"),
    )
    filled = spans.join(F.broadcast(dates.select("pos", "date")), "pos")
    return filled.select(
        "date",
        "index_name",
        "close_value",
        (F.col("close_value") / F.lag("close_value").over(w) - 1).alias("daily_return"),
    )


def benchmark_return_columns(
    bench_returns: DataFrame,
    market: str = MARKET_INDEX,
    gilt: str = GILT_INDEX,
) -> DataFrame:
    """One row per union index date with the two indices' daily returns."""
    return bench_returns.groupBy("date").agg(
        F.max(F.when(F.col("index_name") == market, F.col("daily_return"))).alias("nifty50_return"),
        F.max(F.when(F.col("index_name") == gilt, F.col("daily_return"))).alias("gilt_return"),
    )


def align_to_benchmark(
    fund_returns: DataFrame,
    bench_returns: DataFrame,
    min_obs: int = 10,
    market: str = MARKET_INDEX,
    gilt: str = GILT_INDEX,
) -> DataFrame:
    """Fund returns on union index dates, paired with market and gilt returns.

    Rows without a fund return are dropped, the date must be a union index
    date, and funds with fewer than ``min_obs`` remaining rows are dropped.
    The per-date index table is bounded by the calendar, so it is broadcast
    and the fund side is never shuffled for the join.
    """
    per_date = benchmark_return_columns(bench_returns, market, gilt)
    joined = fund_returns.where(F.col("daily_return").isNotNull()).join(
        F.broadcast(per_date), "date"
    )
    counted = joined.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("amfi_code")))
    return counted.where(F.col("_n") >= min_obs).select(
        "amfi_code", "date", "nav", "daily_return", "nifty50_return", "gilt_return"
    )


def benchmark_aligned_returns(nav_raw: DataFrame, bench_raw: DataFrame, min_obs: int = 10) -> DataFrame:
    """Observed fund returns aligned on index dates (see ``align_to_benchmark``)."""
    return align_to_benchmark(
        daily_fund_returns(nav_raw), benchmark_daily_returns(bench_raw), min_obs
    )


def yearly_returns_vs_benchmark(observed: DataFrame, closes: DataFrame, master: DataFrame, until: dt.date) -> DataFrame:
    """Each fund's return per calendar year beside that of its own benchmark.

    ``observed`` has a NAV per fund and date, ``closes`` a close per
    ``index_name`` and date, ``master`` the fund's ``benchmark``.  A year runs
    from the fund's last day of the year before, or its first day, to its last
    day in the year.  Only these few dates of a fund are priced, each as of the
    latest NAV and close.  ``until`` is a date that no NAV is later than.
    """
    ranges = observed.groupBy("amfi_code").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    years = F.sequence(F.year("first"), F.year("last"))
    ends = F.transform(years, lambda y: F.struct(y.alias("year"), F.least(F.make_date(y, F.lit(12), F.lit(31)), F.col("last")).alias("date")))
    start = F.array(F.struct((F.year("first") - 1).alias("year"), F.col("first").alias("date")))
    points = ranges.join(master.select("amfi_code", "benchmark").distinct(), "amfi_code")
    points = points.select("amfi_code", "benchmark", F.inline(F.concat(start, ends)))
    points = as_of(points, observed, "amfi_code", "nav")
    points = as_of(points, closes.withColumnRenamed("index_name", "benchmark"), "benchmark", "close_value", until=until)
    before = lambda c: F.lag(c).over(Window.partitionBy("amfi_code").orderBy("year"))
    found = points.select(
        "amfi_code",
        "year",
        "benchmark",
        before("date").alias("start_date"),
        F.col("date").alias("end_date"),
        (F.col("nav") / before("nav") - 1).alias("fund_return"),
        (F.col("close_value") / before("close_value") - 1).alias("benchmark_return"),
    )
    return found.where("start_date is not null").withColumn("excess_return", F.col("fund_return") - F.col("benchmark_return"))
