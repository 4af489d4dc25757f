"""Return and risk metrics per fund.

Metrics are Column builders so that ``fund_metrics`` computes all of them in
one aggregation over one shuffle by fund, instead of one join per metric.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RF_ANNUAL = 0.065
TRADING_DAYS = 252
RF_DAILY = RF_ANNUAL / TRADING_DAYS
SQRT_TD = math.sqrt(TRADING_DAYS)


def _by_fund_date():
    return Window.partitionBy("amfi_code").orderBy("date")


# ---------------------------------------------------------------- aggregates

def cagr_calendar_col(nav: str = "nav", date: str = "date") -> Column:
    """(last / first) ^ (1 / years) - 1 with years = day span / 365.25."""
    first = F.min_by(nav, date)
    last = F.max_by(nav, date)
    years = F.datediff(F.max(date), F.min(date)) / 365.25
    return F.when(years == 0, F.lit(0.0)).otherwise(F.pow(last / first, 1 / years) - 1)


def sharpe_col(r: str = "daily_return", rf: float = RF_DAILY) -> Column:
    """(mean - rf) / sample sd * sqrt(252); 0 unless sd > 0."""
    sd = F.stddev_samp(r)
    return F.when(sd > 0, (F.avg(r) - rf) / sd * SQRT_TD).otherwise(F.lit(0.0))


def sortino_col(r: str = "daily_return", rf: float = RF_DAILY) -> Column:
    """Excess mean over the sample sd of negative returns about their mean.

    0 when there are fewer than two negative returns or that sd is 0.
    """
    neg = F.when(F.col(r) < 0, F.col(r))
    d = F.stddev_samp(neg)
    ok = (F.count(neg) >= 2) & (d > 0)
    return F.when(ok, (F.avg(r) - rf) / d * SQRT_TD).otherwise(F.lit(0.0))


def beta_col(r: str, x: str) -> Column:
    """OLS slope of ``r`` on ``x`` over rows where both exist; NULL if var(x)=0."""
    both = F.col(r).isNotNull() & F.col(x).isNotNull()
    var_x = F.var_pop(F.when(both, F.col(x)))
    return F.when(var_x > 0, F.regr_slope(r, x))


def alpha_col(r: str, x: str, periods: int = TRADING_DAYS) -> Column:
    """OLS intercept of ``r`` on ``x``, annualised by ``periods``."""
    both = F.col(r).isNotNull() & F.col(x).isNotNull()
    var_x = F.var_pop(F.when(both, F.col(x)))
    return F.when(var_x > 0, F.regr_intercept(r, x) * periods)


def tracking_error_col(r: str, b: str) -> Column:
    """Sample sd of (r - b) over rows where both exist, times sqrt(252)."""
    return F.stddev_samp(F.col(r) - F.col(b)) * SQRT_TD


def max_drawdown_cols(drawdown: str = "drawdown", date: str = "date") -> list[Column]:
    """Minimum drawdown and the earliest date it occurs (0, NULL under 2 rows)."""
    enough = F.count(F.lit(1)) >= 2
    return [
        F.when(enough, F.min(drawdown)).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(enough, F.min_by(date, F.struct(F.col(drawdown), F.col(date)))).alias("worst_date"),
    ]


# ---------------------------------------------------------------- operators

def drawdown_series(aligned: DataFrame) -> DataFrame:
    """Running peak and ``nav / peak - 1`` for every row of every fund."""
    peak = F.max("nav").over(_by_fund_date().rowsBetween(Window.unboundedPreceding, 0))
    return aligned.withColumn("running_peak", peak).withColumn(
        "drawdown", F.col("nav") / F.col("running_peak") - 1
    )


def cagr_calendar(aligned: DataFrame) -> DataFrame:
    return aligned.groupBy("amfi_code").agg(cagr_calendar_col().alias("cagr"))


def cagr_trading_days(observed: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """CAGR counting ``periods`` observed dates a year.

    years = (observations - 1) / periods; 0 when years <= 0 or start <= 0.
    """
    first = F.min_by("nav", "date")
    last = F.max_by("nav", "date")
    years = (F.count(F.lit(1)) - 1) / periods
    cagr = F.when((years <= 0) | (first <= 0), F.lit(0.0)).otherwise(
        F.pow(last / first, 1 / years) - 1
    )
    return observed.groupBy("amfi_code").agg(cagr.alias("cagr"))


def sharpe_ratio(aligned: DataFrame, rf: float = RF_DAILY) -> DataFrame:
    return aligned.groupBy("amfi_code").agg(sharpe_col(rf=rf).alias("sharpe_ratio"))


def sortino_ratio(aligned: DataFrame, rf: float = RF_DAILY) -> DataFrame:
    return aligned.groupBy("amfi_code").agg(sortino_col(rf=rf).alias("sortino_ratio"))


def max_drawdown(aligned: DataFrame) -> DataFrame:
    return drawdown_series(aligned).groupBy("amfi_code").agg(*max_drawdown_cols())


def fund_metric_values(aligned: DataFrame, rf: float = RF_DAILY) -> DataFrame:
    """All per-fund metrics in one aggregation over the aligned returns.

    The running-peak window and the aggregation share the shuffle by fund.
    """
    dd = drawdown_series(aligned)
    return dd.groupBy("amfi_code").agg(
        cagr_calendar_col().alias("cagr"),
        sharpe_col(rf=rf).alias("sharpe_ratio"),
        sortino_col(rf=rf).alias("sortino_ratio"),
        alpha_col("daily_return", "gilt_return").alias("alpha"),
        beta_col("daily_return", "gilt_return").alias("beta"),
        *max_drawdown_cols()[:1],
        tracking_error_col("daily_return", "nifty50_return").alias("tracking_error"),
    )


def fund_metrics(aligned: DataFrame, master: DataFrame, rf: float = RF_DAILY) -> DataFrame:
    """Metrics per fund joined to the master's name and expense ratio.

    The master side is one row per fund; Spark broadcasts it when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    names = master.select("amfi_code", "scheme_name", "expense_ratio_pct").distinct()
    return fund_metric_values(aligned, rf).join(names, "amfi_code").select(
        "amfi_code",
        "scheme_name",
        "expense_ratio_pct",
        "cagr",
        "sharpe_ratio",
        "sortino_ratio",
        "alpha",
        "beta",
        "max_drawdown",
        "tracking_error",
    )


def var_cvar(returns: DataFrame, level: float = 0.95) -> DataFrame:
    """Historical VaR (interpolated percentile) and CVaR per fund.

    Per-fund return series are bounded by the calendar (one per day), so
    the exact percentile's buffer per group stays small at any scale.  CVaR
    needs the VaR first, so it is taken in a second pass over the same
    partitioning (the window shares the shuffle).
    """
    r = returns.where(F.col("daily_return").isNotNull())
    q = 1 - level
    w = Window.partitionBy("amfi_code")
    with_var = r.withColumn("var_95", F.percentile("daily_return", q).over(w))
    return with_var.groupBy("amfi_code").agg(
        F.first("var_95").alias("var_95"),
        F.avg(F.when(F.col("daily_return") <= F.col("var_95"), F.col("daily_return"))).alias("cvar_95"),
    )


def approx_var(returns: DataFrame, level: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate VaR from a mergeable quantile sketch per fund.

    Rank error is at most n / accuracy; the sketch is merged map-side, so a
    fund's history never has to sit in one buffer.
    """
    r = returns.where(F.col("daily_return").isNotNull())
    return r.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("returns"),
        F.percentile_approx("daily_return", 1 - level, accuracy).alias("var_95_estimate"),
    )


def _back(c: str, rows: int) -> Column:
    """Value of running column ``c`` ``rows`` rows earlier in the fund (0 before the start)."""
    return F.coalesce(F.lag(c, rows).over(_by_fund_date()), F.lit(0))


def rolling_sharpe(returns: DataFrame, window: int = 90, rf: float = RF_DAILY) -> DataFrame:
    """Sharpe over the trailing ``window`` rows, NULL until all are present.

    Mean and sample variance come from trailing sums of r and r^2, each a
    running sum minus its value ``window`` rows back: O(1) per row.
    Returns that are exactly 0 (carried-forward days) keep the sums exact,
    so a flat NAV gives a variance of exactly 0 and a NULL ratio.
    """
    w = _by_fund_date()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    r = F.col("daily_return")
    sums = returns.select(
        "amfi_code",
        "date",
        F.count(r).over(running).alias("_n"),
        F.sum(F.coalesce(r, F.lit(0.0))).over(running).alias("_s1"),
        F.sum(F.coalesce(r * r, F.lit(0.0))).over(running).alias("_s2"),
    )
    trailing = sums.select(
        "amfi_code",
        "date",
        (F.col("_n") - _back("_n", window)).alias("n"),
        (F.col("_s1") - _back("_s1", window)).alias("s1"),
        (F.col("_s2") - _back("_s2", window)).alias("s2"),
    )
    mean = F.col("s1") / window
    var = F.greatest((F.col("s2") - F.col("s1") * F.col("s1") / window) / (window - 1), F.lit(0.0))
    sd = F.sqrt(var)
    value = F.when((F.col("n") == window) & (sd > 0), (mean - rf) / sd * SQRT_TD)
    return trailing.select("amfi_code", "date", value.alias("rolling_sharpe"))


def rolling_beta(aligned: DataFrame, window: int = 252, market: str = "nifty50_return") -> DataFrame:
    """OLS slope of fund on market return over the trailing ``window`` rows.

    NULL unless the frame holds ``window`` rows all with a market return, or
    when the market return does not vary in the frame.  Co-moments come from
    running sums minus their values ``window`` rows back (O(1) per row); a
    market variance below 1e-12 of its mean square counts as no variation,
    which absorbs the rounding left by the differences.
    """
    w = _by_fund_date()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(market)
    y = F.col("daily_return")
    both = x.isNotNull() & y.isNotNull()
    z = F.lit(0.0)
    sums = aligned.select(
        "amfi_code",
        "date",
        F.row_number().over(w).alias("_rows"),
        F.count(x).over(running).alias("_nx"),
        F.sum(F.when(both, x).otherwise(z)).over(running).alias("_sx"),
        F.sum(F.when(both, y).otherwise(z)).over(running).alias("_sy"),
        F.sum(F.when(both, x * x).otherwise(z)).over(running).alias("_sxx"),
        F.sum(F.when(both, x * y).otherwise(z)).over(running).alias("_sxy"),
    )
    t = sums.select(
        "amfi_code",
        "date",
        "_rows",
        (F.col("_nx") - _back("_nx", window)).alias("nx"),
        *[(F.col(f"_{c}") - _back(f"_{c}", window)).alias(c) for c in ["sx", "sy", "sxx", "sxy"]],
    )
    n = float(window)
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    varies = var_x > 1e-12 * F.col("sxx")
    value = F.when((F.col("_rows") >= window) & (F.col("nx") == window) & varies, cov / var_x)
    return t.select("amfi_code", "date", value.alias("beta_252"))


def rolling_one_year_returns(filled: DataFrame, days: int = 365) -> DataFrame:
    """nav(d) / nav(d - 365 days) - 1 on the calendar-filled NAV.

    The filled series has exactly one row per day, so the value 365 days
    earlier is the row 365 positions back: a lag, with no self-join.
    """
    w = _by_fund_date()
    prev_date = F.lag("date", days).over(w)
    prev_nav = F.lag("nav", days).over(w)
    out = filled.select(
        "amfi_code",
        "date",
        prev_date.alias("_prev_date"),
        (F.col("nav") / prev_nav - 1).alias("return_1y"),
    )
    return out.where(F.col("_prev_date") == F.date_sub(F.col("date"), days)).drop("_prev_date")


def var_backtest(returns: DataFrame, level: float = 0.95, window: int = 365) -> DataFrame:
    """How often each fund's next return fell below its historical value at risk.

    The forecast for a return is the percentile of the ``window`` returns just
    before it.  A fund's series is bounded by the calendar, so it fits one
    task; there the window is kept in order while it slides, which costs a
    search for each day instead of a sort.
    """

    def test(key: tuple, fund: pd.DataFrame) -> pd.DataFrame:
        series = fund.sort_values("date")["daily_return"].reset_index(drop=True)
        forecast = series.rolling(window).quantile(1 - level).shift(1)
        tested = forecast.notna()
        if not tested.any():
            return pd.DataFrame(columns=["amfi_code", "days_tested", "breaches", "mean_excess_loss"])
        excess = (forecast - series)[tested]
        excess, days = excess[excess > 1e-12], int(tested.sum())
        return pd.DataFrame({"amfi_code": [key[0]], "days_tested": [days], "breaches": [len(excess)], "mean_excess_loss": [excess.mean() if len(excess) else None]})

    rows = returns.where(F.col("daily_return").isNotNull()).select("amfi_code", "date", "daily_return")
    found = rows.groupBy("amfi_code").applyInPandas(test, "amfi_code long, days_tested long, breaches long, mean_excess_loss double")
    return found.select("amfi_code", "days_tested", "breaches", (F.col("breaches") / F.col("days_tested")).alias("breach_rate"), "mean_excess_loss")
