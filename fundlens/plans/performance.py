"""Return, risk and scoring jobs over NAV history and index closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleaning, metrics, ranking, returns
from fundlens.operators.index_mix import index_mix
from fundlens.operators.savings_plans import sip_vs_lumpsum
from fundlens.operators.score_backtest import score_backtest, scores_by_year_end
from fundlens.plans import inputs
from fundlens.session import run_dir
from fundlens.sources.tables import write_csv_report, write_table


def daily_fund_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return between consecutive observed NAV dates of every fund."""
    return returns.daily_fund_returns(inputs.raw(spark, source_dir, "nav_history"))


def benchmark_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index closes forward-filled on the union of index dates, with returns."""
    return inputs.bench_returns(spark, source_dir)


def benchmark_aligned_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund returns on index dates with NIFTY50 and gilt returns."""
    return inputs.aligned(spark, source_dir)


def cagr_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """CAGR over calendar time from index-aligned NAVs."""
    return metrics.cagr_calendar(inputs.aligned(spark, source_dir))


def cagr_trading_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """CAGR counting 252 observed dates a year."""
    return metrics.cagr_trading_days(inputs.observed_nav(spark, source_dir))


def sharpe_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised Sharpe ratio from index-aligned returns."""
    return metrics.sharpe_ratio(inputs.aligned(spark, source_dir))


def sortino_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sortino-style ratio from index-aligned returns."""
    return metrics.sortino_ratio(inputs.aligned(spark, source_dir))


def drawdown_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running peak and drawdown of every index-aligned NAV row."""
    return metrics.drawdown_series(inputs.aligned(spark, source_dir)).select(
        "amfi_code", "date", "nav", "running_peak", "drawdown"
    )


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst peak-to-trough fall per fund and its earliest date."""
    return metrics.max_drawdown(inputs.aligned(spark, source_dir))


def fund_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fund with every return and risk metric."""
    return inputs.fund_metrics(spark, source_dir)


def alpha_beta_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alpha, beta and tracking error per fund, written as a report table."""
    report = inputs.fund_metrics(spark, source_dir).select(
        "amfi_code", "scheme_name", "alpha", "beta", "tracking_error"
    )
    return write_table(report, output_dir or run_dir(spark, "alpha_beta_report"))


def metric_percentile_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentile rank of every fund on five metrics, higher is better."""
    return ranking.metric_percentile_ranks(inputs.fund_metrics(spark, source_dir))


def scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite score per fund (lazy; see ``fund_scorecard`` for the job)."""
    return ranking.fund_scorecard(inputs.fund_metrics(spark, source_dir))


def fund_scorecard(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw NAV and index closes to a written scorecard and alpha/beta report.

    Metrics are computed once and written; the scorecard and the alpha and
    beta report are both read from that written table.
    """
    out = output_dir or run_dir(spark, "fund_scorecard")
    metric_table = write_table(inputs.fund_metrics(spark, source_dir), f"{out}/fund_metrics")
    write_table(
        metric_table.select("amfi_code", "scheme_name", "alpha", "beta", "tracking_error"),
        f"{out}/alpha_beta_report",
    )
    return write_table(ranking.fund_scorecard(metric_table), f"{out}/fund_scorecard")


def top_scored_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five funds with the highest composite score."""
    return ranking.top_scored_funds(scorecard(spark, source_dir))


def peer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best other funds of the same category for every scored fund."""
    return ranking.recommend_peers(inputs.master(spark, source_dir), scorecard(spark, source_dir))


def top_funds_rebased_vs_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-scored funds and NIFTY50 rebased to 100 from 2023-01-01."""
    return ranking.rebased_comparison(
        inputs.observed_nav(spark, source_dir),
        top_scored_funds(spark, source_dir),
        inputs.bench_returns(spark, source_dir),
    )


def _calendar_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.calendar_returns(inputs.filled_nav(spark, source_dir))


def var_cvar_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Historical 95% VaR and CVaR per fund in the master, written as a report."""
    names = inputs.master(spark, source_dir).select("amfi_code", "scheme_name").distinct()
    report = metrics.var_cvar(_calendar_returns(spark, source_dir)).join(names, "amfi_code")
    out = output_dir or run_dir(spark, "var_cvar_report")
    return write_table(report.select("amfi_code", "var_95", "cvar_95", "scheme_name"), out)


def approx_var_95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 95% VaR per fund from a quantile sketch."""
    return metrics.approx_var(_calendar_returns(spark, source_dir))


def rolling_sharpe_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 90-day Sharpe ratio for every fund and calendar day."""
    return metrics.rolling_sharpe(_calendar_returns(spark, source_dir))


def rolling_beta_252(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 252-row beta against NIFTY50."""
    return metrics.rolling_beta(inputs.aligned(spark, source_dir))


def rolling_one_year_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-to-point one-year return on the calendar-filled NAV."""
    return metrics.rolling_one_year_returns(inputs.filled_nav(spark, source_dir))


def report_csv_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the scorecard, alpha/beta and VaR reports as CSV with headers.

    Each export replaces the previous one at the same path; the returned
    counts come from reading the files back.
    """
    out = output_dir or run_dir(spark, "report_csv_export")
    metric_table = write_table(inputs.fund_metrics(spark, source_dir), f"{out}/_fund_metrics")
    reports = {
        "fund_scorecard": ranking.fund_scorecard(metric_table),
        "alpha_beta_report": metric_table.select(
            "amfi_code", "scheme_name", "alpha", "beta", "tracking_error"
        ),
        "var_cvar_report": var_cvar_report(spark, source_dir, f"{out}/_var_cvar_report"),
    }
    counts = []
    for name, df in reports.items():
        back = write_csv_report(df, f"{out}/{name}")
        counts.append(back.select(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("rows_written")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def var_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each fund's loss exceeded its 95% value at risk of the year before."""
    return metrics.var_backtest(_calendar_returns(spark, source_dir))


def fund_vs_own_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fund's return per calendar year against the index its master row names."""
    closes = inputs.raw(spark, source_dir, "benchmark_indices").where("close_value is not null")
    closes = closes.groupBy("index_name", "date").agg(F.max("close_value").alias("close_value"))
    last_day = inputs.raw(spark, source_dir, "nav_history").agg(F.max("date")).first()[0]
    return returns.yearly_returns_vs_benchmark(inputs.observed_nav(spark, source_dir), closes, inputs.master(spark, source_dir), last_day)


def sip_vs_lumpsum_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """A three-year monthly plan against one purchase, per fund and start month."""
    return sip_vs_lumpsum(inputs.observed_nav(spark, source_dir))


def scorecard_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the composite score of each year end predicted the next year's returns."""
    yearly = fund_vs_own_benchmark(spark, source_dir)
    last_day = inputs.raw(spark, source_dir, "nav_history").agg(F.max("date")).first()[0]
    scores = scores_by_year_end(
        daily_fund_returns(spark, source_dir), inputs.bench_returns(spark, source_dir), inputs.master(spark, source_dir), last_day.year - 1 if last_day else 0
    )
    return score_backtest(scores, yearly)


def fund_style_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of market indices that each fund behaves like, beside its stated benchmark."""
    return index_mix(daily_fund_returns(spark, source_dir), inputs.bench_returns(spark, source_dir), inputs.master(spark, source_dir))
