"""Small hand-made inputs with known answers for the core formulas."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundlens.functions.text import normalize_kyc, normalize_txn_type, parse_dates, parse_plain_decimal
from fundlens.operators import cleaning, metrics, portfolio, ranking, returns
from fundlens.operators.investors import sip_continuity
from fundlens.sources.schemas import NAV_HISTORY

D = dt.date


def nav_df(spark, rows):
    return spark.createDataFrame(rows, NAV_HISTORY)


def series(spark, values, code=1, start=D(2024, 1, 1), step=1):
    return nav_df(spark, [(code, start + dt.timedelta(days=i * step), float(v)) for i, v in enumerate(values)])


def aligned_from_returns(spark, rets, code=1):
    """Aligned-return rows built straight from a list of returns."""
    rows = [(code, D(2024, 1, 1) + dt.timedelta(days=i), 100.0, r, None, None) for i, r in enumerate(rets)]
    schema = "amfi_code bigint, date date, nav double, daily_return double, nifty50_return double, gilt_return double"
    return spark.createDataFrame(rows, schema)


def test_observed_nav_drops_invalid_and_keeps_highest(spark):
    day = D(2024, 1, 1)
    rows = [(1, day, 10.0), (1, day, 10.0), (1, day, 0.0), (1, day, -1.0), (1, day, None), (1, day, float("nan"))]
    out = cleaning.observed_nav(nav_df(spark, rows)).collect()
    assert [(r.amfi_code, r.date, r.nav) for r in out] == [(1, day, 10.0)]


def test_long_table_keeps_each_distinct_row_once(spark):
    nan = float("nan")
    rows = [(1, "a", nan), (1, "a", nan), (1, "a", None), (1, None, None), (1, None, None), (None, "b", 2.0), (None, "b", 2.0), (2, "b", 2.0)]
    table = spark.createDataFrame(rows, "id bigint, name string, units double")
    found = cleaning.dedupe_long_table(table, "id")
    assert found.columns == table.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, table.distinct().collect()))


def test_fill_calendar_and_returns_over_a_weekend(spark):
    fri, mon = D(2024, 1, 5), D(2024, 1, 8)
    filled = cleaning.clean_nav_history(nav_df(spark, [(1, fri, 100.0), (1, mon, 110.0)]))
    rets = cleaning.calendar_returns(filled).orderBy("date").collect()
    assert [r.nav for r in rets] == [100.0, 100.0, 100.0, 110.0]
    assert rets[0].daily_return is None
    assert [round(r.daily_return, 12) for r in rets[1:]] == [0.0, 0.0, 0.1]
    flags = filled.orderBy("date").select("filled").collect()
    assert [r.filled for r in flags] == [False, True, True, False]


def test_nav_history_clean_is_idempotent(spark):
    raw = nav_df(spark, [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 4), 11.0), (2, D(2024, 1, 2), 5.0)])
    once = cleaning.clean_nav_history(raw)
    twice = cleaning.clean_nav_history(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_transaction_type_kyc_and_date_mapping(spark):
    df = spark.createDataFrame(
        [("sip", "Verified", "2024-04-03"), (" Redemption ", " no ", "03-04-2024"), ("sell", "other", "31-02-2024"),
         ("one-time", None, "2024-13-05"), ("other", "YES", "03/04/2024"), (None, "Pending", None)],
        "t string, k string, d string",
    )
    out = df.select(
        normalize_txn_type(F.col("t")).alias("t"), normalize_kyc(F.col("k")).alias("k"), parse_dates(F.col("d")).alias("d")
    ).collect()
    assert [r.t for r in out] == ["SIP", "Redemption", "Redemption", "Lumpsum", "Lumpsum", "Lumpsum"]
    assert [r.k for r in out] == ["Yes", "No", "Pending", "Pending", "Yes", "Pending"]
    assert [r.d for r in out] == [D(2024, 4, 3), D(2024, 4, 3), None, None, None, None]


def test_plain_decimal_amounts(spark):
    texts = ["1500.50", "-200", "NaN", "1,000", "#VALUE!", "", None, "abc", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    out = [r.v for r in df.select(parse_plain_decimal(F.col("a")).alias("v")).collect()]
    assert out == [1500.5, -200.0, None, None, None, None, None, None, 7.0]


def test_expense_anomaly_bounds(spark):
    df = spark.createDataFrame([(0.09,), (0.1,), (2.5,), (2.51,), (None,)], "e double")
    out = [r.f for r in df.select(cleaning.flag_expense_anomaly(F.col("e")).alias("f")).collect()]
    assert out == [1, 0, 0, 1, 0]


def test_alignment_drops_short_histories(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(11)]
    nav = nav_df(spark, [(1, d, 10.0 + i) for i, d in enumerate(days[:10])] + [(2, d, 10.0 + i) for i, d in enumerate(days)])
    bench = spark.createDataFrame([(d, "NIFTY50", 100.0 + i) for i, d in enumerate(days)], "date date, index_name string, close_value double")
    out = returns.benchmark_aligned_returns(nav, bench)
    counts = {r.amfi_code: r["count"] for r in out.groupBy("amfi_code").count().collect()}
    assert counts == {2: 10}


def test_cagr_trading_days(spark):
    values = [100.0] + [110.0] * 503 + [121.0]
    out = metrics.cagr_trading_days(cleaning.observed_nav(series(spark, values))).first()
    assert out.cagr == pytest.approx(0.1, abs=1e-12)


RETS = [-0.04, -0.01, 0.0, 0.02, 0.03]


def test_sharpe_and_sortino(spark):
    aligned = aligned_from_returns(spark, RETS)
    assert metrics.sharpe_ratio(aligned).first().sharpe_ratio == pytest.approx(-0.149514, abs=1e-6)
    assert metrics.sortino_ratio(aligned).first().sortino_ratio == pytest.approx(-0.193022, abs=1e-6)


def test_var_and_cvar(spark):
    out = metrics.var_cvar(aligned_from_returns(spark, RETS)).first()
    assert out.var_95 == pytest.approx(-0.034)
    assert out.cvar_95 == pytest.approx(-0.04)
    assert out.cvar_95 <= out.var_95


def test_alpha_beta(spark):
    rows = []
    for i in range(30):
        m = math.sin(i) / 100
        rows.append((1, D(2024, 1, 1) + dt.timedelta(days=i), 100.0, 0.001 + 2 * m, m, m))
    schema = "amfi_code bigint, date date, nav double, daily_return double, nifty50_return double, gilt_return double"
    aligned = spark.createDataFrame(rows, schema)
    out = metrics.fund_metric_values(aligned).first()
    assert out.beta == pytest.approx(2.0)
    assert out.alpha == pytest.approx(0.252)
    assert out.tracking_error == pytest.approx(
        (sum((m - sum(x[4] for x in rows) / 30) ** 2 for m in [r[4] for r in rows]) / 29) ** 0.5 * 252**0.5
    )


def test_max_drawdown(spark):
    nav = series(spark, [100, 120, 90, 120, 90])
    aligned = nav.withColumn("daily_return", F.lit(0.0))
    out = metrics.max_drawdown(aligned).first()
    assert out.max_drawdown == pytest.approx(-0.25)
    assert out.worst_date == D(2024, 1, 3)


def test_rolling_sharpe_needs_a_full_window(spark):
    values = [100 + (i % 7) + i * 0.1 for i in range(91)]
    rets = returns.daily_returns(series(spark, values))
    out = metrics.rolling_sharpe(rets).where("rolling_sharpe IS NOT NULL").collect()
    assert len(out) == 1 and out[0].date == D(2024, 1, 1) + dt.timedelta(days=90)


def test_average_rank(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, None)], "amfi_code bigint, v double")
    out = dict(df.select("amfi_code", ranking.average_rank(F.col("v")).alias("r")).collect())
    assert out == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_sip_continuity_cases(spark):
    rows = []
    tid = 0
    for investor, gap, n in [(1, 35, 6), (2, 36, 6), (3, 30, 5)]:
        for i in range(n):
            tid += 1
            rows.append((tid, investor, D(2024, 1, 1) + dt.timedelta(days=gap * i), "SIP", 100.0))
    df = spark.createDataFrame(rows, "transaction_id bigint, investor_id bigint, transaction_date date, transaction_type string, amount double")
    out = {r.investor_id: r.status for r in sip_continuity(df).collect()}
    assert out == {1: "Active", 2: "At-Risk"}


def test_hhi_stock_and_sector(spark):
    rows = [(1, "A", "a", "Bank", 50.0, 1.0, 1.0, D(2025, 3, 31)),
            (1, "B", "b", "Bank", 30.0, 1.0, 1.0, D(2025, 3, 31)),
            (1, "C", "c", "IT", 20.0, 1.0, 1.0, D(2025, 3, 31))]
    from fundlens.sources.schemas import FUND_MASTER, PORTFOLIO_HOLDINGS

    holdings = spark.createDataFrame(rows, PORTFOLIO_HOLDINGS)
    master = spark.createDataFrame([(1, "H", "Fund", "Equity", "Large Cap", "Direct") + (None,) * 9], FUND_MASTER)
    assert portfolio.portfolio_hhi(holdings, master).first().hhi == pytest.approx(0.38)
    assert portfolio.sector_hhi(holdings, master).first().sector_hhi == pytest.approx(0.68)
