"""Savings plans, index mixes, the score backtest and widely held stocks, each against a plain recomputation."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.operators import portfolio
from fundlens.operators.index_mix import closest_mix
from fundlens.operators.lookthrough import held_funds, sector_exposure
from fundlens.operators.metrics import fund_metrics
from fundlens.operators.nav_effects import expenses_borne, units_due_after_correction
from fundlens.operators.ranking import fund_scorecard
from fundlens.operators.returns import benchmark_aligned_returns
from fundlens.operators.savings_plans import sip_vs_lumpsum
from fundlens.plans import inputs, performance

D = dt.date


def first_days(year, month, n):
    return [D(year + (month - 1 + k) // 12, (month - 1 + k) % 12 + 1, 1) for k in range(n)]


def rate_by_halving(days, proceeds):
    low, high = -1 + 1e-15, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum((1 + middle) ** (d / 365) for d in days) < proceeds else (low, middle)
    return low


def test_savings_plans_match_a_search_by_halving(spark, odd_dir):
    filled = inputs.filled_nav(spark, odd_dir).toPandas()
    expected = {}
    for code, fund in filled.groupby("amfi_code"):
        nav = dict(zip(fund["date"], fund["nav"]))
        for year, month in itertools.product(range(2019, 2027), range(1, 13)):
            days = first_days(year, month, 37)
            if all(day in nav for day in days):
                end, proceeds = days[-1], sum(nav[days[-1]] / nav[day] for day in days[:-1])
                rate = rate_by_halving([(end - day).days for day in days[:-1]], proceeds)
                lumpsum = (nav[end] / nav[days[0]]) ** (365 / (end - days[0]).days) - 1
                expected[code, f"{year}-{month:02}"] = (proceeds / 36 - 1, rate, lumpsum)
    found = {(r.amfi_code, r.start_month): tuple(r)[2:] for r in performance.sip_vs_lumpsum_returns(spark, odd_dir).collect()}
    assert expected and set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-7)


def test_savings_plans_with_extreme_and_flat_navs(spark):
    days = first_days(2020, 1, 37)
    rows = [(1, day, 10.0) for day in days] + [(2, day, 100.0 if k < 36 else 0.5) for k, day in enumerate(days)]
    rows += [(3, day, 1.0 if k < 36 else 300.0) for k, day in enumerate(days)] + [(4, day, 1.0) for day in days[1:]]
    found = {r.amfi_code: r for r in sip_vs_lumpsum(spark.createDataFrame(rows, "amfi_code long, date date, nav double")).collect()}
    assert set(found) == {1, 2, 3} and tuple(found[1])[2:] == pytest.approx((0, 0, 0), abs=1e-12)
    ages = [(days[-1] - day).days for day in days[:-1]]
    assert found[2].sip_return == pytest.approx(rate_by_halving(ages, 36 * 0.005), abs=1e-7)
    assert found[3].sip_return == pytest.approx(rate_by_halving(ages, 36 * 300.0), rel=1e-7)


def least_variance(covariance):
    """Smallest variance over all subsets of indices, each solved with equations."""
    n, best = len(covariance) - 1, np.inf
    for size in range(1, n + 1):
        for chosen in itertools.combinations(range(1, n + 1), size):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = covariance[np.ix_(chosen, chosen)], 0
            weights = np.linalg.lstsq(system, np.append(covariance[0, chosen], 1), rcond=None)[0][:size]
            if weights.min() >= -1e-9:
                mix = np.zeros(n + 1)
                mix[0], mix[list(chosen)] = 1, -weights
                best = min(best, mix @ covariance @ mix)
    return best


def test_closest_mix_leaves_the_least_variance():
    rng = np.random.default_rng(3)
    for k in range(60):
        indices = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 10.0 ** rng.uniform(-4, -2, 6)
        fund = indices @ rng.dirichlet(np.full(6, 0.4)) * (1 + k % 3) + rng.normal(size=300) * 1e-3 * (k % 4)
        covariance = np.cov(np.column_stack([fund, indices]), rowvar=False, bias=True)
        weights, left = closest_mix(covariance)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
        assert left <= least_variance(covariance) * 1.0001 + 1e-12


def test_style_mix_of_all_funds(spark, odd_dir):
    found = performance.fund_style_mix(spark, odd_dir).toPandas()
    stated = {(r.amfi_code, r.benchmark) for r in inputs.master(spark, odd_dir).collect()}
    sums = found.groupby("amfi_code")["weight"].agg(["sum", "size"])
    assert len(sums) and np.allclose(sums["sum"], 1) and sums["size"].nunique() == 1
    assert all(r.stated == ((r.amfi_code, r.index_name) in stated) for r in found.itertuples())


def test_score_backtest_scores_with_what_was_known(spark, odd_dir):
    nav, closes, master = (inputs.raw(spark, odd_dir, t) for t in ("nav_history", "benchmark_indices", "fund_master"))
    yearly = performance.fund_vs_own_benchmark(spark, odd_dir).toPandas()
    found = {r.year: r for r in performance.scorecard_backtest(spark, odd_dir).collect()}
    assert found
    for year in range(2019, 2027):
        known = [t.where(F.col("date") <= D(year, 12, 31)) for t in (nav, closes)]
        scores = fund_scorecard(fund_metrics(benchmark_aligned_returns(*known), master.distinct())).toPandas().dropna(subset=["composite_score"])
        both = scores.merge(yearly[yearly["year"] == year + 1], on="amfi_code").dropna(subset=["fund_return"])
        assert (year in found) == (len(both) > 0)
        if len(both):
            both = both.assign(score=both["composite_score"].round(9), after=both["fund_return"].round(9))
            top = both.sort_values(["score", "amfi_code"], ascending=[False, True]).head(5)
            ranks = both[["score", "after"]].rank()
            expected = (len(both), both["fund_return"].mean(), top["fund_return"].mean())
            assert tuple(found[year])[1:4] == pytest.approx(expected, abs=1e-9)
            same = ranks.nunique().min() < 2
            assert found[year].rank_correlation == (None if same else pytest.approx(ranks.corr().iloc[0, 1], abs=1e-9))


def test_widely_held_stocks_are_paired_in_parts(spark, monkeypatch):
    rows = [(code, D(2026, 3, 31), stock, stock, "Banks", float(code % 7 + k), 1.0, 1.0) for code in range(1, 31) for k, stock in enumerate("AB") if code % 3 or k]
    holdings = spark.createDataFrame(
        rows, "amfi_code long, portfolio_date date, stock_symbol string, stock_name string, sector string, weight_pct double, market_value_cr double, current_price_inr double"
    )
    master = spark.createDataFrame([(code, "Large Cap") for code in range(1, 31)], "amfi_code long, sub_category string")
    whole = sorted(map(tuple, portfolio.fund_pair_overlap(holdings, master).collect()))
    monkeypatch.setattr(portfolio, "HOLDERS_A_PART", 4)
    assert len(whole) == 435 and sorted(map(tuple, portfolio.fund_pair_overlap(holdings, master).collect())) == whole
    plan = portfolio.fund_pair_overlap(holdings, master)._jdf.queryExecution().executedPlan().toString()
    # Pairs are made after the last exchange of holdings and never shuffled.
    assert "explode(highs" in plan and "Exchange" not in plan[: plan.index("explode(highs")]


def test_sector_exposure_by_hand(spark):
    positions = spark.createDataFrame([(1, 10, 2.0), (1, 20, 1.0), (2, 10, 0.0004), (2, 30, 5.0), (3, 20, float("nan"))], "investor_id long, amfi_code long, net_units double")
    latest = spark.createDataFrame([(10, 50.0), (20, 100.0)], "amfi_code long, latest_nav double")
    old, new = D(2026, 3, 31), D(2026, 6, 30)
    rows = [(10, old, "Oil", 90.0), (10, new, "Banks", 60.0), (10, new, "Banks", 20.0), (10, new, None, 15.0), (10, new, "IT", None)]
    found = sector_exposure(held_funds(positions, latest), spark.createDataFrame(rows, "amfi_code long, portfolio_date date, sector string, weight_pct double"))
    assert {r.sector: (round(r.exposure, 9), round(r.share_pct, 9)) for r in found.where("investor_id = 1").collect()} == {"Banks": (80, 40), "IT": (0, 0), None: (120, 60)}
    assert found.where("investor_id <> 1").isEmpty()


TXN = "transaction_id long, investor_id long, amfi_code long, transaction_date date, transaction_type string, amount double, units double"


def test_units_due_by_hand(spark):
    nav = lambda *rows: spark.createDataFrame([(1, D(2026, 1, day), value) for day, value in rows], "amfi_code long, date date, nav double")
    days = [(1, 2, "SIP"), (2, 6, "SIP"), (3, 6, "Redemption"), (4, 8, "SIP"), (5, 20, "SIP"), (6, 12, "Lumpsum")]
    txns = spark.createDataFrame([(k, 7, 1, D(2026, 1, day), kind, 100.0, None) for k, day, kind in days], TXN)
    # The 5th is corrected, the 8th repeated, the 11th supplied; after the 15th no old NAV is in force.
    found = units_due_after_correction(txns, nav((2, 10.0), (5, 10.0), (8, 20.0), (15, 20.0)), nav((2, 10.0), (5, 8.0), (8, 20.0), (11, 25.0), (15, 20.0), (21, 9.0)))
    assert {r.transaction_id: (r.old_nav, r.new_nav, round(r.units_due, 9)) for r in found.collect()} == {2: (10, 8, 2.5), 3: (10, 8, -2.5), 6: (20, 25, -1)}


def test_expenses_by_hand(spark):
    filled = spark.createDataFrame([(1, D(2025, 12, 20) + dt.timedelta(days=k), 10.0 + (k >= 12)) for k in range(22)], "amfi_code long, date date, nav double")
    ratios = spark.createDataFrame([(1, D(2025, 12, 30), 3.65), (1, D(2026, 1, 5), 7.3)], "amfi_code long, date date, expense_ratio_pct double")
    rows = [(1, 5, 1, D(2025, 12, 1), "SIP", 1.0, 100.0), (2, 5, 1, D(2026, 1, 4), "Redemption", 1.0, 50.0), (3, 5, 1, D(2026, 1, 7), "Redemption", 1.0, 50.0), (4, 5, 1, D(2026, 1, 6), "SIP", 1.0, None)]
    found = {r.year: tuple(r)[3:] for r in expenses_borne(spark.createDataFrame(rows, TXN), filled, ratios, D(2025, 12, 30), D(2026, 1, 10)).collect()}
    # 2025: two days of 100 units at 10. 2026: three days of 100 units, then three of 50, all at 11; the ratio doubles on the 5th.
    assert found[2025] == pytest.approx((2, 1000, 2 * 1000 * 0.0001))
    assert found[2026] == pytest.approx((6, (3 * 1100 + 3 * 550) / 6, (3 * 1100 + 550) * 0.0001 + 2 * 550 * 0.0002))
