"""Approximate queries stay inside their stated error bounds."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens.operators import cleaning, metrics
from fundlens.plans import investors, performance
from fundlens.plans.inputs import transactions


def _rank_ok(values, estimate, p, slack):
    values = sorted(values)
    n = len(values)
    positions = [i for i, v in enumerate(values) if v == estimate]
    return positions and min(abs(i - p * n) for i in positions) <= slack(n)


def test_distinct_investors_within_five_percent(spark, odd_dir):
    approx = dict(investors.approx_fund_distinct_investors(spark, odd_dir).collect())
    exact = {r.amfi_code: r.investors for r in investors.fund_distinct_investors(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.05 * n


def test_ticket_quantiles_rank_error(spark, odd_dir):
    sips = transactions(spark, odd_dir).where("transaction_type = 'SIP' AND age_group IS NOT NULL")
    groups = {}
    for r in sips.select("age_group", "amount").collect():
        groups.setdefault(r.age_group, []).append(r.amount)
    for r in investors.approx_sip_ticket_quantiles(spark, odd_dir).collect():
        vals = groups[r.age_group]
        assert r.sip_rows == len(vals)
        for p, est in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _rank_ok(vals, est, p, lambda n: 0.01 * n)


def test_var_estimate_rank_error(spark, odd_dir):
    rets = cleaning.calendar_returns(cleaning.clean_nav_history(
        spark.read.parquet(f"{odd_dir}/nav_history.parquet"))).where("daily_return IS NOT NULL")
    by_fund = {}
    for r in rets.select("amfi_code", "daily_return").collect():
        by_fund.setdefault(r.amfi_code, []).append(r.daily_return)
    out = performance.approx_var_95(spark, odd_dir).collect()
    assert {r.amfi_code for r in out} == set(by_fund)
    for r in out:
        assert r.returns == len(by_fund[r.amfi_code])
        assert _rank_ok(by_fund[r.amfi_code], r.var_95_estimate, 0.05, lambda n: 0.005 * n + 1)
