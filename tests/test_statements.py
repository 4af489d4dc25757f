"""Investor statements, audits and recommendations against plain loops and cases worked out by hand."""

import datetime as dt
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from fundlens.operators.asof import as_of
from fundlens.operators.investors import unit_allotment_audit
from fundlens.operators.metrics import var_backtest
from fundlens.operators.ranking import recommend_peers, recommend_to_investors
from fundlens.operators.returns import yearly_returns_vs_benchmark
from fundlens.operators.warehouse import fund_asset_walk
from fundlens.plans.inputs import transactions

D = dt.date
TXN = "transaction_id long, investor_id long, amfi_code long, transaction_date date, transaction_type string, amount double, units double"


def sold_first_in_first_out(rows):
    """One redemption after the other, each taking the oldest lots of its holding."""
    lots, found = defaultdict(deque), {}
    for r in sorted(rows, key=lambda r: (r.transaction_date, r.transaction_type == "Redemption", r.transaction_id)):
        held = lots[r.investor_id, r.amfi_code]
        if r.transaction_type != "Redemption":
            held.append([r.units, r.amount / r.units, r.transaction_date])
            continue
        left, cost, days = r.units, 0.0, 0.0
        while left > 0 and held:
            take = min(left, held[0][0])
            cost, days = cost + take * held[0][1], days + take * (r.transaction_date - held[0][2]).days
            left -= take
            held[0][0] -= take
            if held[0][0] < 0.0005:
                held.popleft()
        matched = r.units - left if left > 1e-9 else r.units
        found[r.transaction_id] = (matched, cost, r.amount * matched / r.units - cost, days / matched if matched > 1e-9 else None)
    return found


def test_as_of_matches_a_search(spark):
    rng = random.Random(5)
    day = lambda: D(2023, 1, 1) + dt.timedelta(rng.randrange(500))
    seen = {(k, day()): float(n) for n in range(40) for k in "abc"}  # gaps of days, weeks and months
    asked = [(n, rng.choice("abcd"), day()) for n in range(400)]
    observed = spark.createDataFrame([(k, d, v) for (k, d), v in seen.items()], "key string, date date, value double")
    rows = spark.createDataFrame([*asked, (900, None, D(2023, 5, 5)), (901, "a", None)], "n long, key string, on date")
    for until in (None, D(2024, 2, 1)):
        found = {r.n: r.value for r in as_of(rows, observed, "key", "value", on="on", until=until).collect()}
        assert len(found) == 402 and found[900] is None and found[901] is None
        for n, key, on in asked:
            own = [d for k, d in seen if k == key]
            covered = own and on <= max(max(own), until or D(1, 1, 1))
            earlier = [d for d in own if d <= on]
            assert found[n] == (seen[key, max(earlier)] if covered and earlier else None)


def test_allotted_units(spark):
    observed = spark.createDataFrame([(5, D(2024, 3, 1), 10.0), (5, D(2024, 3, 4), 20.0)], "amfi_code long, date date, nav double")
    rows = [
        (1, 1, 5, D(2024, 3, 2), "SIP", 100.0, 10.05),  # Saturday: Friday's NAV
        (2, 1, 5, D(2024, 3, 3), "SIP", 100.0, 10.2),
        (3, 1, 5, D(2024, 3, 4), "Redemption", 100.0, 10.0),
        (4, 1, 5, D(2024, 3, 4), "SIP", 100.0, None),
        (5, 1, 5, D(2024, 2, 29), "SIP", 100.0, None),
        (6, 1, 5, D(2024, 3, 5), "SIP", 100.0, 5.0),
        (7, 1, 6, D(2024, 3, 4), "SIP", 100.0, 5.0),
        (8, 1, 5, None, "SIP", 100.0, 5.0),
        (9, 1, 5, D(2024, 3, 4), "SIP", 100.0, float("nan")),
    ]
    found = {r.transaction_id: (r.problem, r.expected_units) for r in unit_allotment_audit(spark.createDataFrame(rows, TXN), observed).collect()}
    assert found == {
        2: ("mismatch", 10.0), 3: ("mismatch", 5.0), 4: ("missing_units", 5.0), 5: ("no_nav", None), 6: ("no_nav", None), 7: ("no_nav", None), 9: ("missing_units", 5.0),
    }


def test_own_benchmark(spark):
    nav = [(f, d, v) for f in (1, 2, 3, 4) for d, v in [(D(2023, 12, 28), 10.0), (D(2024, 1, 5), 11.0), (D(2024, 6, 3), 12.0)]]
    closes = [("A", D(2023, 12, 27), 100.0), ("A", D(2024, 2, 1), 150.0), ("B", D(2024, 1, 2), 100.0)]
    master = [(1, "A"), (1, "A"), (2, "B"), (3, None), (4, "unknown"), (5, "A")]
    found = yearly_returns_vs_benchmark(
        spark.createDataFrame(nav, "amfi_code long, date date, nav double"),
        spark.createDataFrame(closes, "index_name string, date date, close_value double"),
        spark.createDataFrame(master, "amfi_code long, benchmark string"),
        D(2024, 6, 3),
    )
    found = {(r.amfi_code, r.year): (r.start_date, r.end_date, r.fund_return, r.benchmark_return) for r in found.collect()}
    assert len(found) == 8
    # The NAV of 28 December still holds on the 31st.
    assert found[1, 2023] == (D(2023, 12, 28), D(2023, 12, 31), 0.0, 0.0)
    assert found[1, 2024] == (D(2023, 12, 31), D(2024, 6, 3), pytest.approx(0.2), pytest.approx(0.5))
    assert [found[f, 2024][3] for f in (2, 3, 4)] == [None] * 3


def test_value_at_risk_backtest_matches_sorting_every_window(spark):
    rng = np.random.default_rng(6)
    series = {1: rng.normal(0, 0.01, 900), 2: np.zeros(500), 3: rng.normal(0, 0.01, 365), 4: np.round(rng.normal(0, 0.01, 366), 2)}
    rows = [(f, D(2020, 1, 1) + dt.timedelta(k), float(v)) for f, own in series.items() for k, v in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(int(f), d, float(v)) for f, d, v in rows] + [(1, D(2019, 12, 31), None)], "amfi_code long, date date, daily_return double")
    found = {r.amfi_code: r for r in var_backtest(table).collect()}
    assert set(found) == {1, 2, 4}
    for fund, row in found.items():
        own = series[fund]
        excess = np.array([np.percentile(own[k - 365 : k], 5) - own[k] for k in range(365, len(own))])
        breaches = excess[excess > 1e-12]
        assert (row.days_tested, row.breaches) == (len(excess), len(breaches))
        assert row.breach_rate == len(breaches) / len(excess)
        assert row.mean_excess_loss == (pytest.approx(breaches.mean()) if len(breaches) else None)


@pytest.fixture(scope="module")
def pool(spark):
    """Six equity funds, best score first, and one debt fund."""
    master = [(k, "Equity", 1.0) for k in range(1, 7)] + [(9, "Debt", 0.5)]
    scores = [(k, f"fund {k}", 100.0 - k) for k in range(1, 7)] + [(9, "fund 9", 50.0)]
    return (
        spark.createDataFrame(master + master[:2], "amfi_code long, category string, expense_ratio_pct double"),
        spark.createDataFrame(scores, "amfi_code long, scheme_name string, composite_score double"),
    )


def test_recommendations_leave_out_what_is_held(spark, pool):
    nav = spark.createDataFrame([(k, 10.0) for k in (1, 2, 3, 4, 5, 6, 9, 77)], "amfi_code long, latest_nav double")
    held = [(1, 1, 5.0), (1, 2, 5.0), (1, 4, 1.0), (1, 9, 4.0), (2, 9, 1.0), (3, 77, 9.0), (4, 1, 1.0), (4, 3, 0.0), (5, 77, 9.0), (5, 6, 1.0)]
    positions = spark.createDataFrame(held + [(6, k, 1.0) for k in range(1, 6)], "investor_id long, amfi_code long, net_units double")
    found = defaultdict(list)
    for r in sorted(recommend_to_investors(positions, nav, *pool).collect(), key=lambda r: (r.investor_id, r.position)):
        found[r.investor_id].append((r.position, r.target_amfi_code, r.amfi_code))
    # Investor 1 holds the best two; the only debt fund has no peers; fund 77 is not scored; an empty position is not held.
    assert found == {
        1: [(1, 1, 3), (2, 1, 5), (3, 1, 6)],
        4: [(1, 1, 2), (2, 1, 3), (3, 1, 4)],
        5: [(1, 6, 1), (2, 6, 2), (3, 6, 3)],
        6: [(1, 1, 6)],
    }


def test_peers_of_chosen_funds(spark, pool):
    wanted = spark.createDataFrame([(2,), (2,), (9,), (404,)], "amfi_code long")
    found = [(r.target_amfi_code, r.peer_rank, r.amfi_code) for r in recommend_peers(*pool, targets=wanted).collect()]
    assert sorted(found) == [(2, 1, 1), (2, 2, 3), (2, 3, 4)]


def test_asset_walk_of_one_fund(spark):
    nav = [(5, D(2024, 2, 1), 10.0), (5, D(2024, 2, 29), 11.0), (5, D(2024, 3, 31), 12.0), (5, D(2024, 4, 2), 10.0), (6, D(2024, 4, 2), 1.0)]
    rows = [
        (1, 1, 5, D(2023, 12, 1), "SIP", 90.0, 10.0),  # before the first NAV
        (2, 1, 5, D(2024, 2, 3), "Lumpsum", 50.0, 5.0),
        (3, 1, 5, D(2024, 2, 3), "SIP", 70.0, None),
        (4, 1, 5, D(2024, 4, 1), "Redemption", 40.0, 4.0),
        (5, 1, 5, None, "SIP", 70.0, 7.0),
    ]
    found = fund_asset_walk(spark.createDataFrame(rows, TXN), spark.createDataFrame(nav, "amfi_code long, date_key date, nav double"))
    assert sorted(tuple(r) for r in found.where("amfi_code = 5").collect()) == [
        (5, "2024-02", None, 50.0, 70.0, None, 165.0),
        (5, "2024-03", 165.0, 0.0, 0.0, 15.0, 180.0),
        (5, "2024-04", 180.0, -40.0, 0.0, -30.0, 110.0),
    ]
    assert [tuple(r)[2:] for r in found.where("amfi_code = 6").collect()] == [(None, 0.0, 0.0, None, 0.0)]
