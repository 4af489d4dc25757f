"""XIRR of every investor against a brute-force recomputation in pandas."""

import numpy as np
import pandas as pd
import pytest

from fundlens.operators.xirr import npv_root
from fundlens.plans import investors
from fundlens.plans.inputs import transactions


def _brute_root(t, f):
    """Scan 1 + x on a dense log grid, count sign changes, refine by bisection."""
    if not ((f > 0).any() and (f < 0).any()):
        return None
    xs = np.expm1(np.linspace(np.log(0.01), np.log(11.0), 20001)[1:-1])
    npv = ((1 + xs)[:, None] ** (-t[None, :])) @ f
    sign = np.sign(npv)
    idx = np.nonzero(sign[1:] * sign[:-1] < 0)[0]
    if len(idx) != 1 or (sign == 0).any():
        return None
    a, b = xs[idx[0]], xs[idx[0] + 1]
    fa = (f * (1 + a) ** (-t)).sum()
    for _ in range(100):
        m = (a + b) / 2
        fm = (f * (1 + m) ** (-t)).sum()
        if np.sign(fm) == np.sign(fa):
            a, fa = m, fm
        else:
            b = m
    return (a + b) / 2


def test_xirr_matches_brute_force(spark, odd_dir):
    tx = transactions(spark, odd_dir).where("transaction_date IS NOT NULL").select(
        "investor_id", "transaction_date", "transaction_type", "amount"
    ).toPandas()
    value = investors.investor_portfolio_value(spark, odd_dir).select("investor_id", "market_value").toPandas()
    got = {r.investor_id: (r.flows, r.xirr) for r in investors.investor_xirr(spark, odd_dir).collect()}
    tx["flow"] = np.where(tx["transaction_type"] == "Redemption", tx["amount"], -tx["amount"])
    tx["day"] = pd.to_datetime(tx["transaction_date"])
    end = pd.Timestamp("2026-12-31")
    mv = dict(zip(value["investor_id"], value["market_value"]))
    checked = 0
    for inv, g in tx.groupby("investor_id"):
        days, flows = list(g["day"]), list(g["flow"])
        if mv.get(inv, 0) > 0:
            days.append(end)
            flows.append(mv[inv])
        assert got[inv][0] == len(flows)
        start = min(days)
        t = np.array([(d - start).days / 365 for d in days])
        expected = _brute_root(t, np.array(flows))
        if expected is None:
            continue
        checked += 1
        assert got[inv][1] == pytest.approx(expected, abs=1e-6)
    assert set(got) == set(tx["investor_id"])
    assert checked > 100


def test_many_changes_of_sign():
    """Flows that alternate every week for 21 years; the last one decides the return."""
    times = np.arange(1101) * 7 / 365
    flows = np.where(np.arange(1101) % 2 == 0, -100.0, 100.1)
    flows[-1] = 150.0
    expected = _brute_root(times, flows)
    assert expected is not None and npv_root(times, flows) == pytest.approx(expected, abs=1e-6)
