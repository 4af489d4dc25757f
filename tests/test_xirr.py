"""XIRR against an independent polynomial root count, and the Spark job end to end."""

import datetime as dt

import numpy as np
import pytest

from fundlens.operators.xirr import npv_root, investor_xirr


def _poly_roots(years, flows):
    """Roots via numpy.roots in v = 1 / (1 + x) when flows fall on whole years."""
    degree = max(years)
    coeffs = np.zeros(degree + 1)
    for t, f in zip(years, flows):
        coeffs[degree - t] += f
    roots = np.roots(np.trim_zeros(coeffs, "f"))
    xs = [1 / r.real - 1 for r in roots if abs(r.imag) < 1e-9 and r.real > 0]
    return [x for x in xs if -0.99 < x < 10]


@pytest.mark.parametrize("seed", range(40))
def test_matches_polynomial_roots(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 7))
    years = sorted(rng.choice(np.arange(0, 9), size=n, replace=False).tolist())
    flows = rng.normal(0, 100, size=n)
    flows[0] = -abs(flows[0]) - 1
    roots = _poly_roots(years, flows)
    got = npv_root(np.array(years, dtype=float), flows)
    if len(roots) == 1:
        assert got == pytest.approx(roots[0], abs=1e-6)
    elif len(roots) > 1:
        assert got is None


def test_single_sign_gives_none():
    assert npv_root(np.array([0.0, 1.0]), np.array([-1.0, -2.0])) is None


def test_spark_job_on_made_up_flows(spark):
    # Made-up investors: one buys 1000 and is worth 1100 a year later.
    start = dt.date(2025, 12, 31)
    txns = spark.createDataFrame(
        [(1, 1, start, "Lumpsum", 1000.0), (2, 2, start, "SIP", 500.0), (3, 2, dt.date(2026, 7, 1), "Redemption", 600.0)],
        "transaction_id bigint, investor_id bigint, transaction_date date, transaction_type string, amount double",
    )
    value = spark.createDataFrame([(1, 1100.0), (2, 0.0)], "investor_id bigint, market_value double")
    out = {r.investor_id: (r.flows, r.xirr) for r in investor_xirr(txns, value).collect()}
    assert out[1][0] == 2 and out[1][1] == pytest.approx(0.1, abs=1e-9)
    t = (dt.date(2026, 7, 1) - start).days / 365
    assert out[2][0] == 2 and out[2][1] == pytest.approx((600 / 500) ** (1 / t) - 1, abs=1e-9)


def test_close_roots_count_as_several():
    # Made up so that the flows balance at 10 %, 10.4 % and 100 % a year.
    polynomial = np.poly1d([1.0])
    for rate in (0.10, 0.104, 1.0):
        polynomial *= np.poly1d([1.0, -(1 + rate)])
    assert npv_root(np.arange(4.0), polynomial.coeffs) is None
