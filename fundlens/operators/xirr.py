"""Money-weighted annual return (XIRR) of every investor.

Spark builds each investor's dated cash flows: flows are summed per
investor and day first, so an investor's list is bounded by the number of
calendar days however many transactions they have.  A vectorised pandas UDF
then solves ``sum(flow * (1 + x) ** -t) = 0`` for each list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUATION_DATE = "2026-12-31"
RATE_LOW = -0.99
RATE_HIGH = 10.0
STEPS = 60  # halvings of an interval of logarithmic rates; beyond double precision


def _changes(flows: np.ndarray) -> np.ndarray:
    """Places after which the sign of the flows changes (no flow is 0)."""
    return np.flatnonzero(np.sign(flows[1:]) != np.sign(flows[:-1]))


def _roots(times: np.ndarray, flows: np.ndarray, lo: float, hi: float) -> list[float]:
    """All u in (lo, hi) where the sum of ``flows * exp(-u * times)`` is 0.

    Scaled by ``exp(u * t)`` for a time t between two flows of opposite sign,
    the sum has the same roots, and its slope has one change of sign less.  The
    roots of that slope are the turning points; between them lies at most one
    root each.  So slopes are taken until none changes its sign, and roots are
    found from the last slope back to the sum itself.
    """
    slopes = []
    while True:
        keep = flows != 0
        times, flows = times[keep], flows[keep]
        changes = _changes(flows)
        if not len(changes):
            break
        shifted = times - (times[changes[0]] + times[changes[0] + 1]) / 2
        slopes.append((shifted, flows))
        flows = -shifted * flows
        flows = flows / np.abs(flows).max()
    found: list[float] = []
    for shifted, flows in reversed(slopes):
        value = lambda u: float(np.exp(-u * shifted) @ flows)
        turns = [lo, *found, hi]
        values = [value(u) for u in turns]
        found = [u for u, v in zip(turns[1:-1], values[1:-1]) if v == 0]
        for a, b, at_a, at_b in zip(turns, turns[1:], values, values[1:]):
            if at_a * at_b < 0:
                for _ in range(STEPS):
                    middle = (a + b) / 2
                    a, b = (middle, b) if value(middle) * at_a > 0 else (a, middle)
                found.append((a + b) / 2)
        found.sort()
    return found


def npv_root(times: np.ndarray, flows: np.ndarray, lo: float = RATE_LOW, hi: float = RATE_HIGH) -> float | None:
    """The unique rate in (lo, hi) where the discounted flows sum to zero, else None."""
    found = _roots(times, flows, np.log1p(lo), np.log1p(hi))
    return float(np.expm1(found[0])) if len(found) == 1 else None


def _single_roots(times: list[np.ndarray], flows: list[np.ndarray]) -> np.ndarray:
    """Rates of many flow lists at once, each changing its sign once; NaN where there is none."""
    sizes = np.array([len(t) for t in times])
    starts, owner = np.concatenate(([0], np.cumsum(sizes)[:-1])), np.repeat(np.arange(len(sizes)), sizes)
    every, amounts = np.concatenate(times), np.concatenate(flows)
    value = lambda u: np.add.reduceat(amounts * np.exp(-u[owner] * every), starts)
    lo, hi = np.full(len(sizes), np.log1p(RATE_LOW)), np.full(len(sizes), np.log1p(RATE_HIGH))
    at_lo = value(lo)
    inside = at_lo * value(hi) < 0
    for _ in range(STEPS):
        middle = (lo + hi) / 2
        left = value(middle) * at_lo > 0
        lo, hi = np.where(left, middle, lo), np.where(left, hi, middle)
    return np.where(inside, np.expm1((lo + hi) / 2), np.nan)


@F.pandas_udf(T.DoubleType())
def _solve(times: pd.Series, flows: pd.Series) -> pd.Series:
    out, simple = np.full(len(times), np.nan), []
    arrays = [(np.asarray(t, float), np.asarray(f, float)) for t, f in zip(times, flows)]
    for k, (t, f) in enumerate(arrays):
        count = len(_changes(f[f != 0]))
        if count == 1:
            simple.append(k)
        elif count:
            root = npv_root(t, f)
            out[k] = np.nan if root is None else root
    if simple:
        out[simple] = _single_roots([arrays[k][0] for k in simple], [arrays[k][1] for k in simple])
    return pd.Series(out).astype(object).where(~np.isnan(out), None)


def investor_xirr(txns: DataFrame, portfolio_value: DataFrame, valuation_date: str = VALUATION_DATE) -> DataFrame:
    """XIRR per investor with a dated row.

    Purchases are outflows (negative), redemptions inflows, and the current
    market value, when positive, is an inflow on ``valuation_date``.
    ``flows`` counts those cash flows.
    """
    dated = txns.where(F.col("transaction_date").isNotNull())
    signed = F.when(F.col("transaction_type") == "Redemption", F.col("amount")).otherwise(-F.col("amount"))
    cash = dated.select("investor_id", F.col("transaction_date").alias("day"), signed.alias("flow"))
    terminal = (
        portfolio_value.where(F.col("market_value") > 0)
        .join(dated.select("investor_id").distinct(), "investor_id", "left_semi")
        .select("investor_id", F.lit(valuation_date).cast("date").alias("day"), F.col("market_value").alias("flow"))
    )
    flows = cash.unionByName(terminal)
    per_day = flows.groupBy("investor_id", "day").agg(F.sum("flow").alias("flow"), F.count(F.lit(1)).alias("n"))
    per_investor = per_day.groupBy("investor_id").agg(
        F.sum("n").alias("flows"),
        F.min("day").alias("start"),
        F.sort_array(F.collect_list(F.struct("day", "flow"))).alias("points"),
    )
    prepared = per_investor.select(
        "investor_id",
        "flows",
        F.transform("points", lambda p: F.datediff(p["day"], F.col("start")) / 365.0).alias("times"),
        F.transform("points", lambda p: p["flow"]).alias("amounts"),
    )
    return prepared.select("investor_id", "flows", _solve("times", "amounts").alias("xirr"))
