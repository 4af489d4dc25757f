"""The mix of indices whose returns come closest to those of a fund."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_mix(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the indices and the variance they leave, from the covariance of (fund, indices).

    Weights are at least 0 and add up to 1.  Each step moves weight between the
    two indices where that helps most.  The variance lies above the least
    possible one by no more than the gap between the weighted slope and the
    smallest one, and the search ends when that gap is negligible.
    """
    own, among = covariance[0, 1:], covariance[1:, 1:]
    weights = np.zeros(len(own))
    weights[np.argmin(np.diag(among) - 2 * own)] = 1.0
    while True:
        mix = np.concatenate(([1.0], -weights))
        variance = float(mix @ covariance @ mix)
        slope = 2 * (among @ weights - own)
        to, source = int(np.argmin(slope)), int(np.argmax(np.where(weights > 0, slope, -np.inf)))
        if not weights @ slope - slope[to] > max(1e-6 * variance, 1e-14):
            return weights, max(variance, 0.0)
        bend = 2 * (among[to, to] + among[source, source] - 2 * among[to, source])
        move = min(weights[source], (slope[source] - slope[to]) / bend) if bend > 0 else weights[source]
        weights[to] += move
        weights[source] -= move


def index_mix(fund_returns: DataFrame, index_returns: DataFrame, master: DataFrame, min_days: int = 10) -> DataFrame:
    """For every fund, the weight of each index in the mix it behaves like.

    Only dates on which the fund and every index have a return count.  A
    fund's returns are bounded by the calendar, so they fit one task.
    ``explained`` is the share of the fund's variance that the mix accounts
    for, ``stated`` whether the master names that index as the benchmark.
    """
    names = sorted(r[0] for r in index_returns.select("index_name").distinct().collect())  # a handful of indices
    of_index = [F.max(F.when(F.col("index_name") == name, F.col("daily_return"))) for name in names]
    complete = (F.size("indices") > 0) & F.forall("indices", lambda r: r.isNotNull())
    dates = index_returns.groupBy("date").agg(F.array(*of_index).cast("array<double>").alias("indices")).where(complete)

    def fit(key: tuple, fund: pd.DataFrame) -> pd.DataFrame:
        if len(fund) < min_days:
            return pd.DataFrame(columns=["amfi_code", "index_name", "weight", "explained"])
        own = fund["daily_return"].to_numpy()
        weights, left = closest_mix(np.cov(np.column_stack([own, np.stack(fund["indices"])]), rowvar=False, bias=True))
        explained = None if np.ptp(own) == 0 else 1 - left / own.var()
        return pd.DataFrame({"amfi_code": key[0], "index_name": names, "weight": weights, "explained": explained})

    # One row per index date, bounded by the calendar: safe to broadcast.
    rows = fund_returns.where("daily_return is not null").join(F.broadcast(dates), "date").select("amfi_code", "daily_return", "indices")
    mixes = rows.groupBy("amfi_code").applyInPandas(fit, "amfi_code long, index_name string, weight double, explained double")
    stated = master.select("amfi_code", "benchmark").distinct()
    return mixes.join(stated, "amfi_code", "left").select(
        "amfi_code", "index_name", "weight", "explained", F.coalesce(F.col("benchmark") == F.col("index_name"), F.lit(False)).alias("stated")
    )
