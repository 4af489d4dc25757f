"""Invariants that must hold on any input, and independence from layout."""

import pytest
from pyspark.sql import functions as F

from fundlens.plans import investors, performance, portfolio
from fundlens.operators import cleaning


def test_cvar_never_above_var(spark, odd_dir):
    rows = performance.var_cvar_report(spark, odd_dir).collect()
    assert rows and all(r.cvar_95 <= r.var_95 for r in rows)


def test_drawdown_bounds(spark, odd_dir):
    out = performance.drawdown_series(spark, odd_dir).agg(F.min("drawdown"), F.max("drawdown")).first()
    assert out[0] > -1 and out[1] == 0


def test_scores_in_range(spark, odd_dir):
    scores = [r.composite_score for r in performance.scorecard(spark, odd_dir).collect()]
    assert all(s is None or 0 < s <= 100 for s in scores)


def test_rebased_series_start_at_100(spark, odd_dir):
    df = performance.top_funds_rebased_vs_index(spark, odd_dir)
    firsts = df.groupBy("series").agg(F.min_by("rebased", "date").alias("first")).collect()
    assert firsts and all(r.first == pytest.approx(100.0) for r in firsts)


def test_shares_add_up(spark, odd_dir):
    per_date = portfolio.sector_allocation(spark, odd_dir).groupBy("portfolio_date").agg(F.sum("share_pct").alias("s"))
    assert all(r.s == pytest.approx(100.0) for r in per_date.collect())
    mix = investors.age_group_mix(spark, odd_dir).agg(F.sum("share_pct")).first()[0]
    assert mix == pytest.approx(100.0)


def test_cleaning_ignores_row_order_and_partitioning(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/nav_history.parquet")
    a = cleaning.clean_nav_history(raw)
    b = cleaning.clean_nav_history(raw.repartition(7).orderBy(F.rand(3)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(performance.fund_metrics(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(performance.fund_metrics(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == pytest.approx(y, rel=1e-9) if isinstance(x, float) else x == y
