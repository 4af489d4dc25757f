"""Plan checks: SQL-expressible jobs stay in the JVM and avoid bad plan shapes."""

import importlib

import pytest
from pyspark.sql.readwriter import DataFrameWriter

MODULES = ["quality", "warehouse", "performance", "investors", "portfolio", "trends", "payloads", "cleaning"]
PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
BAD_SHAPES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_xirr_python_runs_on_partitioned_flow_arrays(spark, odd_dir):
    from fundlens.plans.investors import investor_xirr

    plan = _plan(investor_xirr(spark, odd_dir))
    assert "ArrowEvalPython" in plan
    assert "hashpartitioning(investor_id" in plan


def test_var_backtest_python_runs_on_one_fund_at_a_time(spark, odd_dir):
    from fundlens.plans.performance import var_backtest

    plan = _plan(var_backtest(spark, odd_dir))
    # Sliding the ordered window needs Python; everything before it stays in the JVM.
    assert sum(plan.count(node) for node in PYTHON_NODES) == plan.count("FlatMapGroupsInPandas [amfi_code")
    assert "hashpartitioning(amfi_code" in plan and not any(node in plan for node in BAD_SHAPES)


def test_filters_reach_the_parquet_scan(spark, odd_dir):
    from fundlens.plans.portfolio import sector_allocation

    plan = _plan(sector_allocation(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(sector), IsNotNull(weight_pct)]" in plan


def test_repeated_rows_are_told_apart_by_all_columns(spark, odd_dir):
    from fundlens.plans.trends import aum_by_house_year

    plan = _plan(aum_by_house_year(spark, odd_dir))
    # Telling repeated rows apart takes every column of this small table.
    assert "ReadSchema: struct<date:date,fund_house:string,aum_lakh_crore:double,aum_crore:bigint,num_schemes:int>" in plan


def test_unused_columns_are_pruned_at_the_scan(spark, odd_dir):
    from fundlens.plans.investors import age_group_mix

    plan = _plan(age_group_mix(spark, odd_dir))
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "transaction_id" in line)
    assert "units" not in scan and "kyc_status" not in scan and "investor_id" not in scan


def test_fund_metrics_share_one_shuffle_by_fund(spark, odd_dir):
    from fundlens.plans.performance import fund_metrics

    plan = _plan(fund_metrics(spark, odd_dir))
    # The alignment window, running peak and metric aggregation reuse the
    # partitioning by fund: one exchange on amfi_code for the fund side.
    assert plan.count("hashpartitioning(amfi_code") <= 3


@pytest.fixture
def written(monkeypatch):
    """Plans of the transaction tables that jobs write."""
    plans = []
    write = DataFrameWriter.parquet

    def noting(writer, *args, **options):
        if "kyc_status" in writer._df.columns:
            plans.append(_plan(writer._df))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    return plans


def test_refresh_holds_no_transactions_in_a_hash_table(spark, odd_dir, written):
    from fundlens.plans.warehouse import warehouse_full_refresh

    warehouse_full_refresh(spark, odd_dir)
    assert len(written) == 2 and not any("HashAggregate" in plan for plan in written)


def test_cleaned_navs_are_sorted_once_and_not_held_in_a_hash_table(spark, odd_dir):
    from fundlens.plans.inputs import filled_nav

    plan = _plan(filled_nav(spark, odd_dir))
    assert "HashAggregate" not in plan
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_incremental_load_deals_rows_before_it_sorts_them_by_year(spark, odd_dir, written):
    from fundlens.plans.incremental import transactions_incremental_upsert

    transactions_incremental_upsert(spark, odd_dir)
    assert len(written) == 2 and all("Exchange" in plan and "HashAggregate" not in plan for plan in written)


def test_csv_load_holds_no_rows_in_a_hash_table(spark, odd_dir, tmp_path, written):
    from fundlens.plans.csv_load import load_csv
    from fundlens.sources.tables import read_raw, write_csv_report

    write_csv_report(read_raw(spark, odd_dir, "investor_transactions"), f"{tmp_path}/export")
    load_csv(spark, f"{tmp_path}/export", "fact_transactions", f"{tmp_path}/warehouse")
    assert len(written) == 1 and "HashAggregate" not in written[0]


def test_house_flows_aggregate_by_investor_once(spark, odd_dir):
    from fundlens.plans.investors import fund_house_monthly_flows

    aggregates = [line for line in _plan(fund_house_monthly_flows(spark, odd_dir)).splitlines() if "HashAggregate(" in line]
    assert sum("investor_id" in line for line in aggregates) == 2  # before and after the shuffle


def test_sector_sums_are_not_held_beside_positions(spark, odd_dir):
    from fundlens.plans.investors import investor_sector_exposure

    plan = _plan(investor_sector_exposure(spark, odd_dir))
    assert "hashpartitioning(amfi_code" in next(line for line in plan.splitlines() if "REPARTITION_BY_COL" in line)
