"""Loads into stored tables: CSV files, fetched NAVs, and queries over a stored warehouse."""

import datetime as dt
import os
import tempfile

import pytest

from fundlens.operators.quality import profile_table
from fundlens.plans import warehouse
from fundlens.plans.csv_load import load_csv

D = dt.date
NAV = "amfi_code bigint, date date, nav double"
QUERIES = [
    "top_funds_by_aum",
    "monthly_avg_nav",
    "yearly_sip_totals",
    "state_totals",
    "low_expense_funds",
    "risk_grade_exposure",
    "kyc_unverified_transactions",
    "top_funds_by_5y_return",
    "redemption_outflows",
    "category_scheme_counts",
]


def _folder():
    return tempfile.mkdtemp(prefix="warehouse-")


def _rounded(df):
    return sorted(repr([f"{v:.6g}" if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    folder = _folder()
    first = warehouse.warehouse_full_refresh(spark, odd_dir, folder).collect()
    again = warehouse.warehouse_full_refresh(spark, odd_dir, folder).collect()
    assert sorted(first) == sorted(again)  # the second refresh replaces the first
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_stored_warehouse_answers_like_the_sources(spark, odd_dir, stored, name):
    job = getattr(warehouse, name)
    found = job(spark, "/no/source/is/read", stored)
    assert found.columns == job(spark, odd_dir).columns
    assert _rounded(found) == _rounded(job(spark, odd_dir))


def test_csv_transactions_are_loaded_and_queried(spark):
    folder = _folder()
    # Made-up export: padded headers, an extra column, a repeated line and values that do not fit.
    with open(f"{folder}/export.csv", "w") as fh:
        fh.write(
            " Transaction_ID ,AMFI,Amt,Transaction_Date,transaction_type,KYC_Status,State,Note\n"
            "1,100,250.5,03-04-2024,sip,verified,Goa,x\n"
            "1,100,250.5,03-04-2024,sip,verified,Goa,x\n"
            "2,100,-5,2024-04-04,sell,no,Goa,x\n"
            "3,abc,40,2024-04-05,sell,no,Goa,x\n"
            "4,100,1.5d,2024-04-05,sell,no,Goa,x\n"
        )
    table = load_csv(spark, f"{folder}/export.csv", "fact_transactions", folder)
    assert sorted(tuple(r) for r in table.collect()) == [
        (1, None, 100, D(2024, 4, 3), "SIP", 250.5, None, "Goa", "Yes"),
        (3, None, None, D(2024, 4, 5), "Redemption", 40.0, None, "Goa", "No"),
    ]
    totals = warehouse.state_totals(spark, "/no/source/is/read", folder)
    assert [tuple(r) for r in totals.collect()] == [("Goa", 290.5, 2)]


def test_csv_navs_get_the_ids_of_the_full_refresh(spark):
    folder = _folder()
    with open(f"{folder}/nav.csv", "w") as fh:
        fh.write("Scheme_Code,Date,NAV\n100,1970-01-03,10.5\n100,1970-01-04,\n")
    table = load_csv(spark, f"{folder}/nav.csv", "fact_nav", folder)
    assert [tuple(r) for r in table.collect()] == [(10000002, 100, D(1970, 1, 3), 10.5)]
    load_csv(spark, f"{folder}/nav.csv", "fact_nav", folder, mode="append")
    assert spark.read.parquet(f"{folder}/fact_nav").count() == 2


def _files(path):
    return {name: set(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("year=")}


def test_profile_tells_nulls_apart_by_column(spark):
    nan = float("nan")
    rows = [(None, 1.0), (1.0, None), (1.0, None), (nan, 0.0), (nan, -0.0), (None, None)]
    found = profile_table(spark.createDataFrame(rows, "a double, b double"), "t").orderBy("column_name").collect()
    assert [tuple(r) for r in found] == [("t", "a", "double", 6, 2, 2, 2), ("t", "b", "double", 6, 2, 3, 2)]
    empty = profile_table(spark.createDataFrame([], "a double"), "t").collect()
    assert [tuple(r) for r in empty] == [("t", "a", "double", 0, 1, 0, 0)]
