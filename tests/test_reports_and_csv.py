"""Texts that survive CSV, loads of all feeds from CSV, and the written findings report."""

import datetime as dt
import os
import tempfile

import pytest

from fundlens.operators.cleaning import normalize_columns
from fundlens.operators.findings import findings_markdown, winner
from fundlens.plans.csv_load import FEEDS, load_feeds
from fundlens.plans.incremental import load_new_transactions
from fundlens.plans.trends import market_findings_report
from fundlens.sources.reports import replace_text_file
from fundlens.sources.schemas import RAW_TABLES
from fundlens.sources.tables import write_csv_report

# Made-up texts with everything that CSV gives a meaning to.
TEXTS = [None, "", " ", "  a ", "\n", "\r\nx", "a\rb", '"', '""', 'a "b", c', ",", "\\", '\\"', "\t", "NULL", "\\N", "é–😀", '"\r\n"']


def folder():
    return tempfile.mkdtemp(prefix="reports-")


def test_csv_keeps_every_text(spark):
    rows = [(k, a, b) for k, a in enumerate(TEXTS) for b in TEXTS]
    back = write_csv_report(spark.createDataFrame(rows, "k int, a string, b string"), f"{folder()}/report")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def quoted(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def write_feed(path, headers, rows):
    os.makedirs(path)
    with open(f"{path}/part.csv", "w", newline="") as file:
        file.write("\n".join(",".join(map(quoted, r)) for r in [headers, *rows]) + "\n")


def test_all_feeds_load_from_csv(spark):
    source, out = folder(), folder()
    name, state = ' Growth, "A"\nPlan ', " Goa\n"
    # Made-up exports: other spellings and orders of headers, quotes, line breaks and outer blanks.
    write_feed(f"{source}/fund_master", [" Scheme_Name ", "AMFI", "fund_house", "Category", "risk_category"], [[name, 5, " H ", "Equity", None]] * 2)
    write_feed(f"{source}/nav_history", ["Nav", "DATE_KEY ", "scheme_code"], [[10.5, "2024-03-01", 5], ["NaN", "2024-03-02", 5], [11.0, "2024-03-04", 5]])
    txns = [[1, 7, 5, "01-03-2024", "sip", "100.5", 9.5, state, "yes"], [2, 7, 5, "2024-03-02", "sell", "junk", 9.5, state, "yes"]]
    write_feed(f"{source}/investor_transactions", ["transaction_id", "investor_id", "amfi_code", "transaction_date", "transaction_type", " AMT", "units", "State", "kyc_status"], txns)
    write_feed(f"{source}/scheme_performance", ["amfi_code", "as_of", "return_1yr_pct", "expense_ratio_pct", "scheme_name"], [[5, "2026-01-31", "7.5", 3.0, name], [5, "2026-02-28", "N/A", 1.0, name]])
    first = sorted(map(tuple, load_feeds(spark, source, out).collect()))
    read = lambda table: [tuple(r) for r in spark.read.parquet(f"{out}/{table}").select(*dict(FEEDS.values())[table]).collect()]
    assert read("dim_fund") == [(5, " H ", name, "Equity", None, None, None)]
    assert sorted(read("fact_nav")) == [(5, dt.date(2024, 3, d), v) for d, v in [(1, 10.5), (2, 10.5), (3, 10.5), (4, 11.0)]]
    assert read("fact_transactions") == [(1, 7, 5, dt.date(2024, 3, 1), "SIP", 100.5, 9.5, state, "Yes")]
    assert read("fact_performance") == [(5, 0.0, 0.0, 0.0, 1.0, 0)]
    assert ("fact_nav", "nav", 4, 4, 2) in first and ("dim_fund", "risk_grade", 1, 0, 0) in first
    assert sorted(map(tuple, load_feeds(spark, source, out).collect())) == first


def test_synonyms_in_one_file_are_merged(spark):
    table = spark.createDataFrame([(None, "2", "x"), ("3", "4", "y"), (None, None, "z")], "`Amt ` string, AMOUNT_INR string, note string")
    found = normalize_columns(table)
    assert found.columns == ["amount", "note"] and [r.amount for r in found.collect()] == ["2", "3", None]
    both = normalize_columns(spark.createDataFrame([("1", "2")], "amt string, amount string"))
    assert [tuple(r) for r in both.collect()] == [("2",)]


def test_an_empty_first_feed_gives_an_empty_table(spark):
    nothing = spark.createDataFrame([], RAW_TABLES["investor_transactions"])
    path = f"{folder()}/fact"
    assert load_new_transactions(spark, nothing, path).isEmpty() and load_new_transactions(spark, nothing, path).isEmpty()


def test_ties_go_to_the_first_subject(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 2), (None, 9), ("c", None), ("B", 2)], "s string, v long")
    assert [tuple(r) for r in winner("x", rows, "s", "v").collect()] == [("x", "B", 2.0)]
    assert [tuple(r) for r in winner("x", rows.limit(0), "s", "v").collect()] == [("x", None, None)]


def test_the_report_is_replaced(spark, odd_dir):
    path = f"{folder()}/findings.md"
    replace_text_file(spark, path, "an older report")
    findings = market_findings_report(spark, odd_dir, path).collect()
    with open(path, encoding="utf-8") as file:
        text = file.read()
    assert text == findings_markdown(findings) and text.count("\n## ") == 10 and "No data" not in text
    assert [name for name in os.listdir(os.path.dirname(path)) if not name.endswith(".crc")] == ["findings.md"]
    with pytest.raises(Exception, match="."):
        replace_text_file(spark, f"{path}/below/a/file.md", "x")
