"""CSV sources, header normalisation, schema conforming and the calendar."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from fundlens.operators.cleaning import conform_to_schema, normalize_columns
from fundlens.sources.calendar import build_date_dim
from fundlens.sources.tables import read_csv_dataset, write_csv_report

FACT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("kyc_status", T.StringType()),
    ]
)


def test_csv_headers_are_normalised_and_conformed(spark):
    # Made-up export with padded, mixed-case headers and an extra column.
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "txns.csv")
    with open(path, "w") as fh:
        fh.write(" Transaction_ID ,AMFI,Amount_INR,Extra\n1,100001,250.5,x\n2,100002,,y\n3,,99,z\n")
    raw = read_csv_dataset(spark, path)
    norm = normalize_columns(raw)
    assert norm.columns == ["transaction_id", "amfi_code", "amount", "extra"]
    loaded = conform_to_schema(norm, FACT, required=["amfi_code", "amount"])
    assert loaded.columns == [f.name for f in FACT.fields]
    assert [tuple(r) for r in loaded.orderBy("transaction_id").collect()] == [(1, 100001, 250.5, None)]


def test_csv_report_round_trip(spark):
    df = spark.createDataFrame([(1, "a, b", 0.5), (2, None, None)], "id bigint, name string, v double")
    back = write_csv_report(df, os.path.join(tempfile.mkdtemp(prefix="rep-"), "r"))
    assert sorted(back.collect()) == sorted(df.collect())
    again = write_csv_report(df.limit(1), os.path.join(os.path.dirname(back.inputFiles()[0]), ""))
    assert again.count() == 1


def test_date_dimension(spark):
    dim = build_date_dim(spark)
    assert dim.count() == 2557
    first = dim.orderBy("date_key").first()
    assert (first.date_key, first.month_name, first.day_of_week, first.quarter) == (
        dt.date(2020, 1, 1), "January", "Wednesday", 1
    )


def test_long_reports_are_split_into_several_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("fundlens.sources.tables.ROWS_A_CSV_FILE", 4)
    back = write_csv_report(spark.range(10).coalesce(1), f"{tmp_path}/report")
    assert len(back.inputFiles()) == 3 and sorted(r.id for r in back.collect()) == list(range(10))
