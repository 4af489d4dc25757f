"""Load exported CSV files into the warehouse tables.

Exports differ in their headers, column order and extra columns.  A load
normalises the headers, maps the values, keeps the columns of the target table
and writes them where the warehouse queries read them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.text import normalize_kyc, normalize_txn_type, parse_dates, parse_plain_decimal
from fundlens.operators import warehouse as wh
from fundlens.operators.cleaning import (
    COLUMN_ALIASES,
    clean_nav_history,
    clean_scheme_performance,
    clean_transactions,
    conform_to_schema,
    dedupe_long_table,
    dedupe_rows,
    normalize_columns,
)
from fundlens.sources.schemas import RAW_TABLES
from fundlens.sources.tables import read_csv_dataset, write_table

#: Columns of each table that files can be loaded into.
TABLES = {
    "dim_fund": "amfi_code bigint, fund_house string, scheme_name string, category string, sub_category string, risk_grade string, plan string",
    "fact_nav": "nav_id bigint, amfi_code bigint, date_key date, nav double",
    "fact_transactions": "transaction_id bigint, investor_id bigint, amfi_code bigint, transaction_date date, "
    "transaction_type string, amount double, units double, state string, kyc_status string",
    "fact_aum": "aum_id bigint, amfi_code bigint, date_key date, aum_amount double",
}
#: Columns without which a row is not loaded.
REQUIRED = {
    "dim_fund": ["amfi_code", "fund_house", "scheme_name"],
    "fact_nav": ["nav"],
    "fact_transactions": ["amount"],
    "fact_aum": ["aum_amount"],
}
#: How text becomes a value, where a plain cast is not enough.
READ_AS = {
    "date_key": parse_dates,
    "transaction_date": parse_dates,
    "transaction_type": normalize_txn_type,
    "kyc_status": normalize_kyc,
    "amount": parse_plain_decimal,
}


def load_csv(
    spark: SparkSession,
    csv_path: str,
    table: str,
    warehouse_dir: str,
    aliases: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Load a CSV file or folder into ``table`` of the warehouse; return the table.

    ``aliases`` maps further headers (lower case) to columns.  Columns that the
    file lacks are NULL, values that do not fit are NULL, repeated lines load
    once, and transactions need a positive amount.  ``nav_id`` and ``aum_id``
    follow from fund and date.  The mode ``append`` adds to the rows already there.
    """
    rows = normalize_columns(read_csv_dataset(spark, csv_path, infer=False), aliases)
    rows = dedupe_long_table(rows, *rows.columns)
    rows = rows.withColumns({c: read(F.col(c)) for c, read in READ_AS.items() if c in rows.columns})
    rows = conform_to_schema(rows, T.StructType.fromDDL(TABLES[table]), REQUIRED[table])
    if table == "fact_transactions":
        rows = rows.where(F.col("amount") > 0)
    for key in {"nav_id", "aum_id"} & set(rows.columns):
        rows = rows.withColumn(key, wh.day_key_id(F.col("amfi_code"), F.col("date_key")))
    return write_table(rows, f"{warehouse_dir.rstrip('/')}/{table}", mode=mode)


#: Warehouse table made from each feed, and its columns besides the ids that follow from them.
FEEDS = {
    "fund_master": ("dim_fund", ["amfi_code", "fund_house", "scheme_name", "category", "sub_category", "risk_grade", "plan"]),
    "nav_history": ("fact_nav", ["amfi_code", "date_key", "nav"]),
    "investor_transactions": (
        "fact_transactions",
        ["transaction_id", "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount", "units", "state", "kyc_status"],
    ),
    "scheme_performance": (
        "fact_performance",
        ["amfi_code", "return_1y", "return_3y", "return_5y", "expense_ratio", "expense_ratio_anomaly"],
    ),
}


def read_feed(spark: SparkSession, csv_path: str, feed: str) -> DataFrame:
    """A CSV export of a raw feed, with the feed's own columns and types, however its headers are spelt.

    Columns that the file lacks and values that do not fit are NULL.
    """
    rows = normalize_columns(read_csv_dataset(spark, csv_path, infer=False))
    schema = RAW_TABLES[feed]
    named = T.StructType([T.StructField(COLUMN_ALIASES.get(field.name, field.name), field.dataType) for field in schema])
    return conform_to_schema(rows, named, []).toDF(*schema.names)


def column_fill(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows, filled values and distinct values of each column."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_values"), F.count_distinct(c).alias("distinct_values")) for c in columns]
    found = table.agg(F.count(F.lit(1)).alias("rows_loaded"), F.array(*counts).alias("of"))
    return found.select(F.lit(name).alias("table_name"), "rows_loaded", F.inline("of")).select(
        "table_name", "column_name", "rows_loaded", "filled_values", "distinct_values"
    )


def load_feeds(spark: SparkSession, csv_dir: str, warehouse_dir: str) -> DataFrame:
    """Load CSV exports of the four main feeds into the warehouse; return how full each column is.

    Each feed is read from ``<csv_dir>/<feed>``, cleaned like the Parquet feeds
    and replaces its table, so that loading the same files again changes
    nothing.  NAVs are checked and filled to every calendar day.
    """
    build = {
        "fund_master": lambda rows: wh.dim_fund(dedupe_rows(rows)),
        "nav_history": lambda rows: wh.fact_nav(clean_nav_history(rows)),
        "investor_transactions": lambda rows: wh.fact_transactions(clean_transactions(rows)),
        "scheme_performance": lambda rows: wh.fact_performance(clean_scheme_performance(rows)),
    }
    filled = []
    for feed, (table, columns) in FEEDS.items():
        rows = build[feed](read_feed(spark, f"{csv_dir.rstrip('/')}/{feed}", feed))
        filled.append(column_fill(write_table(rows, f"{warehouse_dir.rstrip('/')}/{table}"), table, columns))
    return reduce(DataFrame.unionByName, filled)
