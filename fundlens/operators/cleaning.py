"""Cleaning operators for the raw feeds.

Each function is a lazy DataFrame transformation.  None of them collects
data; the heavy ones (calendar filling) use one shuffle by fund and no join
against a calendar table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import (
    normalize_kyc,
    normalize_txn_type,
    parse_dates,
    parse_number_or_zero,
    parse_plain_decimal,
)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def dedupe_long_table(df: DataFrame, *keys: str) -> DataFrame:
    """:func:`dedupe_rows` for a long table in which few rows repeat.

    Rows are dealt by ``keys``, which are equal in equal rows, and sorted there.
    ``distinct`` would first hold nearly every row that a task reads in a hash
    table, however much that is, and find little to drop.
    """
    same = Window.partitionBy(*df.columns).orderBy(keys[0])
    return df.repartition(*keys).withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def valid_nav(c):
    """A usable NAV: not NULL, not NaN and strictly positive."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def observed_nav(nav: DataFrame, value: str = "nav") -> DataFrame:
    """One valid NAV per fund and date, the highest where several differ.

    Rows are dealt by fund and sorted there by date, as the steps that follow a
    fund through time need them.  An aggregation by fund and date would first
    hold nearly every row that a task reads in a hash table, as few rows repeat.
    """
    highest = Window.partitionBy("amfi_code", "date").orderBy(F.col(value).desc())
    valid = nav.where(valid_nav(F.col(value))).select("amfi_code", "date", value)
    return valid.repartition("amfi_code").withColumn("_place", F.row_number().over(highest)).where("_place = 1").drop("_place")


def fill_calendar(observed: DataFrame, value: str = "nav", flag: str | None = "filled") -> DataFrame:
    """One row per fund and calendar day between its first and last date.

    Each observed row is expanded into the days up to (not including) the
    fund's next observed date, carrying its value forward.  That is a single
    shuffle by fund for the ``lead``; no calendar table is joined.  Input must
    hold one row per fund and date.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    with_next = observed.withColumn("_last_day", F.date_sub(F.lead("date").over(w), 1))
    expanded = with_next.select(
        "amfi_code",
        value,
        "date",
        F.explode(
            F.sequence(F.col("date"), F.coalesce(F.col("_last_day"), F.col("date")))
        ).alias("day"),
    )
    cols = [F.col("amfi_code"), F.col("day").alias("date"), F.col(value)]
    if flag:
        cols.append((F.col("day") != F.col("date")).alias(flag))
    return expanded.select(*cols)


def clean_nav_history(nav: DataFrame) -> DataFrame:
    """Valid NAVs filled to every calendar day, with a ``filled`` flag.

    If the input already carries a ``filled`` column (the job's own output),
    only its observed rows count, so running the job again changes nothing.
    """
    if "filled" in nav.columns:
        nav = nav.where(~F.coalesce(F.col("filled"), F.lit(False)))
    return fill_calendar(observed_nav(nav.select("amfi_code", "date", "nav")))


def calendar_returns(filled: DataFrame) -> DataFrame:
    """Daily return on a calendar-filled NAV: nav / previous day's nav - 1.

    Carried-forward days give 0; each fund's first day has no return.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    return filled.select(
        "amfi_code",
        "date",
        "nav",
        (F.col("nav") / F.lag("nav").over(w) - 1).alias("daily_return"),
    )


def clean_transactions(txns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Standardise raw transactions.

    Exact repeats kept once; amount parsed as a plain decimal and only
    positive amounts kept; dates parsed as yyyy-MM-dd then dd-MM-yyyy; type
    and KYC mapped to their enums.  Rows are cleaned one by one, so the same
    function serves batch and streaming inputs (deduplicate separately in a
    stream).

    With ``columns``, only those, the id and the amount are read and shuffled.
    Rows with one id are copies of each other, so the id tells repeats apart.
    """
    if columns is not None:
        txns = txns.select("transaction_id", "amount_inr", *(c for c in columns if c not in ("transaction_id", "amount")))
    return clean_transaction_rows(dedupe_long_table(txns, "transaction_id"))


def clean_transaction_rows(txns: DataFrame) -> DataFrame:
    """Row-by-row part of :func:`clean_transactions` (no deduplication)."""
    cleaned = {
        "transaction_id": F.col("transaction_id"),
        "investor_id": F.col("investor_id"),
        "amfi_code": F.col("amfi_code"),
        "transaction_date": parse_dates(F.col("transaction_date")),
        "transaction_type": normalize_txn_type(F.col("transaction_type")),
        "amount": parse_plain_decimal(F.col("amount_inr")),
        "units": F.col("units"),
        "state": F.col("state"),
        "kyc_status": normalize_kyc(F.col("kyc_status")),
        "age_group": F.col("age_group"),
    }
    return txns.select(
        *(value.alias(name) for name, value in cleaned.items() if name == "amount" or name in txns.columns)
    ).where(F.col("amount") > 0)


def flag_expense_anomaly(c, lo: float = 0.1, hi: float = 2.5):
    """1 when the ratio lies strictly outside [lo, hi], else 0 (NULL gives 0)."""
    return F.when((c < lo) | (c > hi), 1).otherwise(0).cast("int")


def clean_scheme_performance(perf: DataFrame) -> DataFrame:
    """Factsheets with numeric trailing returns and an expense anomaly flag."""
    return dedupe_rows(perf).select(
        "amfi_code",
        "as_of",
        "scheme_name",
        "fund_house",
        "category",
        "plan",
        parse_number_or_zero(F.col("return_1yr_pct")).alias("return_1y"),
        parse_number_or_zero(F.col("return_3yr_pct")).alias("return_3y"),
        parse_number_or_zero(F.col("return_5yr_pct")).alias("return_5y"),
        "benchmark_3yr_pct",
        "aum_crore",
        "expense_ratio_pct",
        flag_expense_anomaly(F.col("expense_ratio_pct")).alias("expense_ratio_anomaly"),
        "morningstar_rating",
        "risk_grade",
    )


#: Other headers of the warehouse's columns.
COLUMN_ALIASES = {
    "amount_inr": "amount",
    "transaction_amount": "amount",
    "amt": "amount",
    "date": "date_key",
    "amfi": "amfi_code",
    "scheme_code": "amfi_code",
    "risk_category": "risk_grade",
    "return_1yr_pct": "return_1y",
    "return_3yr_pct": "return_3y",
    "return_5yr_pct": "return_5y",
    "expense_ratio_pct": "expense_ratio",
}


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Trim and lower-case headers, then apply the known column aliases.

    Where several headers mean one column, its value is the first that is not
    NULL: the column's own name counts before its aliases, these from left to right.
    """
    mapping = {**COLUMN_ALIASES, **(aliases or {})}
    headers = [c.strip().lower() for c in df.columns]
    same: dict[str, list[str]] = {}
    numbered = df.toDF(*[f"c{k}" for k in range(len(headers))])
    for k, header in sorted(enumerate(headers), key=lambda h: h[1] in mapping):
        same.setdefault(mapping.get(header, header), []).append(f"c{k}")
    order = dict.fromkeys(mapping.get(header, header) for header in headers)
    return numbered.select(*[F.coalesce(*same[name]).alias(name) for name in order])


def conform_to_schema(df: DataFrame, schema, required: list[str]) -> DataFrame:
    """Cut ``df`` to a table's columns and drop rows missing a required one.

    Columns absent from ``df`` load as NULL; present ones are cast with
    ``try_cast`` so a bad value becomes NULL rather than failing the load.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    out = df.select(*cols)
    return out.dropna(subset=required) if required else out
