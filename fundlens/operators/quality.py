"""Data-quality checks: table profiles, enum checks and key checks.

Every check is an aggregation; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import KYC_VALUES, TXN_TYPES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row and column counts, NULLs and repeats.

    One aggregation counts rows, NULLs and distinct rows.  Rows are told apart
    by two 64-bit hashes with different seeds (NULL equals NULL and NaN equals
    NaN), so the shuffle carries digests and partial counts, never whole rows.
    """
    cols = df.columns
    # A hash skips NULLs; the NULL flags keep (NULL, 1) and (1, NULL) apart.
    marked = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    digest = [F.xxhash64(F.lit(seed), *marked) for seed in (1, 2)]
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*digest).alias("distinct_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', '{t}', _null_{i}" for i, (c, t) in enumerate(df.dtypes))
    per_column = stats.select(
        "row_count",
        "distinct_rows",
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, data_type, null_count)"),
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        "null_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([profile_table(df, name) for name, df in tables.items()])


def check_violations(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Distinct raw values outside ``allowed`` and how many rows carry each.

    Comparison is exact (case and white space matter); NULL passes, as in a
    SQL CHECK constraint.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(allowed))
        .groupBy(c.alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(column).alias("column_name"), "bad_value", "row_count")
    )


def enum_violations(txns: DataFrame) -> DataFrame:
    """Transaction type and KYC values outside their enums."""
    return check_violations(txns, "transaction_type", TXN_TYPES).unionByName(
        check_violations(txns, "kyc_status", KYC_VALUES)
    )


def _key_rows(df: DataFrame, table: str, check: str, key: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.lit(None).cast("date").alias("key_date"),
        F.col("row_count"),
    )


def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Keys carried by more than one row (repeated rows counted each time)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    return _key_rows(counts, table, "duplicate_key", key)


def orphan_keys(df: DataFrame, parent: DataFrame, key: str, table: str) -> DataFrame:
    """Keys of ``df`` absent from ``parent``, with the rows carrying each.

    The child is reduced to one row per key before the anti-join, so a hot
    key costs one row in the join, not all of its rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counts.join(parent.select(key).distinct(), key, "left_anti")
    return _key_rows(orphans, table, "orphan", key)


def nav_clashes(nav: DataFrame) -> DataFrame:
    """Fund and date pairs with more than one distinct non-NULL NAV."""
    counts = nav.groupBy("amfi_code", "date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("nav").alias("_navs")
    )
    return counts.where("_navs > 1").select(
        F.lit("nav_history").alias("table_name"),
        F.lit("nav_clash").alias("check_name"),
        F.col("amfi_code").alias("key_value"),
        F.col("date").alias("key_date"),
        "row_count",
    )


def key_violations(
    master: DataFrame,
    txns: DataFrame,
    nav: DataFrame,
    holdings: DataFrame,
    perf: DataFrame,
) -> DataFrame:
    """Repeated primary keys, orphaned fund codes and conflicting NAVs."""
    return _union_all(
        [
            duplicate_keys(master, "amfi_code", "fund_master"),
            duplicate_keys(txns, "transaction_id", "investor_transactions"),
            orphan_keys(txns, master, "amfi_code", "investor_transactions"),
            orphan_keys(nav, master, "amfi_code", "nav_history"),
            orphan_keys(holdings, master, "amfi_code", "portfolio_holdings"),
            orphan_keys(perf, master, "amfi_code", "scheme_performance"),
            nav_clashes(nav),
        ]
    )


def reconcile_counts(offered: DataFrame, loaded: DataFrame, table_name: str) -> DataFrame:
    """Rows offered to a load versus rows in the table after it."""
    o = offered.agg(F.count(F.lit(1)).alias("rows_offered")).withColumn("table_name", F.lit(table_name))
    lo = loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("table_name", F.lit(table_name))
    return o.join(lo, "table_name").select(
        "table_name",
        "rows_offered",
        "rows_loaded",
        (F.col("rows_offered") == F.col("rows_loaded")).alias("matched"),
    )
