"""Star schema builders and the warehouse queries.

Surrogate ids are computed from the natural key of each row, so they are
unique, identical on every rerun and need no global ordering or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Day number of a date; fits five decimal digits until the year 2243.
_DAY_SPAN = 100000


def day_key_id(code: Column, day: Column) -> Column:
    """Stable id of a (fund, day) pair: code * 100000 + days since 1970-01-01."""
    return code * _DAY_SPAN + F.datediff(day, F.lit("1970-01-01").cast("date"))


def dim_fund(master: DataFrame) -> DataFrame:
    """One row per fund with a house and a name; risk grade from risk_category."""
    named = master.where(F.col("fund_house").isNotNull() & F.col("scheme_name").isNotNull())
    return named.select(
        "amfi_code",
        "fund_house",
        "scheme_name",
        "category",
        "sub_category",
        F.col("risk_category").alias("risk_grade"),
        "plan",
    ).dropDuplicates(["amfi_code"])


def fact_nav(filled_nav: DataFrame) -> DataFrame:
    return filled_nav.select(
        day_key_id(F.col("amfi_code"), F.col("date")).alias("nav_id"),
        "amfi_code",
        F.col("date").alias("date_key"),
        "nav",
    )


def fact_transactions(clean_txns: DataFrame) -> DataFrame:
    return clean_txns.drop("age_group")


def fact_performance(clean_perf: DataFrame) -> DataFrame:
    """Each fund's latest cleaned factsheet."""
    latest = F.max_by(
        F.struct(
            "as_of",
            "return_1y",
            "return_3y",
            "return_5y",
            F.col("expense_ratio_pct").alias("expense_ratio"),
            "expense_ratio_anomaly",
        ),
        "as_of",
    )
    return clean_perf.groupBy("amfi_code").agg(latest.alias("f")).select(
        F.col("amfi_code").alias("performance_id"),
        "amfi_code",
        F.col("f.as_of").alias("as_of"),
        "f.return_1y",
        "f.return_3y",
        "f.return_5y",
        "f.expense_ratio",
        "f.expense_ratio_anomaly",
    )


def fact_aum(clean_perf: DataFrame) -> DataFrame:
    """Factsheet rows with an AUM, in crore, keyed by fund and factsheet date."""
    rows = clean_perf.where(F.col("aum_crore").isNotNull())
    return rows.select(
        day_key_id(F.col("amfi_code"), F.col("as_of")).alias("aum_id"),
        "amfi_code",
        F.col("as_of").alias("date_key"),
        F.col("aum_crore").cast("double").alias("aum_amount"),
    )


# ------------------------------------------------------------------ queries

def _positioned(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_funds_by_aum(aum: DataFrame, n: int = 5) -> DataFrame:
    """Largest AUM rows (rows, not distinct funds); ties by code then date."""
    order = [F.col("aum_amount").desc_nulls_last(), F.col("amfi_code"), F.col("date_key")]
    return _positioned(aum, order, n).select("position", "amfi_code", "date_key", "aum_amount")


def monthly_avg_nav(nav: DataFrame) -> DataFrame:
    return nav.groupBy("amfi_code", F.date_format("date_key", "yyyy-MM").alias("execution_month")).agg(
        F.avg("nav").alias("average_nav")
    )


def yearly_sip_totals(txns: DataFrame, dim_date: DataFrame) -> DataFrame:
    """SIP capital per calendar year inside the date dimension, with growth.

    The date dimension is one row per calendar day, so it is broadcast.
    Growth compares with the previous calendar year, NULL when it has no row.
    """
    sips = txns.where(F.col("transaction_type") == "SIP")
    joined = sips.join(
        F.broadcast(dim_date.select("date_key", "year")),
        sips.transaction_date == F.col("date_key"),
    )
    totals = joined.groupBy("year").agg(F.sum("amount").alias("total_sip_capital"))
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total_sip_capital").over(w)
    growth = F.when(prev_year == F.col("year") - 1, F.col("total_sip_capital") / prev_total - 1)
    return totals.select(F.col("year").cast("int").alias("year"), "total_sip_capital", growth.alias("yoy_growth"))


def state_totals(txns: DataFrame) -> DataFrame:
    return (
        txns.groupBy("state")
        .agg(F.sum("amount").alias("geographical_gross_sales"), F.count(F.lit(1)).alias("velocity"))
        .orderBy(F.col("geographical_gross_sales").desc())
    )


def low_expense_funds(perf: DataFrame, below: float = 1.0) -> DataFrame:
    return perf.where(F.col("expense_ratio") < below).select("amfi_code", "expense_ratio")


def risk_grade_exposure(txns: DataFrame, funds: DataFrame) -> DataFrame:
    """Transactions and capital per fund risk grade.

    Transactions are first reduced to one row per fund (partial aggregation
    before the shuffle), so a fund holding a large share of all rows never
    skews the join with the fund dimension.
    """
    per_fund = txns.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("capital")
    )
    joined = per_fund.join(funds.select("amfi_code", "risk_grade"), "amfi_code")
    return joined.groupBy("risk_grade").agg(
        F.sum("n").alias("transaction_count"), F.sum("capital").alias("pooled_capital")
    )


def kyc_unverified(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("kyc_status") == "No").select(
        "transaction_id", "investor_id", "amfi_code", "amount"
    )


def top_funds_by_5y_return(perf: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("return_5y").desc_nulls_last(), F.col("amfi_code")]
    return _positioned(perf, order, n).select("position", "amfi_code", "return_5y")


def redemption_outflows(txns: DataFrame) -> DataFrame:
    return (
        txns.where(F.col("transaction_type") == "Redemption")
        .groupBy("amfi_code")
        .agg(F.sum("amount").alias("total_liquidation_outflows"))
    )


def category_scheme_counts(funds: DataFrame) -> DataFrame:
    return funds.groupBy("category").agg(F.count(F.lit(1)).alias("unique_schemes_count"))


def fund_asset_walk(txns: DataFrame, nav: DataFrame) -> DataFrame:
    """Each fund's assets per month: opening value, money flows, market effect and closing value.

    Transactions are summed per fund and month first.  The running balance then
    has a row for every month with a NAV or a transaction, so that months
    without transactions and units bought before the first NAV count as well.
    """
    month = lambda c: F.date_format(c, "yyyy-MM").alias("month")
    sign = F.when(F.col("transaction_type") == "Redemption", -1).otherwise(1)
    units, zero = F.nanvl("units", F.lit(None).cast("double")), F.lit(0.0)
    flows = txns.where(F.col("transaction_date").isNotNull()).groupBy("amfi_code", month("transaction_date")).agg(
        F.sum(sign * F.coalesce(units, zero)).alias("units"),
        F.sum(F.when(units.isNotNull(), sign * F.col("amount")).otherwise(zero)).alias("net_flow"),
        F.sum(F.when(units.isNull(), sign * F.col("amount")).otherwise(zero)).alias("unitless_flow"),
    )
    last_nav = nav.groupBy("amfi_code", month("date_key")).agg(F.max_by("nav", "date_key").alias("nav"))
    months = last_nav.join(flows, ["amfi_code", "month"], "full").na.fill(0.0, ["units", "net_flow", "unitless_flow"])
    in_order = Window.partitionBy("amfi_code").orderBy("month")
    held = F.sum("units").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    months = months.withColumn("closing_value", held * F.col("nav")).where(F.col("nav").isNotNull())
    months = months.withColumn("opening_value", F.lag("closing_value").over(in_order))
    effect = F.col("closing_value") - F.col("opening_value") - F.col("net_flow")
    return months.select("amfi_code", "month", "opening_value", "net_flow", "unitless_flow", effect.alias("market_effect"), "closing_value")
