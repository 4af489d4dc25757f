"""Declared schemas of the raw feeds.

Reading with a declared schema keeps the plan independent of file inference
and makes type drift in a feed fail loudly instead of silently changing the
results.
"""

from __future__ import annotations

from pyspark.sql import types as T

FUND_MASTER = T.StructType(
    [
        T.StructField("amfi_code", T.LongType()),
        T.StructField("fund_house", T.StringType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("benchmark", T.StringType()),
        T.StructField("expense_ratio_pct", T.DoubleType()),
        T.StructField("exit_load_pct", T.DoubleType()),
        T.StructField("min_sip_amount", T.LongType()),
        T.StructField("min_lumpsum_amount", T.LongType()),
        T.StructField("fund_manager", T.StringType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("sebi_category_code", T.StringType()),
    ]
)

NAV_HISTORY = T.StructType(
    [
        T.StructField("amfi_code", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("nav", T.DoubleType()),
    ]
)

BENCHMARK_INDICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("close_value", T.DoubleType()),
    ]
)

INVESTOR_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("investor_id", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount_inr", T.StringType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("age_group", T.StringType()),
    ]
)

PORTFOLIO_HOLDINGS = T.StructType(
    [
        T.StructField("amfi_code", T.LongType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("stock_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("weight_pct", T.DoubleType()),
        T.StructField("market_value_cr", T.DoubleType()),
        T.StructField("current_price_inr", T.DoubleType()),
        T.StructField("portfolio_date", T.DateType()),
    ]
)

SCHEME_PERFORMANCE = T.StructType(
    [
        T.StructField("amfi_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("fund_house", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("return_1yr_pct", T.StringType()),
        T.StructField("return_3yr_pct", T.StringType()),
        T.StructField("return_5yr_pct", T.StringType()),
        T.StructField("benchmark_3yr_pct", T.DoubleType()),
        T.StructField("aum_crore", T.LongType()),
        T.StructField("expense_ratio_pct", T.DoubleType()),
        T.StructField("morningstar_rating", T.IntegerType()),
        T.StructField("risk_grade", T.StringType()),
        T.StructField("as_of", T.DateType()),
    ]
)

NAV_PAYLOADS = T.StructType(
    [
        T.StructField("scheme_code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

HOUSE_AUM = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("fund_house", T.StringType()),
        T.StructField("aum_lakh_crore", T.DoubleType()),
        T.StructField("aum_crore", T.LongType()),
        T.StructField("num_schemes", T.IntegerType()),
    ]
)

SIP_INFLOWS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("sip_inflow_crore", T.LongType()),
        T.StructField("active_sip_accounts_crore", T.DoubleType()),
        T.StructField("new_sip_accounts_lakh", T.DoubleType()),
        T.StructField("sip_aum_lakh_crore", T.DoubleType()),
        T.StructField("yoy_growth_pct", T.DoubleType()),
    ]
)

CATEGORY_INFLOWS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("net_inflow_crore", T.DoubleType()),
    ]
)

FOLIO_COUNTS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("total_folios_crore", T.DoubleType()),
        T.StructField("equity_folios_crore", T.DoubleType()),
        T.StructField("debt_folios_crore", T.DoubleType()),
        T.StructField("hybrid_folios_crore", T.DoubleType()),
        T.StructField("others_folios_crore", T.DoubleType()),
    ]
)

# The JSON document landed by the NAV API, newest NAV first in ``data``.
NAV_PAYLOAD_BODY = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("fund_house", T.StringType()),
                    T.StructField("scheme_type", T.StringType()),
                    T.StructField("scheme_category", T.StringType()),
                    T.StructField("scheme_code", T.StringType()),
                    T.StructField("scheme_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("nav", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("status", T.StringType()),
    ]
)

RAW_TABLES = {
    "fund_master": FUND_MASTER,
    "nav_history": NAV_HISTORY,
    "benchmark_indices": BENCHMARK_INDICES,
    "investor_transactions": INVESTOR_TRANSACTIONS,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
    "scheme_performance": SCHEME_PERFORMANCE,
    "nav_payloads": NAV_PAYLOADS,
    "house_aum": HOUSE_AUM,
    "sip_inflows": SIP_INFLOWS,
    "category_inflows": CATEGORY_INFLOWS,
    "folio_counts": FOLIO_COUNTS,
}
