"""Check SQL (DuckDB dialect) for the cleaning jobs, used by the tests."""

from fundlens.plans.performance_sql import FILLED_NAV

NAV_HISTORY_CLEAN = FILLED_NAV

CLEAN_TRANSACTIONS = r"""
SELECT * FROM (
    SELECT transaction_id, investor_id, amfi_code,
           CAST(coalesce(try_strptime(transaction_date, '%Y-%m-%d'),
                         try_strptime(transaction_date, '%d-%m-%Y')) AS DATE) AS transaction_date,
           CASE WHEN lower(trim(transaction_type)) IN ('sip', 'systematic') THEN 'SIP'
                WHEN lower(trim(transaction_type)) IN ('lumpsum', 'one-time') THEN 'Lumpsum'
                WHEN lower(trim(transaction_type)) IN ('redemption', 'sell') THEN 'Redemption'
                ELSE 'Lumpsum' END AS transaction_type,
           CASE WHEN regexp_full_match(amount_inr, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(amount_inr AS DOUBLE) END AS amount,
           units, state,
           CASE WHEN lower(trim(kyc_status)) IN ('verified', 'yes') THEN 'Yes'
                WHEN lower(trim(kyc_status)) = 'no' THEN 'No'
                ELSE 'Pending' END AS kyc_status,
           age_group
    FROM (SELECT DISTINCT * FROM investor_transactions) d
) t WHERE amount > 0
"""

TRANSACTIONS_CLEAN = CLEAN_TRANSACTIONS


def _num(c: str) -> str:
    return (
        f"coalesce(CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL "
        f"ELSE TRY_CAST({c} AS DOUBLE) END, 0.0)"
    )


SCHEME_PERFORMANCE_CLEAN = f"""
SELECT amfi_code, as_of, scheme_name, fund_house, category, plan,
       {_num('return_1yr_pct')} AS return_1y,
       {_num('return_3yr_pct')} AS return_3y,
       {_num('return_5yr_pct')} AS return_5y,
       benchmark_3yr_pct, aum_crore, expense_ratio_pct,
       CAST(CASE WHEN expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5 THEN 1 ELSE 0 END AS INTEGER)
           AS expense_ratio_anomaly,
       morningstar_rating, risk_grade
FROM (SELECT DISTINCT * FROM scheme_performance) d
"""


def _dedupe_counts(t: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS rows_out"
    )


REFERENCE_TABLES_DEDUPE = "\nUNION ALL\n".join(
    _dedupe_counts(t)
    for t in ["fund_master", "portfolio_holdings", "house_aum", "sip_inflows", "category_inflows", "folio_counts"]
)

TRANSACTIONS_INCREMENTAL_UPSERT = CLEAN_TRANSACTIONS
