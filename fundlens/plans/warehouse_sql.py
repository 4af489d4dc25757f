"""Check SQL (DuckDB dialect) for the warehouse jobs, used by the tests."""

from fundlens.plans.cleaning_sql import CLEAN_TRANSACTIONS, SCHEME_PERFORMANCE_CLEAN
from fundlens.plans.performance_sql import FILLED_NAV

DIM_FUND = """
SELECT DISTINCT amfi_code, fund_house, scheme_name, category, sub_category,
       risk_category AS risk_grade, plan
FROM fund_master WHERE fund_house IS NOT NULL AND scheme_name IS NOT NULL
"""

FACT_PERFORMANCE = f"""
SELECT amfi_code, arg_max(return_1y, as_of) AS return_1y, arg_max(return_3y, as_of) AS return_3y,
       arg_max(return_5y, as_of) AS return_5y, arg_max(expense_ratio_pct, as_of) AS expense_ratio,
       arg_max(expense_ratio_anomaly, as_of) AS expense_ratio_anomaly
FROM ({SCHEME_PERFORMANCE_CLEAN}) p GROUP BY amfi_code
"""

FACT_AUM = f"""
SELECT amfi_code, as_of AS date_key, CAST(aum_crore AS DOUBLE) AS aum_amount
FROM ({SCHEME_PERFORMANCE_CLEAN}) p WHERE aum_crore IS NOT NULL
"""

TOP_FUNDS_BY_AUM = f"""
SELECT CAST(row_number() OVER (ORDER BY aum_amount DESC NULLS LAST, amfi_code, date_key) AS INTEGER)
           AS position, amfi_code, date_key, aum_amount
FROM ({FACT_AUM}) a ORDER BY aum_amount DESC NULLS LAST, amfi_code, date_key LIMIT 5
"""

MONTHLY_AVG_NAV = f"""
SELECT amfi_code, strftime(date, '%Y-%m') AS execution_month, avg(nav) AS average_nav
FROM ({FILLED_NAV}) f GROUP BY amfi_code, strftime(date, '%Y-%m')
"""

YEARLY_SIP_TOTALS = f"""
WITH t AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, sum(amount) AS total_sip_capital
    FROM ({CLEAN_TRANSACTIONS}) c
    WHERE transaction_type = 'SIP'
      AND transaction_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
    GROUP BY 1
)
SELECT a.year, a.total_sip_capital, a.total_sip_capital / b.total_sip_capital - 1 AS yoy_growth
FROM t a LEFT JOIN t b ON b.year = a.year - 1
"""

STATE_TOTALS = f"""
SELECT state, sum(amount) AS geographical_gross_sales, count(*) AS velocity
FROM ({CLEAN_TRANSACTIONS}) c GROUP BY state
"""

LOW_EXPENSE_FUNDS = f"""
SELECT amfi_code, expense_ratio FROM ({FACT_PERFORMANCE}) p WHERE expense_ratio < 1.0
"""

RISK_GRADE_EXPOSURE = f"""
SELECT f.risk_grade, count(*) AS transaction_count, sum(t.amount) AS pooled_capital
FROM ({CLEAN_TRANSACTIONS}) t JOIN ({DIM_FUND}) f ON t.amfi_code = f.amfi_code
GROUP BY f.risk_grade
"""

KYC_UNVERIFIED_TRANSACTIONS = f"""
SELECT transaction_id, investor_id, amfi_code, amount FROM ({CLEAN_TRANSACTIONS}) t
WHERE kyc_status = 'No'
"""

TOP_FUNDS_BY_5Y_RETURN = f"""
SELECT CAST(row_number() OVER (ORDER BY return_5y DESC NULLS LAST, amfi_code) AS INTEGER) AS position,
       amfi_code, return_5y
FROM ({FACT_PERFORMANCE}) p ORDER BY return_5y DESC NULLS LAST, amfi_code LIMIT 5
"""

REDEMPTION_OUTFLOWS = f"""
SELECT amfi_code, sum(amount) AS total_liquidation_outflows FROM ({CLEAN_TRANSACTIONS}) t
WHERE transaction_type = 'Redemption' GROUP BY amfi_code
"""

CATEGORY_SCHEME_COUNTS = f"""
SELECT category, count(*) AS unique_schemes_count FROM ({DIM_FUND}) f GROUP BY category
"""

WAREHOUSE_FULL_REFRESH = f"""
SELECT 'dim_fund' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_master) m) AS rows_offered,
       (SELECT count(*) FROM ({DIM_FUND}) d) AS rows_loaded
UNION ALL SELECT 'dim_date', 2557, 2557
UNION ALL SELECT 'fact_nav', (SELECT count(*) FROM ({FILLED_NAV}) a), (SELECT count(*) FROM ({FILLED_NAV}) b)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM ({CLEAN_TRANSACTIONS}) a),
                 (SELECT count(*) FROM ({CLEAN_TRANSACTIONS}) b)
UNION ALL SELECT 'fact_performance', (SELECT count(*) FROM ({SCHEME_PERFORMANCE_CLEAN}) a),
                 (SELECT count(*) FROM ({FACT_PERFORMANCE}) b)
UNION ALL SELECT 'fact_aum', (SELECT count(*) FROM ({SCHEME_PERFORMANCE_CLEAN}) a),
                 (SELECT count(*) FROM ({FACT_AUM}) b)
"""

WAREHOUSE_FULL_REFRESH = f"""
SELECT table_name, rows_offered, rows_loaded, rows_offered = rows_loaded AS matched
FROM ({WAREHOUSE_FULL_REFRESH}) r
"""

FUND_ASSET_WALK = f"""
WITH flows AS (
    SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month, units, amount,
           CASE WHEN transaction_type = 'Redemption' THEN -1 ELSE 1 END AS sign
    FROM ({CLEAN_TRANSACTIONS}) t WHERE transaction_date IS NOT NULL
),
months AS (
    SELECT amfi_code, strftime(date, '%Y-%m') AS month, arg_max(nav, date) AS nav FROM ({FILLED_NAV}) f GROUP BY 1, 2
),
held AS (
    SELECT m.amfi_code, m.month,
           nav * coalesce(sum(sign * coalesce(units, 0)), 0) AS closing_value,
           coalesce(sum(sign * amount) FILTER (WHERE f.month = m.month AND units IS NOT NULL), 0) AS net_flow,
           coalesce(sum(sign * amount) FILTER (WHERE f.month = m.month AND units IS NULL), 0) AS unitless_flow
    FROM months m LEFT JOIN flows f ON f.amfi_code = m.amfi_code AND f.month <= m.month
    GROUP BY m.amfi_code, m.month, nav
),
walked AS (SELECT *, lag(closing_value) OVER (PARTITION BY amfi_code ORDER BY month) AS opening_value FROM held)
SELECT amfi_code, month, opening_value, net_flow, unitless_flow,
       closing_value - opening_value - net_flow AS market_effect, closing_value
FROM walked
"""
