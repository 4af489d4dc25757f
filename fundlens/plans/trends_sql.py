"""Check SQL (DuckDB dialect) for the trend jobs, used by the tests."""

from fundlens.plans.cleaning_sql import CLEAN_TRANSACTIONS, SCHEME_PERFORMANCE_CLEAN
from fundlens.plans.investors_sql import AGE_GROUP_MIX
from fundlens.plans.performance_sql import FILLED_NAV, FUND_METRICS, OBSERVED_NAV
from fundlens.plans.portfolio_sql import SECTOR_ALLOCATION
from fundlens.plans.warehouse_sql import STATE_TOTALS

NAV_TREND_LABELED = f"""
SELECT f.amfi_code, f.date, f.nav, m.scheme_name,
       CASE WHEN f.date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' THEN '2023 Bull Run'
            WHEN f.date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30' THEN '2024 Correction' END AS period
FROM ({FILLED_NAV}) f LEFT JOIN (SELECT DISTINCT amfi_code, scheme_name FROM fund_master) m
  ON f.amfi_code = m.amfi_code
"""

AUM_BY_HOUSE_YEAR = """
SELECT CAST(year(date) AS INTEGER) AS year, fund_house, avg(aum_crore) AS mean_aum_crore, count(*) AS snapshots
FROM (SELECT DISTINCT * FROM house_aum) a GROUP BY 1, 2
"""

SIP_INFLOW_TREND = """
SELECT month, sip_inflow_crore, month = max(month) OVER () AS is_latest,
       coalesce(sip_inflow_crore = max(sip_inflow_crore) OVER (), false) AS is_peak
FROM sip_inflows
"""

CATEGORY_INFLOW_MATRIX = """
WITH c AS (SELECT DISTINCT * FROM category_inflows)
SELECT k.category, mo.month,
       (SELECT sum(net_inflow_crore) FROM c WHERE c.category = k.category AND c.month = mo.month)
           AS net_inflow_crore
FROM (SELECT DISTINCT category FROM c) k, (SELECT DISTINCT month FROM c) mo
"""

FOLIO_GROWTH_TREND = """
SELECT month, total_folios_crore,
       100 * (total_folios_crore / arg_min(total_folios_crore, month) OVER () - 1) AS growth_pct
FROM folio_counts
"""

HOUSE_MARKET_SHARE = """
WITH a AS (SELECT DISTINCT * FROM house_aum)
SELECT date, fund_house, aum_crore,
       CASE WHEN aum_crore IS NOT NULL THEN 100.0 * aum_crore / sum(aum_crore) OVER (PARTITION BY date) END
           AS share_pct,
       CASE WHEN aum_crore IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM a b WHERE b.date = a.date
            AND b.aum_crore > a.aum_crore) AS INTEGER) END AS aum_rank
FROM a
"""

CATEGORY_FLOW_RANKS = """
WITH c AS (SELECT month, category, sum(net_inflow_crore) AS net_inflow_crore
           FROM (SELECT DISTINCT * FROM category_inflows) x GROUP BY 1, 2)
SELECT month, category, net_inflow_crore,
       CAST(rank() OVER (PARTITION BY month ORDER BY net_inflow_crore DESC) AS INTEGER) AS flow_rank,
       CASE WHEN net_inflow_crore > 0 THEN 100 * net_inflow_crore
            / sum(CASE WHEN net_inflow_crore > 0 THEN net_inflow_crore END) OVER (PARTITION BY month) END
           AS share_of_positive_pct
FROM c
"""

CATEGORY_RISK_RETURN_SUMMARY = f"""
SELECT m.sub_category, count(*) AS funds, avg(f.cagr) AS mean_cagr, avg(f.sharpe_ratio) AS mean_sharpe,
       avg(f.max_drawdown) AS mean_max_drawdown, avg(f.tracking_error) AS mean_tracking_error,
       avg(f.expense_ratio_pct) AS mean_expense_ratio_pct
FROM ({FUND_METRICS}) f JOIN (SELECT DISTINCT amfi_code, sub_category FROM fund_master) m
  ON f.amfi_code = m.amfi_code
GROUP BY m.sub_category
"""

DIRECT_REGULAR_COST_GAP = f"""
WITH f AS (
    SELECT DISTINCT amfi_code, fund_house, plan, expense_ratio_pct,
           CASE WHEN regexp_matches(scheme_name, '(Regular Plan|Direct Plan)')
                THEN regexp_replace(scheme_name, '(Regular Plan|Direct Plan)', 'Plan')
                ELSE scheme_name END AS base
    FROM fund_master WHERE scheme_name IS NOT NULL
),
g AS (
    SELECT fund_house, base,
           max(amfi_code) FILTER (WHERE plan = 'Regular') AS regular_code,
           max(amfi_code) FILTER (WHERE plan = 'Direct') AS direct_code,
           max(expense_ratio_pct) FILTER (WHERE plan = 'Regular') AS er,
           max(expense_ratio_pct) FILTER (WHERE plan = 'Direct') AS ed
    FROM f GROUP BY fund_house, base
    HAVING count(*) FILTER (WHERE plan = 'Regular') = 1 AND count(*) FILTER (WHERE plan = 'Direct') = 1
),
m AS ({FUND_METRICS})
SELECT g.regular_code, g.direct_code, g.er - g.ed AS expense_gap, d.cagr - r.cagr AS cagr_gap
FROM g LEFT JOIN m r ON r.amfi_code = g.regular_code LEFT JOIN m d ON d.amfi_code = g.direct_code
"""

EXPENSE_RATIO_CHANGES = f"""
WITH p AS (
    SELECT amfi_code, as_of,
           lag(as_of) OVER (PARTITION BY amfi_code ORDER BY as_of) AS prev_as_of,
           lag(expense_ratio_pct) OVER (PARTITION BY amfi_code ORDER BY as_of) AS old_expense,
           expense_ratio_pct AS new_expense
    FROM ({SCHEME_PERFORMANCE_CLEAN}) s
)
SELECT amfi_code, as_of, prev_as_of, old_expense, new_expense, new_expense - old_expense AS change
FROM p WHERE old_expense IS NOT NULL AND new_expense IS NOT NULL AND old_expense <> new_expense
"""

TRAILING_RETURNS_VS_REPORTED = f"""
WITH f AS ({FILLED_NAV}), s AS ({SCHEME_PERFORMANCE_CLEAN})
SELECT s.amfi_code, s.as_of, (a.nav / b.nav - 1) * 100 AS computed_1y, s.return_1y AS reported_1y,
       s.return_1y - (a.nav / b.nav - 1) * 100 AS difference
FROM s LEFT JOIN f a ON a.amfi_code = s.amfi_code AND a.date = s.as_of
LEFT JOIN f b ON b.amfi_code = s.amfi_code AND b.date = s.as_of - INTERVAL 365 DAY
"""

RETURN_CORRELATION_FIRST10 = f"""
WITH top AS (
    SELECT amfi_code FROM (SELECT DISTINCT amfi_code, scheme_name FROM fund_master WHERE scheme_name IS NOT NULL) m
    ORDER BY scheme_name, amfi_code LIMIT 10
),
o AS (SELECT * FROM ({OBSERVED_NAV}) x WHERE amfi_code IN (SELECT amfi_code FROM top)),
d AS (SELECT DISTINCT date FROM o),
firsts AS (SELECT amfi_code, min(date) AS first_date FROM o GROUP BY amfi_code),
grid AS (SELECT f.amfi_code, d.date FROM firsts f JOIN d ON d.date >= f.first_date),
filled AS (SELECT g.amfi_code, g.date, o.nav FROM grid g ASOF JOIN o ON g.amfi_code = o.amfi_code AND g.date >= o.date),
r AS (SELECT amfi_code, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS r FROM filled),
pairs AS (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, a.r AS ra, b.r AS rb
          FROM r a JOIN r b ON a.date = b.date WHERE a.r IS NOT NULL AND b.r IS NOT NULL),
st AS (SELECT fund_a, fund_b, count(*) AS n, covar_pop(ra, rb) AS c, var_pop(ra) AS va, var_pop(rb) AS vb
       FROM pairs GROUP BY 1, 2)
SELECT t1.amfi_code AS fund_a, t2.amfi_code AS fund_b,
       CASE WHEN st.n >= 2 AND st.va > 0 AND st.vb > 0 THEN st.c / sqrt(st.va * st.vb) END AS corr
FROM top t1 CROSS JOIN top t2 LEFT JOIN st ON st.fund_a = t1.amfi_code AND st.fund_b = t2.amfi_code
"""

def _winner(finding: str, rows: str, subject: str, value: str) -> str:
    return (
        f"(SELECT '{finding}' AS finding, {subject} AS subject, CAST({value} AS DOUBLE) AS value FROM {rows} "
        f"WHERE {subject} IS NOT NULL ORDER BY value DESC NULLS LAST, subject LIMIT 1)"
    )


def _moved(finding: str, year: str, start: str, end: str, sign: str) -> str:
    return f"""(
    SELECT '{finding}', '{year}', 100.0 * count(*) FILTER (WHERE b.nav {sign} a.nav) / count(*)
    FROM (SELECT * FROM ({FILLED_NAV}) f WHERE date = DATE '{start}') a
    JOIN (SELECT * FROM ({FILLED_NAV}) f WHERE date = DATE '{end}') b ON a.amfi_code = b.amfi_code)"""


MARKET_FINDINGS_REPORT = "\nUNION ALL\n".join(
    [
        _winner("largest_house", "house_aum", "fund_house", "aum_crore"),
        _moved("bull_run_gainers", "2023", "2023-01-01", "2023-12-31", ">"),
        _moved("correction_losers", "2024", "2024-03-01", "2024-06-30", "<"),
        _winner("sip_peak", "sip_inflows", "month", "sip_inflow_crore"),
        _winner(
            "top_inflow_category",
            "(SELECT category, sum(net_inflow_crore) AS n FROM (SELECT DISTINCT * FROM category_inflows) d GROUP BY 1) c",
            "category",
            "n",
        ),
        _winner("top_age_group", f"({AGE_GROUP_MIX}) a", "age_group", "share_pct"),
        _winner(
            "top_ticket_age_group",
            f"(SELECT age_group, avg(amount) AS n FROM ({CLEAN_TRANSACTIONS}) t WHERE transaction_type = 'SIP' GROUP BY 1) a",
            "age_group",
            "n",
        ),
        _winner("top_state", f"({STATE_TOTALS}) s", "state", "geographical_gross_sales"),
        f"(SELECT 'folio_growth', month, growth_pct FROM ({FOLIO_GROWTH_TREND}) f ORDER BY month DESC LIMIT 1)",
        _winner(
            "top_sector",
            f"(SELECT * FROM ({SECTOR_ALLOCATION}) s WHERE portfolio_date = (SELECT max(portfolio_date) FROM portfolio_holdings WHERE sector IS NOT NULL AND weight_pct IS NOT NULL)) s",
            "sector",
            "share_pct",
        ),
    ]
)
