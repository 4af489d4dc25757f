"""Check SQL (DuckDB dialect) for the portfolio jobs, used by the tests."""

H = "(SELECT DISTINCT * FROM portfolio_holdings)"
NAMES = "(SELECT DISTINCT amfi_code, scheme_name FROM fund_master)"

PORTFOLIO_HHI = f"""
SELECT h.amfi_code, h.portfolio_date, n.scheme_name, count(*) AS holdings,
       sum(pow(h.weight_pct / 100, 2)) AS hhi
FROM {H} h JOIN {NAMES} n ON h.amfi_code = n.amfi_code
GROUP BY h.amfi_code, h.portfolio_date, n.scheme_name
"""

SECTOR_HHI = f"""
WITH s AS (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w FROM {H} h GROUP BY 1, 2, 3)
SELECT s.amfi_code, s.portfolio_date, n.scheme_name, count(*) AS sectors, sum(pow(s.w / 100, 2)) AS sector_hhi
FROM s JOIN {NAMES} n ON s.amfi_code = n.amfi_code
GROUP BY s.amfi_code, s.portfolio_date, n.scheme_name
"""

SECTOR_ALLOCATION = f"""
SELECT portfolio_date, sector, sum(weight_pct) AS total_weight_pct,
       100 * sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY portfolio_date) AS share_pct
FROM {H} h WHERE sector IS NOT NULL AND weight_pct IS NOT NULL GROUP BY 1, 2
"""

TOP_HOLDINGS_LATEST = f"""
WITH l AS (SELECT * FROM {H} h WHERE portfolio_date = (SELECT max(portfolio_date) FROM {H} x
                                                    WHERE x.amfi_code = h.amfi_code)),
s AS (SELECT amfi_code, portfolio_date, stock_symbol, min(stock_name) AS stock_name,
             sum(coalesce(weight_pct, 0)) AS weight_pct FROM l GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY weight_pct DESC, stock_symbol) AS rk FROM s)
SELECT amfi_code, portfolio_date, CAST(rk AS INTEGER) AS holding_rank, stock_symbol, stock_name, weight_pct
FROM r WHERE rk <= 10
"""

STOCK_CROWDING = f"""
SELECT stock_symbol, portfolio_date, count(DISTINCT amfi_code) AS funds_holding,
       sum(market_value_cr) AS total_market_value_cr, sum(weight_pct) AS total_weight_pct
FROM {H} h GROUP BY 1, 2
"""

FUND_PAIR_OVERLAP = f"""
WITH w AS (
    SELECT h.portfolio_date, h.amfi_code, h.stock_symbol, m.sub_category,
           sum(coalesce(h.weight_pct, 0)) AS weight
    FROM {H} h JOIN (SELECT DISTINCT amfi_code, sub_category FROM fund_master) m
      ON h.amfi_code = m.amfi_code
    WHERE m.sub_category IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT a.portfolio_date, a.amfi_code AS fund_a, b.amfi_code AS fund_b, count(*) AS common_stocks,
       sum(least(a.weight, b.weight)) AS overlap_pct
FROM w a JOIN w b ON a.portfolio_date = b.portfolio_date AND a.sub_category = b.sub_category
 AND a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
GROUP BY 1, 2, 3
"""

SECTOR_WEIGHT_DRIFT = f"""
WITH s AS (SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w FROM {H} h GROUP BY 1, 2, 3),
d AS (SELECT amfi_code, portfolio_date,
             lag(portfolio_date) OVER (PARTITION BY amfi_code ORDER BY portfolio_date) AS prev_date
      FROM (SELECT DISTINCT amfi_code, portfolio_date FROM s) x),
keys AS (
    SELECT d.amfi_code, d.portfolio_date, d.prev_date, s.sector FROM d JOIN s
      ON s.amfi_code = d.amfi_code AND s.portfolio_date = d.portfolio_date WHERE d.prev_date IS NOT NULL
    UNION
    SELECT d.amfi_code, d.portfolio_date, d.prev_date, s.sector FROM d JOIN s
      ON s.amfi_code = d.amfi_code AND s.portfolio_date = d.prev_date WHERE d.prev_date IS NOT NULL
)
SELECT k.amfi_code, k.portfolio_date, k.prev_date, k.sector,
       CASE WHEN c.amfi_code IS NULL THEN 0.0 ELSE c.w END AS sector_weight,
       CASE WHEN p.amfi_code IS NULL THEN 0.0 ELSE p.w END AS prev_weight,
       CASE WHEN c.amfi_code IS NULL THEN 0.0 ELSE c.w END - CASE WHEN p.amfi_code IS NULL THEN 0.0 ELSE p.w END AS change
FROM keys k
LEFT JOIN s c ON c.amfi_code = k.amfi_code AND c.portfolio_date = k.portfolio_date AND c.sector IS NOT DISTINCT FROM k.sector
LEFT JOIN s p ON p.amfi_code = k.amfi_code AND p.portfolio_date = k.prev_date AND p.sector IS NOT DISTINCT FROM k.sector
"""

HOLDINGS_WEIGHT_TOTALS = f"""
SELECT amfi_code, portfolio_date, count(*) AS holdings, count(DISTINCT stock_symbol) AS distinct_stocks,
       sum(weight_pct) AS total_weight_pct, count(*) FILTER (WHERE weight_pct IS NULL) AS null_weights,
       sum(market_value_cr) AS total_market_value_cr
FROM {H} h GROUP BY 1, 2
"""
