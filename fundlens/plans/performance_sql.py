"""Check SQL (DuckDB dialect) for the performance jobs.

Each constant states, in plain SQL over the raw tables, what the matching
job in ``performance.py`` returns.  The test suite runs both and compares
them; the Spark jobs do not use these strings.
"""

OBSERVED_NAV = """
SELECT amfi_code, date, max(nav) AS nav
FROM nav_history
WHERE nav IS NOT NULL AND NOT isnan(nav) AND nav > 0
GROUP BY amfi_code, date
"""

DAILY_FUND_RETURNS = f"""
SELECT amfi_code, date, nav,
       nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
FROM ({OBSERVED_NAV}) o
"""

BENCHMARK_DAILY_RETURNS = """
WITH closes AS (
    SELECT date, index_name, max(close_value) AS close_value
    FROM benchmark_indices WHERE close_value IS NOT NULL
    GROUP BY date, index_name
),
dates AS (SELECT DISTINCT date FROM closes),
firsts AS (SELECT index_name, min(date) AS first_date FROM closes GROUP BY index_name),
grid AS (
    SELECT d.date, f.index_name FROM dates d JOIN firsts f ON d.date >= f.first_date
),
filled AS (
    SELECT g.date, g.index_name, c.close_value
    FROM grid g ASOF JOIN closes c ON g.index_name = c.index_name AND g.date >= c.date
)
SELECT date, index_name, close_value,
       close_value / lag(close_value) OVER (PARTITION BY index_name ORDER BY date) - 1
           AS daily_return
FROM filled
"""

BENCHMARK_ALIGNED_RETURNS = f"""
WITH ret AS ({DAILY_FUND_RETURNS}),
bench AS ({BENCHMARK_DAILY_RETURNS}),
per_date AS (
    SELECT date,
           max(CASE WHEN index_name = 'NIFTY50' THEN daily_return END) AS nifty50_return,
           max(CASE WHEN index_name = 'CRISIL_GILT' THEN daily_return END) AS gilt_return
    FROM bench GROUP BY date
),
joined AS (
    SELECT r.amfi_code, r.date, r.nav, r.daily_return, p.nifty50_return, p.gilt_return,
           count(*) OVER (PARTITION BY r.amfi_code) AS n
    FROM ret r JOIN per_date p ON r.date = p.date
    WHERE r.daily_return IS NOT NULL
)
SELECT amfi_code, date, nav, daily_return, nifty50_return, gilt_return
FROM joined WHERE n >= 10
"""

CAGR_CALENDAR = f"""
SELECT amfi_code,
       CASE WHEN max(date) = min(date) THEN 0.0
            ELSE pow(arg_max(nav, date) / arg_min(nav, date),
                     1.0 / ((max(date) - min(date)) / 365.25)) - 1 END AS cagr
FROM ({BENCHMARK_ALIGNED_RETURNS}) a
GROUP BY amfi_code
"""

CAGR_TRADING_DAYS = f"""
SELECT amfi_code,
       CASE WHEN count(*) - 1 <= 0 OR arg_min(nav, date) <= 0 THEN 0.0
            ELSE pow(arg_max(nav, date) / arg_min(nav, date),
                     1.0 / ((count(*) - 1) / 252.0)) - 1 END AS cagr
FROM ({OBSERVED_NAV}) o
GROUP BY amfi_code
"""

SHARPE_RATIO = f"""
SELECT amfi_code,
       CASE WHEN stddev_samp(daily_return) > 0
            THEN (avg(daily_return) - 0.065 / 252) / stddev_samp(daily_return) * sqrt(252)
            ELSE 0.0 END AS sharpe_ratio
FROM ({BENCHMARK_ALIGNED_RETURNS}) a
GROUP BY amfi_code
"""

SORTINO_RATIO = f"""
SELECT amfi_code,
       CASE WHEN count(*) FILTER (WHERE daily_return < 0) >= 2
             AND stddev_samp(daily_return) FILTER (WHERE daily_return < 0) > 0
            THEN (avg(daily_return) - 0.065 / 252)
                 / stddev_samp(daily_return) FILTER (WHERE daily_return < 0) * sqrt(252)
            ELSE 0.0 END AS sortino_ratio
FROM ({BENCHMARK_ALIGNED_RETURNS}) a
GROUP BY amfi_code
"""

_WITH_PEAK = f"""
SELECT a.*,
       max(nav) OVER (PARTITION BY amfi_code ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak
FROM ({BENCHMARK_ALIGNED_RETURNS}) a
"""

DRAWDOWN_SERIES = f"""
SELECT amfi_code, date, nav, running_peak, nav / running_peak - 1 AS drawdown
FROM ({_WITH_PEAK}) s
"""

MAX_DRAWDOWN = f"""
SELECT amfi_code,
       CASE WHEN count(*) >= 2 THEN min(drawdown) ELSE 0.0 END AS max_drawdown,
       CASE WHEN count(*) >= 2 THEN arg_min(date, (drawdown, date)) END AS worst_date
FROM ({DRAWDOWN_SERIES}) d
GROUP BY amfi_code
"""

FUND_METRIC_VALUES = f"""
SELECT amfi_code,
       CASE WHEN max(date) = min(date) THEN 0.0
            ELSE pow(arg_max(nav, date) / arg_min(nav, date),
                     1.0 / ((max(date) - min(date)) / 365.25)) - 1 END AS cagr,
       CASE WHEN stddev_samp(daily_return) > 0
            THEN (avg(daily_return) - 0.065 / 252) / stddev_samp(daily_return) * sqrt(252)
            ELSE 0.0 END AS sharpe_ratio,
       CASE WHEN count(*) FILTER (WHERE daily_return < 0) >= 2
             AND stddev_samp(daily_return) FILTER (WHERE daily_return < 0) > 0
            THEN (avg(daily_return) - 0.065 / 252)
                 / stddev_samp(daily_return) FILTER (WHERE daily_return < 0) * sqrt(252)
            ELSE 0.0 END AS sortino_ratio,
       CASE WHEN var_pop(gilt_return) FILTER (WHERE daily_return IS NOT NULL) > 0
            THEN regr_intercept(daily_return, gilt_return) * 252 END AS alpha,
       CASE WHEN var_pop(gilt_return) FILTER (WHERE daily_return IS NOT NULL) > 0
            THEN regr_slope(daily_return, gilt_return) END AS beta,
       CASE WHEN count(*) >= 2 THEN min(drawdown) ELSE 0.0 END AS max_drawdown,
       stddev_samp(daily_return - nifty50_return) * sqrt(252) AS tracking_error
FROM (SELECT *, nav / running_peak - 1 AS drawdown FROM ({_WITH_PEAK}) p) d
GROUP BY amfi_code
"""

MASTER = "SELECT DISTINCT * FROM fund_master"

FUND_METRICS = f"""
SELECT v.amfi_code, m.scheme_name, m.expense_ratio_pct, v.cagr, v.sharpe_ratio,
       v.sortino_ratio, v.alpha, v.beta, v.max_drawdown, v.tracking_error
FROM ({FUND_METRIC_VALUES}) v
JOIN (SELECT DISTINCT amfi_code, scheme_name, expense_ratio_pct FROM fund_master) m
  ON v.amfi_code = m.amfi_code
"""

ALPHA_BETA_REPORT = f"""
SELECT amfi_code, scheme_name, alpha, beta, tracking_error FROM ({FUND_METRICS}) f
"""

_RANKS = """
    (rank() OVER (ORDER BY round({v}, 10) ASC NULLS LAST)
      + count(round({v}, 10)) OVER ()
      - rank() OVER (ORDER BY round({v}, 10) DESC NULLS LAST) + 1) / 2.0
      / count(round({v}, 10)) OVER ()
"""


def _rank(v: str) -> str:
    return f"CASE WHEN {v} IS NOT NULL THEN {_RANKS.format(v=v)} END"


METRIC_PERCENTILE_RANKS = f"""
SELECT amfi_code,
       {_rank('cagr')} AS rank_cagr,
       {_rank('sharpe_ratio')} AS rank_sharpe,
       {_rank('alpha')} AS rank_alpha,
       {_rank('max_drawdown')} AS rank_drawdown,
       {_rank('-expense_ratio_pct')} AS rank_expense
FROM ({FUND_METRICS}) f
"""

FUND_SCORECARD = f"""
SELECT f.amfi_code, f.scheme_name,
       100 * (0.30 * r.rank_cagr + 0.25 * r.rank_sharpe + 0.20 * r.rank_alpha
              + 0.15 * r.rank_expense + 0.10 * r.rank_drawdown) AS composite_score,
       f.cagr, f.sharpe_ratio, f.sortino_ratio
FROM ({FUND_METRICS}) f JOIN ({METRIC_PERCENTILE_RANKS}) r ON f.amfi_code = r.amfi_code
"""

TOP_SCORED_FUNDS = f"""
SELECT CAST(row_number() OVER (ORDER BY composite_score DESC NULLS LAST, amfi_code) AS INTEGER)
           AS position, amfi_code, scheme_name, composite_score
FROM ({FUND_SCORECARD}) s
ORDER BY composite_score DESC NULLS LAST, amfi_code
LIMIT 5
"""

PEER_RECOMMENDATIONS = f"""
WITH pool AS (
    SELECT m.amfi_code, m.category, m.expense_ratio_pct, s.scheme_name, s.composite_score
    FROM (SELECT DISTINCT amfi_code, category, expense_ratio_pct FROM fund_master) m
    JOIN ({FUND_SCORECARD}) s ON m.amfi_code = s.amfi_code
),
pairs AS (
    SELECT t.amfi_code AS target_amfi_code, p.*,
           row_number() OVER (PARTITION BY t.amfi_code
                              ORDER BY p.composite_score DESC NULLS LAST,
                                       p.expense_ratio_pct ASC NULLS LAST,
                                       p.amfi_code ASC) AS peer_rank
    FROM pool t JOIN pool p ON t.category = p.category AND t.amfi_code <> p.amfi_code
)
SELECT target_amfi_code, CAST(peer_rank AS INTEGER) AS peer_rank, amfi_code, scheme_name,
       composite_score, expense_ratio_pct
FROM pairs WHERE peer_rank <= 3
"""

FILLED_NAV = f"""
WITH o AS ({OBSERVED_NAV}),
spans AS (
    SELECT amfi_code, date, nav,
           coalesce(lead(date) OVER (PARTITION BY amfi_code ORDER BY date) - 1, date) AS last_day
    FROM o
)
SELECT amfi_code, CAST(d.day AS DATE) AS date, nav, CAST(d.day AS DATE) <> date AS filled
FROM spans, LATERAL (SELECT unnest(generate_series(date, last_day, INTERVAL 1 DAY)) AS day) d
"""

CALENDAR_RETURNS = f"""
SELECT amfi_code, date, nav,
       nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
FROM ({FILLED_NAV}) f
"""

VAR_CVAR_REPORT = f"""
WITH r AS (SELECT * FROM ({CALENDAR_RETURNS}) c WHERE daily_return IS NOT NULL),
v AS (SELECT amfi_code, quantile_cont(daily_return, 0.05) AS var_95 FROM r GROUP BY amfi_code)
SELECT v.amfi_code, v.var_95, avg(r.daily_return) FILTER (WHERE r.daily_return <= v.var_95) AS cvar_95,
       m.scheme_name
FROM v JOIN r ON v.amfi_code = r.amfi_code
JOIN (SELECT DISTINCT amfi_code, scheme_name FROM fund_master) m ON m.amfi_code = v.amfi_code
GROUP BY v.amfi_code, v.var_95, m.scheme_name
"""

ROLLING_SHARPE_90D = f"""
SELECT amfi_code, date,
       CASE WHEN count(daily_return) OVER w = 90 AND stddev_samp(daily_return) OVER w > 0
            THEN (avg(daily_return) OVER w - 0.065 / 252) / stddev_samp(daily_return) OVER w
                 * sqrt(252) END AS rolling_sharpe
FROM ({CALENDAR_RETURNS}) c
WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
"""

ROLLING_BETA_252 = f"""
SELECT amfi_code, date,
       CASE WHEN count(*) OVER w = 252 AND count(nifty50_return) OVER w = 252
             AND var_pop(nifty50_return) OVER w > 0
            THEN regr_slope(daily_return, nifty50_return) OVER w END AS beta_252
FROM ({BENCHMARK_ALIGNED_RETURNS}) a
WINDOW w AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

ROLLING_ONE_YEAR_RETURNS = f"""
SELECT a.amfi_code, a.date, a.nav / b.nav - 1 AS return_1y
FROM ({FILLED_NAV}) a JOIN ({FILLED_NAV}) b
  ON a.amfi_code = b.amfi_code AND b.date = a.date - INTERVAL 365 DAY
"""

TOP_FUNDS_REBASED_VS_INDEX = f"""
WITH top AS ({TOP_SCORED_FUNDS}),
f AS (
    SELECT CAST(o.amfi_code AS VARCHAR) AS series, o.date, o.nav AS v
    FROM ({OBSERVED_NAV}) o WHERE o.amfi_code IN (SELECT amfi_code FROM top)
      AND o.date >= DATE '2023-01-01'
),
i AS (
    SELECT 'NIFTY50' AS series, date, close_value AS v FROM ({BENCHMARK_DAILY_RETURNS}) b
    WHERE index_name = 'NIFTY50' AND date >= DATE '2023-01-01'
),
s AS (SELECT * FROM f UNION ALL SELECT * FROM i)
SELECT series, date, v / first(v) OVER (PARTITION BY series ORDER BY date) * 100 AS rebased FROM s
"""

REPORT_CSV_EXPORT = f"""
SELECT 'fund_scorecard' AS report_name, (SELECT count(*) FROM ({FUND_SCORECARD}) a) AS rows_written
UNION ALL SELECT 'alpha_beta_report', (SELECT count(*) FROM ({ALPHA_BETA_REPORT}) b)
UNION ALL SELECT 'var_cvar_report', (SELECT count(*) FROM ({VAR_CVAR_REPORT}) c)
"""

VAR_BACKTEST = f"""
WITH r AS (
    SELECT amfi_code, daily_return,
           quantile_cont(daily_return, 0.05) OVER before AS forecast, count(*) OVER before AS earlier
    FROM ({CALENDAR_RETURNS}) c WHERE daily_return IS NOT NULL
    WINDOW before AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)
)
SELECT amfi_code, count(*) AS days_tested, count(*) FILTER (WHERE forecast - daily_return > 1e-12) AS breaches,
       count(*) FILTER (WHERE forecast - daily_return > 1e-12) / count(*) AS breach_rate,
       avg(forecast - daily_return) FILTER (WHERE forecast - daily_return > 1e-12) AS mean_excess_loss
FROM r WHERE earlier = 365 GROUP BY amfi_code
"""

FUND_VS_OWN_BENCHMARK = f"""
WITH filled AS ({FILLED_NAV}),
years AS (
    SELECT amfi_code, CAST(year(date) AS INTEGER) AS year, min(date) AS first_day, max(date) AS end_date
    FROM filled GROUP BY 1, 2
),
spans AS (
    SELECT y.amfi_code, year, benchmark, end_date,
           coalesce(lag(end_date) OVER (PARTITION BY y.amfi_code ORDER BY year), first_day) AS start_date
    FROM years y JOIN (SELECT DISTINCT amfi_code, benchmark FROM fund_master) m ON m.amfi_code = y.amfi_code
),
closes AS (SELECT * FROM benchmark_indices WHERE close_value IS NOT NULL),
found AS (
    SELECT s.*, b.nav AS nav_end, a.nav AS nav_start,
           (SELECT arg_max(close_value, date) FROM closes c WHERE c.index_name = s.benchmark AND c.date <= s.end_date)
             / (SELECT arg_max(close_value, date) FROM closes c WHERE c.index_name = s.benchmark AND c.date <= s.start_date)
             - 1 AS benchmark_return
    FROM spans s JOIN filled a ON a.amfi_code = s.amfi_code AND a.date = s.start_date
    JOIN filled b ON b.amfi_code = s.amfi_code AND b.date = s.end_date
)
SELECT amfi_code, year, benchmark, start_date, end_date, nav_end / nav_start - 1 AS fund_return, benchmark_return,
       nav_end / nav_start - 1 - benchmark_return AS excess_return
FROM found
"""
