"""Check SQL (DuckDB dialect) for the investor jobs, used by the tests."""

from fundlens.plans.cleaning_sql import CLEAN_TRANSACTIONS
from fundlens.plans.payloads_sql import NAV_PAYLOAD_UPSERT_INTO_HISTORY
from fundlens.plans.performance_sql import FILLED_NAV, FUND_SCORECARD

T = f"({CLEAN_TRANSACTIONS})"

INVESTOR_COHORTS = f"""
WITH t AS (SELECT * FROM {T} c),
f AS (SELECT investor_id, min(transaction_date) AS first_date FROM t GROUP BY investor_id
      HAVING min(transaction_date) IS NOT NULL)
SELECT CAST(year(f.first_date) AS INTEGER) AS cohort_year, count(DISTINCT f.investor_id) AS investors,
       avg(t.amount) FILTER (WHERE t.transaction_type = 'SIP') AS avg_sip_amount,
       sum(t.amount) AS total_invested
FROM f JOIN t ON t.investor_id = f.investor_id
GROUP BY 1
"""

SIP_GAPS = f"""
WITH s AS (SELECT * FROM {T} c WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL),
k AS (SELECT investor_id FROM s GROUP BY investor_id HAVING count(*) >= 6)
SELECT transaction_id, investor_id, transaction_date,
       CAST(transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id
            ORDER BY transaction_date, transaction_id) AS INTEGER) AS gap_days
FROM s WHERE investor_id IN (SELECT investor_id FROM k)
"""

SIP_CONTINUITY_STATUS = f"""
SELECT investor_id, count(*) AS sip_count, avg(gap_days) AS mean_gap_days,
       CASE WHEN avg(gap_days) > 35 THEN 'At-Risk' ELSE 'Active' END AS status
FROM ({SIP_GAPS}) g GROUP BY investor_id
"""

AGE_GROUP_MIX = f"""
SELECT age_group, count(*) AS transactions,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {T} c WHERE age_group IS NOT NULL GROUP BY age_group
"""

SIP_TICKET_DISTRIBUTION = f"""
WITH s AS (SELECT age_group, amount FROM {T} c WHERE transaction_type = 'SIP' AND age_group IS NOT NULL),
q AS (SELECT age_group, count(*) AS sip_rows, quantile_cont(amount, 0.25) AS q1,
             quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
      FROM s GROUP BY age_group),
w AS (SELECT q.age_group,
             min(s.amount) FILTER (WHERE s.amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             max(s.amount) FILTER (WHERE s.amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q JOIN s ON s.age_group = q.age_group GROUP BY q.age_group)
SELECT q.age_group, q.sip_rows, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM s WHERE s.age_group = q.age_group
          AND (s.amount < w.lower_whisker OR s.amount > w.upper_whisker)) AS outliers
FROM q JOIN w ON q.age_group = w.age_group
"""

INVESTOR_POSITIONS = f"""
SELECT investor_id, amfi_code,
       sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN coalesce(units, 0) ELSE 0 END) AS units_bought,
       sum(CASE WHEN transaction_type = 'Redemption' THEN coalesce(units, 0) ELSE 0 END) AS units_redeemed,
       sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN coalesce(units, 0) ELSE 0 END)
         - sum(CASE WHEN transaction_type = 'Redemption' THEN coalesce(units, 0) ELSE 0 END) AS net_units,
       sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount ELSE 0 END) AS amount_invested,
       sum(CASE WHEN transaction_type = 'Redemption' THEN amount ELSE 0 END) AS amount_redeemed,
       count(*) AS transactions
FROM {T} c GROUP BY investor_id, amfi_code
"""

INVESTOR_PORTFOLIO_VALUE = f"""
WITH p AS ({INVESTOR_POSITIONS}),
l AS (SELECT amfi_code, arg_max(nav, date) AS latest_nav FROM ({FILLED_NAV}) f GROUP BY amfi_code)
SELECT p.investor_id,
       coalesce(sum(p.net_units * l.latest_nav), 0.0) AS market_value,
       sum(p.amount_invested - p.amount_redeemed) AS net_invested,
       count(*) FILTER (WHERE p.net_units > 0) AS funds_held,
       count(*) FILTER (WHERE l.latest_nav IS NULL) AS unpriced_positions
FROM p LEFT JOIN l ON p.amfi_code = l.amfi_code
GROUP BY p.investor_id
"""

SIP_COHORT_RETENTION = f"""
WITH s AS (SELECT DISTINCT investor_id, date_trunc('month', transaction_date) AS m
           FROM {T} c WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL),
c AS (SELECT investor_id, min(m) AS cohort FROM s GROUP BY investor_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, unnest(range(0, CAST(date_diff('month', cohort, DATE '2026-12-01') AS BIGINT) + 1)) AS months_since
         FROM sizes WHERE cohort <= DATE '2026-12-01'),
act AS (SELECT c.cohort, date_diff('month', c.cohort, s.m) AS months_since, count(*) AS n
        FROM s JOIN c ON s.investor_id = c.investor_id GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.months_since AS INTEGER) AS months_since,
       g.cohort_size, coalesce(a.n, 0) AS active_investors, coalesce(a.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.months_since = g.months_since
"""

MONTHLY_ACTIVE_INVESTORS = f"""
WITH t AS (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM {T} c WHERE transaction_date IS NOT NULL),
f AS (SELECT investor_id, min(month) AS first_month FROM t GROUP BY investor_id),
n AS (SELECT first_month AS month, count(*) AS new_investors FROM f GROUP BY 1)
SELECT t.month, count(DISTINCT t.investor_id) AS active_investors,
       count(DISTINCT t.investor_id) FILTER (WHERE t.transaction_type = 'SIP') AS sip_investors,
       coalesce(max(n.new_investors), 0) AS new_investors, count(*) AS transactions
FROM t LEFT JOIN n ON n.month = t.month GROUP BY t.month
"""

FUND_DISTINCT_INVESTORS = f"""
SELECT amfi_code, count(DISTINCT investor_id) AS investors,
       count(DISTINCT investor_id) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS purchasers,
       count(DISTINCT investor_id) FILTER (WHERE transaction_type = 'Redemption') AS redeemers,
       count(*) AS transactions
FROM {T} c GROUP BY amfi_code
"""

FUND_MONTHLY_NET_FLOWS = f"""
SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS month,
       sum(CASE WHEN transaction_type = 'SIP' THEN amount ELSE 0 END) AS sip_inflow,
       sum(CASE WHEN transaction_type = 'Lumpsum' THEN amount ELSE 0 END) AS lumpsum_inflow,
       sum(CASE WHEN transaction_type = 'Redemption' THEN amount ELSE 0 END) AS redemption_outflow,
       sum(CASE WHEN transaction_type = 'Redemption' THEN -amount ELSE amount END) AS net_flow,
       count(*) AS transactions
FROM {T} c WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

FUND_HOUSE_MONTHLY_FLOWS = f"""
SELECT m.fund_house, strftime(t.transaction_date, '%Y-%m') AS month,
       sum(CASE WHEN t.transaction_type IN ('SIP', 'Lumpsum') THEN t.amount ELSE 0 END) AS gross_inflow,
       sum(CASE WHEN t.transaction_type = 'Redemption' THEN t.amount ELSE 0 END) AS outflow,
       sum(CASE WHEN t.transaction_type = 'Redemption' THEN -t.amount ELSE t.amount END) AS net_flow,
       count(DISTINCT t.investor_id) AS investors
FROM {T} t JOIN (SELECT DISTINCT amfi_code, fund_house FROM fund_master) m ON t.amfi_code = m.amfi_code
WHERE t.transaction_date IS NOT NULL GROUP BY 1, 2
"""

FUND_FLOW_PERSISTENCE = f"""
WITH m AS (
    SELECT amfi_code, month, net_flow > 0 AS positive,
           CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS month_no
    FROM ({FUND_MONTHLY_NET_FLOWS}) f
),
islands AS (
    SELECT amfi_code, month_no - row_number() OVER (PARTITION BY amfi_code ORDER BY month) AS island
    FROM m WHERE positive
),
runs AS (SELECT amfi_code, max(n) AS longest FROM (
    SELECT amfi_code, island, count(*) AS n FROM islands GROUP BY 1, 2) r GROUP BY amfi_code)
SELECT m.amfi_code, count(*) AS active_months, count(*) FILTER (WHERE positive) AS positive_months,
       count(*) FILTER (WHERE positive) / count(*) AS positive_share,
       CAST(coalesce(max(runs.longest), 0) AS BIGINT) AS longest_positive_run
FROM m LEFT JOIN runs ON runs.amfi_code = m.amfi_code GROUP BY m.amfi_code
"""

INVESTOR_CHURN = f"""
WITH m AS (
    SELECT investor_id, amfi_code, strftime(transaction_date, '%Y-%m') AS month,
           sum(CASE WHEN transaction_type = 'Redemption' THEN -coalesce(units, 0) ELSE coalesce(units, 0) END)
               AS delta
    FROM {T} c WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
),
h AS (
    SELECT *, sum(delta) OVER (PARTITION BY investor_id, amfi_code ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
    FROM m
),
p AS (SELECT *, lag(held) OVER (PARTITION BY investor_id, amfi_code ORDER BY month) AS prev_held FROM h)
SELECT f.fund_house, p.month, count(DISTINCT p.investor_id) AS churned_investors
FROM p JOIN (SELECT DISTINCT amfi_code, fund_house FROM fund_master) f ON p.amfi_code = f.amfi_code
WHERE p.held <= 0 AND p.prev_held > 0
GROUP BY 1, 2
"""

UNIT_ALLOTMENT_AUDIT = f"""
WITH priced AS (
    SELECT t.*, nav, amount / nav AS expected_units
    FROM {T} t LEFT JOIN ({FILLED_NAV}) f ON f.amfi_code = t.amfi_code AND f.date = t.transaction_date
    WHERE transaction_date IS NOT NULL
),
judged AS (
    SELECT *, CASE WHEN nav IS NULL THEN 'no_nav' WHEN units IS NULL OR isnan(units) THEN 'missing_units'
                   WHEN abs(units - expected_units) > 0.01 * expected_units THEN 'mismatch' END AS problem
    FROM priced
)
SELECT transaction_id, investor_id, amfi_code, transaction_date, problem, units, expected_units
FROM judged WHERE problem IS NOT NULL
"""

INVESTOR_RECOMMENDATIONS = f"""
WITH pool AS (
    SELECT m.amfi_code, m.category, m.expense_ratio_pct, s.scheme_name, s.composite_score
    FROM (SELECT DISTINCT amfi_code, category, expense_ratio_pct FROM fund_master) m
    JOIN ({FUND_SCORECARD}) s ON m.amfi_code = s.amfi_code
),
held AS (SELECT investor_id, amfi_code, net_units FROM ({INVESTOR_POSITIONS}) p WHERE net_units > 0.0005),
latest AS (SELECT amfi_code, arg_max(nav, date) AS nav FROM ({FILLED_NAV}) f GROUP BY amfi_code),
targets AS (
    SELECT investor_id, h.amfi_code AS target_amfi_code, category
    FROM held h JOIN pool p ON p.amfi_code = h.amfi_code JOIN latest l ON l.amfi_code = h.amfi_code
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY net_units * nav DESC, h.amfi_code) = 1
),
ranked AS (
    SELECT t.investor_id, target_amfi_code, p.amfi_code, scheme_name, composite_score,
           row_number() OVER (PARTITION BY t.investor_id ORDER BY round(composite_score, 9) DESC NULLS LAST,
                              expense_ratio_pct ASC NULLS LAST, p.amfi_code) AS position
    FROM targets t JOIN pool p ON p.category = t.category
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.investor_id = t.investor_id AND h.amfi_code = p.amfi_code)
)
SELECT investor_id, CAST(position AS INTEGER) AS position, target_amfi_code, amfi_code, scheme_name, composite_score
FROM ranked WHERE position <= 3
"""

INVESTOR_SECTOR_EXPOSURE = f"""
WITH latest AS (SELECT amfi_code, arg_max(nav, date) AS nav FROM ({FILLED_NAV}) f GROUP BY amfi_code),
held AS (
    SELECT investor_id, p.amfi_code, net_units * nav AS value
    FROM ({INVESTOR_POSITIONS}) p JOIN latest l ON l.amfi_code = p.amfi_code
    WHERE net_units > 0.0005 AND NOT isnan(net_units)
),
stocks AS (SELECT DISTINCT * FROM portfolio_holdings),
weights AS (
    SELECT amfi_code, sector, sum(CASE WHEN isnan(weight_pct) THEN 0 ELSE coalesce(weight_pct, 0) END) AS weight
    FROM stocks s WHERE sector IS NOT NULL
      AND portfolio_date = (SELECT max(portfolio_date) FROM stocks m WHERE m.amfi_code = s.amfi_code)
    GROUP BY 1, 2
),
totals AS (SELECT investor_id, sum(value) AS total FROM held GROUP BY 1),
named AS (
    SELECT investor_id, sector, sum(value * weight / 100) AS exposure
    FROM held h JOIN weights w ON w.amfi_code = h.amfi_code GROUP BY 1, 2
),
rest AS (
    SELECT t.investor_id, NULL AS sector, total - coalesce((SELECT sum(exposure) FROM named n WHERE n.investor_id = t.investor_id), 0) AS exposure
    FROM totals t
)
SELECT a.investor_id, sector, exposure, 100 * exposure / total AS share_pct
FROM (SELECT * FROM named UNION ALL SELECT * FROM rest) a JOIN totals t ON t.investor_id = a.investor_id
"""

# Days from the first to the last NAV of each fund after the merge, each with the latest NAV.
CORRECTED_NAV = f"""
WITH merged AS ({NAV_PAYLOAD_UPSERT_INTO_HISTORY}),
days AS (
    SELECT amfi_code, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM merged GROUP BY amfi_code
)
SELECT d.amfi_code, d.date, m.nav FROM days d ASOF JOIN merged m ON m.amfi_code = d.amfi_code AND d.date >= m.date
"""

NAV_CORRECTION_REPRICING = f"""
SELECT transaction_id, investor_id, t.amfi_code, transaction_date, o.nav AS old_nav, n.nav AS new_nav,
       (amount / n.nav - amount / o.nav) * CASE WHEN transaction_type = 'Redemption' THEN -1 ELSE 1 END AS units_due
FROM {T} t
JOIN ({FILLED_NAV}) o ON o.amfi_code = t.amfi_code AND o.date = transaction_date
JOIN ({CORRECTED_NAV}) n ON n.amfi_code = t.amfi_code AND n.date = transaction_date
WHERE abs(n.nav - o.nav) > 1e-9 * o.nav
"""

INVESTOR_EXPENSE_STATEMENT = f"""
WITH sheets AS (
    SELECT DISTINCT amfi_code, as_of, expense_ratio_pct FROM scheme_performance
    WHERE expense_ratio_pct IS NOT NULL AND NOT isnan(expense_ratio_pct)
),
rated AS (
    SELECT f.amfi_code, f.date, f.nav, s.expense_ratio_pct AS ratio
    FROM ({FILLED_NAV}) f ASOF JOIN sheets s ON s.amfi_code = f.amfi_code AND f.date >= s.as_of
),
changes AS (
    SELECT investor_id, amfi_code, transaction_date AS date,
           sum(CASE WHEN units IS NULL OR isnan(units) THEN 0 WHEN transaction_type = 'Redemption' THEN -units ELSE units END) AS change
    FROM {T} t WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3
),
units AS (
    SELECT investor_id, amfi_code, date, sum(change) OVER w AS units, lead(date) OVER w AS until
    FROM changes WINDOW w AS (PARTITION BY investor_id, amfi_code ORDER BY date)
)
SELECT investor_id, u.amfi_code, CAST(year(r.date) AS INTEGER) AS year, count(*) AS days_held,
       avg(units * nav) AS average_value, sum(units * nav * ratio / 100 / 365) AS expenses
FROM units u JOIN rated r ON r.amfi_code = u.amfi_code AND r.date >= u.date AND (until IS NULL OR r.date < until)
WHERE units > 0.0005 GROUP BY 1, 2, 3
"""
