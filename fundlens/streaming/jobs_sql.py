"""Check SQL (DuckDB dialect) for the final state of the streaming jobs.

Each streaming result must equal the same computation done in one batch
over the whole feed; these statements are that batch computation.
"""

from fundlens.plans.cleaning_sql import CLEAN_TRANSACTIONS
from fundlens.plans.payloads_sql import NAV_PAYLOAD_FLATTEN

KYC_ALERT_STREAM = f"""
SELECT transaction_id, investor_id, amfi_code, amount, transaction_date
FROM ({CLEAN_TRANSACTIONS}) t WHERE kyc_status = 'No'
"""

TRANSACTION_STREAM_STATE_TOTALS = f"""
SELECT state, sum(amount) AS geographical_gross_sales, count(*) AS velocity
FROM ({CLEAN_TRANSACTIONS}) t GROUP BY state
"""

TRANSACTION_STREAM_DAILY_FUND_FLOWS = f"""
SELECT amfi_code, transaction_date,
       sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount ELSE 0 END) AS inflow,
       sum(CASE WHEN transaction_type = 'Redemption' THEN amount ELSE 0 END) AS outflow,
       count(*) AS transactions
FROM ({CLEAN_TRANSACTIONS}) t WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

NAV_PAYLOAD_STREAM_MERGE = f"""
SELECT scheme_code, date, nav, fetched_at, scheme_name, fund_house FROM (
    SELECT *, row_number() OVER (PARTITION BY scheme_code, date
                                 ORDER BY fetched_at DESC, nav DESC, scheme_name DESC, fund_house DESC) AS rn
    FROM ({NAV_PAYLOAD_FLATTEN}) f WHERE date IS NOT NULL AND nav > 0
) s WHERE rn = 1
"""

SIP_LAPSE_ALERT_STREAM = f"""
SELECT transaction_id, investor_id, transaction_date, gap_days FROM (
    SELECT transaction_id, investor_id, transaction_date,
           CAST(transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id
                ORDER BY transaction_date, transaction_id) AS INTEGER) AS gap_days
    FROM ({CLEAN_TRANSACTIONS}) t WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL
) g WHERE gap_days > 35
"""
