"""Check SQL (DuckDB dialect) for the NAV payload jobs, used by the tests."""

from fundlens.plans.performance_sql import OBSERVED_NAV

NAV_PAYLOAD_FLATTEN = """
WITH parsed AS (
    SELECT scheme_code, label, fetched_at, CAST(body AS JSON) AS doc
    FROM nav_payloads WHERE json_valid(body)
),
points AS (
    SELECT scheme_code, label, fetched_at, doc,
           unnest(CAST(json_extract(doc, '$.data') AS JSON[])) AS point
    FROM parsed
)
SELECT scheme_code,
       coalesce(json_extract_string(doc, '$.meta.scheme_name'), label) AS scheme_name,
       coalesce(json_extract_string(doc, '$.meta.fund_house'), 'Unknown') AS fund_house,
       CAST(try_strptime(json_extract_string(point, '$.date'), '%d-%m-%Y') AS DATE) AS date,
       CASE WHEN isnan(TRY_CAST(json_extract_string(point, '$.nav') AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(json_extract_string(point, '$.nav') AS DOUBLE) END AS nav,
       CAST(fetched_at AS TIMESTAMP) AS fetched_at
FROM points
"""

NAV_PAYLOAD_SOURCE = f"""
SELECT amfi_code, date, nav FROM (
    SELECT TRY_CAST(scheme_code AS BIGINT) AS amfi_code, date, nav,
           row_number() OVER (PARTITION BY TRY_CAST(scheme_code AS BIGINT), date
                              ORDER BY fetched_at DESC, nav DESC) AS rn
    FROM ({NAV_PAYLOAD_FLATTEN}) f
    WHERE date IS NOT NULL AND nav > 0 AND TRY_CAST(scheme_code AS BIGINT) IS NOT NULL
) s WHERE rn = 1
"""

NAV_PAYLOAD_UPSERT_INTO_HISTORY = f"""
WITH src AS ({NAV_PAYLOAD_SOURCE}), tgt AS ({OBSERVED_NAV})
SELECT amfi_code, date, nav, 'payload' AS origin FROM src
UNION ALL
SELECT t.amfi_code, t.date, t.nav, 'history' FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.amfi_code = t.amfi_code AND s.date = t.date)
"""
