"""Check SQL (DuckDB dialect) for the data-quality jobs, used by the tests."""

from fundlens.sources.schemas import RAW_TABLES

ENUM_VIOLATIONS = """
SELECT 'transaction_type' AS column_name, transaction_type AS bad_value, count(*) AS row_count
FROM investor_transactions
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption')
GROUP BY transaction_type
UNION ALL
SELECT 'kyc_status', kyc_status, count(*)
FROM investor_transactions
WHERE kyc_status IS NOT NULL AND kyc_status NOT IN ('Yes', 'No', 'Pending')
GROUP BY kyc_status
"""


def _orphans(t: str) -> str:
    return f"""
SELECT '{t}', 'orphan', amfi_code, CAST(NULL AS DATE), count(*)
FROM {t} WHERE amfi_code NOT IN (SELECT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL)
GROUP BY amfi_code"""


KEY_VIOLATIONS = f"""
SELECT 'fund_master' AS table_name, 'duplicate_key' AS check_name, amfi_code AS key_value,
       CAST(NULL AS DATE) AS key_date, count(*) AS row_count
FROM fund_master GROUP BY amfi_code HAVING count(*) > 1
UNION ALL
SELECT 'investor_transactions', 'duplicate_key', transaction_id, CAST(NULL AS DATE), count(*)
FROM investor_transactions GROUP BY transaction_id HAVING count(*) > 1
UNION ALL {_orphans('investor_transactions')}
UNION ALL {_orphans('nav_history')}
UNION ALL {_orphans('portfolio_holdings')}
UNION ALL {_orphans('scheme_performance')}
UNION ALL
SELECT 'nav_history', 'nav_clash', amfi_code, date, count(*)
FROM nav_history GROUP BY amfi_code, date HAVING count(DISTINCT nav) > 1
"""


def _profile(table: str, schema) -> str:
    parts = []
    for field in schema.fields:
        c = field.name
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"'{field.dataType.simpleString()}' AS data_type, "
            f"(SELECT count(*) FROM {table}) AS row_count, "
            f"CAST({len(schema.fields)} AS INTEGER) AS column_count, "
            f"(SELECT count(*) FROM {table} WHERE {c} IS NULL) AS null_count, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) "
            f"AS duplicate_rows"
        )
    return "\nUNION ALL\n".join(parts)


# Column types are those of the declared schemas, as Spark names them.
RAW_DATASET_PROFILE = "\nUNION ALL\n".join(_profile(t, s) for t, s in RAW_TABLES.items())
