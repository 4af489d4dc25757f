"""Compare a Spark result with DuckDB running check SQL on the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "fund_master",
    "nav_history",
    "benchmark_indices",
    "investor_transactions",
    "portfolio_holdings",
    "scheme_performance",
    "nav_payloads",
    "house_aum",
    "sip_inflows",
    "category_inflows",
    "folio_counts",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, float):
            out.append((0, round(x, 6)))
        else:
            out.append((0, x))
    return out


def rows_match(actual, expected, rel=1e-7, abs_=1e-9):
    """Multiset equality of two row lists with a float tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False, f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"{ra} != {re_}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return False, f"{ra} != {re_}"
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                if x != y:
                    return False, f"{ra} != {re_}"
            elif x != y:
                return False, f"{ra} != {re_}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, source_dir: str, rel=1e-7):
    con = duck(source_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, f"columns {df.columns} != {cols}"
    ok, msg = rows_match(spark_rows(df), expected, rel=rel)
    assert ok, msg
