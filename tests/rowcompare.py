"""Multiset comparison of Spark results with DuckDB check SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

REPORT_TABLES = (
    "report_files", "raw_google_estimated_sales", "raw_google_earnings", "raw_apple_sales",
    "raw_apple_finance", "raw_google_installs", "raw_apple_installs", "raw_google_crashes",
    "raw_apple_crashes", "raw_google_subscriptions", "raw_apple_subscriptions", "id_aliases",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in REPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.0001")) if v.as_tuple().exponent >= -4 else float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols=None) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def _pairwise_close(a: Counter, e: Counter) -> bool:
    """Equal up to float noise: rows sorted by their non-float values, then compared with a tolerance."""
    left = sorted(a.elements(), key=lambda r: (_sort_key(r), [v for v in r if isinstance(v, float)]))
    right = sorted(e.elements(), key=lambda r: (_sort_key(r), [v for v in r if isinstance(v, float)]))
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """True when the Spark result and the SQL result hold the same rows (columns by name).

    Floats are compared to 9 significant digits, and if that fails, pairwise
    with a relative tolerance of 1e-6 (different summation orders and
    regression algorithms round differently).
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    if sorted(cols) != sorted(spark_df.columns):
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    actual = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, e = normalized(actual), normalized(expected)
    if a == e or _pairwise_close(a, e):
        return True, f"{sum(a.values())} rows"
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    return False, f"spark={sum(a.values())} sql={sum(e.values())} rows; only in sql: {missing}; only in spark: {extra}"
