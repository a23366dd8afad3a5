"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "bank_branches", "bank_customers", "bank_accounts", "bank_transactions",
    "bank_loans", "bank_complaints", "extract_lines", "bank_customer_deliveries", "bank_account_deliveries",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each raw table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if only_a or only_b:
        problems.append(f"only in spark: {only_a}")
        problems.append(f"only in reference: {only_b}")
    return problems
