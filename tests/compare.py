"""Helpers that compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import datetime
import math

import numpy as np

import duckdb
import pandas as pd

TABLES = ("staff_metrics", "roster_snapshots", "accounts", "account_requests", "activity_log",
          "statement_templates")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_rows: pd.DataFrame, expected: pd.DataFrame, keys=None, tol=1e-9):
    """Return a list of mismatch descriptions (empty when the results agree)."""
    problems = []
    cols = list(spark_rows.columns)
    if list(expected.columns) != cols:
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    if len(spark_rows) != len(expected):
        problems.append(f"row count {len(spark_rows)} vs {len(expected)}")
    keys = keys or cols
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows[cols].itertuples(index=False)),
                  key=lambda r: _key([r[cols.index(k)] for k in keys]))
    right = sorted((tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)),
                   key=lambda r: _key([r[cols.index(k)] for k in keys]))
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
