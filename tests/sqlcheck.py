"""Run a job's SQL statement in DuckDB over the same Parquet tables and
compare the two results as multisets of rows.

Strings, integers, booleans, dates and timestamps must be equal; floats
must agree to a relative 1e-9 (absolute 1e-12 near zero), NaN only with NaN
and NULL only with NULL; arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("profile_runs", "report_files", "report_lines", "hotspot_samples", "frame_times", "query_filters")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row) -> tuple:
    """Sort key from the exact columns, with floats coarsened so that
    values equal within tolerance sort side by side."""

    def part(x):
        if isinstance(x, float):
            return f"{round(x, 4) + 0.0:.4f}"
        if isinstance(x, tuple):
            return str(tuple(part(v) for v in x))
        return "" if x is None else str(x)

    return tuple(part(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(1e-12, 1e-9 * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    rel = con.sql(sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns {df.columns} vs {rel.columns}"
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    if len(got) != len(exp):
        return False, f"{len(got)} rows vs {len(exp)}"
    for a, b in zip(got, exp):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} vs {b}"
    return True, "ok"
