"""Comparing the rows of a DataFrame with expected ones, or with reference SQL run
by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

TABLES = (
    "projects", "commits", "ref_moves", "tree_files", "config_entries", "deploy_requests",
    "deploy_state", "job_runs", "coord_actions", "storage_listing", "module_files", "action_starts",
)


def _norm(v):
    """Comparable form of one value: timestamps as naive UTC, floats rounded, lists as tuples."""
    import datetime as dt

    import numpy as np
    import pandas as pd

    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def assert_same(df, sql: str, root: str) -> None:
    """Same rows in the columns the SQL states (free-text columns are left out of it)."""
    d_cols, d_rows = duckdb_rows(sql, root)
    if set(d_cols) < set(df.columns):
        df = df.select(*d_cols)
    s_cols, s_rows = spark_rows(df)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
