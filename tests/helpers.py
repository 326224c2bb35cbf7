"""Shared test helpers: a DuckDB connection over the stored tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["role_base", "role_grants", "server_roles", "catalog_schemas", "catalog_objects", "catalog_columns",
               "ddl_activity", "connection_activity", "ddl_command_events", "role_requests", "offboard_requests",
               "server_log", "team_requests", "archived_log_lines", "role_request_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str] | None = None):
    """The two results are equal as multisets of rows."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        sa, se = set(actual), set(expected)
        extra = [r for r in a if r not in se][:5]
        missing = [r for r in e if r not in sa][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; columns={columns}\n"
                             f"unexpected: {extra}\nmissing: {missing}")


def assert_order(rows: list[tuple], spec: list[tuple[int, bool]]):
    """``spec`` is a list of (column position, descending)."""
    for prev, cur in zip(rows, rows[1:]):
        for pos, desc in spec:
            p, c = prev[pos], cur[pos]
            if p == c:
                continue
            if p is None or c is None:
                break
            assert (p > c) if desc else (p < c), f"order broken between {prev} and {cur}"
            break
