"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as _dt
import math
from collections import defaultdict

import duckdb
import pandas as pd

SNAPSHOT_TABLES = ["flight_records", "landing_files", "processed_log", "file_events",
                   "carrier_month_state", "route_year_state", "lineitem", "events"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SNAPSHOT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_equal, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and (
            math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) or math.isnan(a) and math.isnan(b))
    return a == b


def _unmatched(a: list[tuple], b: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Rows left over after each row of ``a`` took an equal one of ``b`` with the same exact values."""
    exact = lambda row: tuple(str(x) for x in row if not isinstance(x, (float, tuple)))
    waiting = defaultdict(list)
    for row in b:
        waiting[exact(row)].append(row)
    left = []
    for row in a:
        partners = waiting[exact(row)]
        match = next((i for i, other in enumerate(partners) if _equal(row, other)), None)
        if match is None:
            left.append(row)
        else:
            partners.pop(match)
    return left, [row for rows in waiting.values() for row in rows]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str | None:
    """None when the two row multisets are equal, else a short report."""
    only_a, only_b = _unmatched(spark_rows, duck_rows)
    if not only_a and not only_b:
        return None
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; only spark: {only_a[:limit]}; "
            f"only duckdb: {only_b[:limit]}")
