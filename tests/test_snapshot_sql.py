"""Every snapshot job against its DuckDB statement, on the smallest tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ontime.plans import duckdb_sql, tables
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

STATEMENTS = sorted(n for n in dir(duckdb_sql) if n.isupper() and not n.startswith("_"))
CASES = [(n.lower(), n) for n in STATEMENTS] + [("select_target_files", "LIST_SOURCE_FILES")]


def _dirs(base: str) -> list[str]:
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,statement", CASES)
def test_job_matches_sql(spark, data_dir, job, statement):
    for folder in _dirs(data_dir):
        con = duckdb_over(folder)
        got = rows_of_spark(getattr(tables, job)(spark, folder))
        want = rows_of_duckdb(con, getattr(duckdb_sql, statement))
        assert diff(got, want) is None, f"{folder}: {diff(got, want)}"
