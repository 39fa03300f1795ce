"""Every query with reference SQL gives the same rows as its DuckDB statement.

The queries run over the sf0.01 tables and over the small table set with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import pytest

from frames import diff, duckdb_views
from vitalwave import sqlspec
from vitalwave.plans import jobs
from vitalwave.streaming import jobs as stream_jobs


def _named_jobs() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


JOBS = _named_jobs()
CHECKED = sorted(n for n in JOBS if n in sqlspec.available())
# Streams and whole jobs are checked once, on sf0.01; they repeat batch logic.
SLOW = {n for n in CHECKED if n.startswith("stream_") or n.endswith("_report")}


def test_most_queries_have_reference_sql():
    assert len(CHECKED) >= 70


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_sf001(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    con = duckdb_views(folder)
    assert diff(JOBS[name](spark, folder), con, sqlspec.statement(name)) is None


@pytest.mark.parametrize("name", [n for n in CHECKED if n not in SLOW])
def test_matches_reference_sql_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no table set with odd rows next to the scale folders")
    con = duckdb_views(folder)
    assert diff(JOBS[name](spark, folder), con, sqlspec.statement(name)) is None
