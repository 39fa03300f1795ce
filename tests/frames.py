"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from vitalwave.schemas import INPUTS

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in row) for row in res.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when both give the same rows (floats within tolerance), else a message."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: spark={len(srows)} duckdb={len(drows)}"
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    for a, b in zip(srows, drows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: spark={a} duckdb={b}"
    return None
