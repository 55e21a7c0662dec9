"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["tracking", "frame_lines", "rosters", "matches", "file_listing"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _same(a, b, tol: float, abs_tol: float = 0.0) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        diff = abs(float(a) - float(b))
        return diff <= tol * max(1.0, abs(float(a)), abs(float(b))) or diff <= abs_tol
    return a == b


def _norm(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.astype(object).itertuples(index=False):
        rows.append(tuple(None if (v is pd.NA or (isinstance(v, float) and math.isnan(v))) else v for v in rec))
    return rows


def assert_rows_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, *, tol: float = 1e-9,
                      col_tol: dict | None = None) -> None:
    """Same columns, same row count and equal values.

    Floats agree within a relative ``tol``; ``col_tol`` gives absolute
    tolerances per column (one unit in the last decimal of rounded values).
    """
    col_tol = col_tol or {}
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    sort_cols = list(key) if key else cols

    def sort(df):
        return df.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)

    a_rows = _norm(sort(actual))
    e_rows = _norm(sort(expected))
    bad = []
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, va, ve in zip(cols, ra, re_):
            if not _same(va, ve, tol, col_tol.get(c, 0.0)):
                bad.append((i, c, va, ve))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
