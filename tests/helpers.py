"""Helpers shared by the tests: DuckDB over a table folder and row-set comparison."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL over the folder's tables, each registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, cols) -> pd.DataFrame:
    df = df[cols].copy()
    for c in cols:
        if df[c].dtype == object and df[c].notna().any():
            first = df[c].dropna().iloc[0]
            if hasattr(first, "year") and not isinstance(first, str):
                df[c] = pd.to_datetime(df[c])
            elif isinstance(first, (list, np.ndarray)):
                df[c] = df[c].map(lambda v: None if v is None else str(np.asarray(v).tolist()))
    return df.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, atol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows; numbers within ``atol``."""
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    cols = list(got.columns)
    a, b = _normalise(got, cols), _normalise(want, cols)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=atol, equal_nan=True)
        else:
            ok = np.array([(pd.isna(p) and pd.isna(q)) if (pd.isna(p) or pd.isna(q)) else str(p) == str(q)
                           for p, q in zip(x, y)])
        assert ok.all(), f"column {c}: {(~ok).sum()} rows differ, e.g. {x[~ok].iloc[0]!r} vs {y[~ok].iloc[0]!r}"
