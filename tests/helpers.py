"""Helpers for the tests: the test-data folder, DuckDB views over it, row comparison."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=_key)


def sql_rows(con, sql):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    actual = rows_of(df, cols)
    if actual == expected:
        return
    have, want = set(actual), set(expected)
    missing = [r for r in expected if r not in have][:5]
    extra = [r for r in actual if r not in want][:5]
    raise AssertionError(f"missing={missing} extra={extra} ({len(actual)} vs {len(expected)} rows)")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    if folder not in _DUCK:
        con = duckdb.connect()
        for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            name = os.path.basename(f)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
        _DUCK[folder] = con
    return _DUCK[folder]
