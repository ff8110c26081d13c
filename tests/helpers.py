"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def sf(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str, sql: str, tables: tuple[str, ...]) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Make values from Spark and DuckDB comparable."""
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(r):
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in r)


def _close(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        return (x is not None and y is not None
                and math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9))
    return x == y


def rows_of(df, columns) -> list[tuple]:
    """Sorted, normalised tuples from a Spark or pandas DataFrame."""
    if hasattr(df, "toPandas"):
        df = df.toPandas()
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    out = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, columns) -> None:
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)
