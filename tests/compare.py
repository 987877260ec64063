"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, _cell(x)) for k, x in v))
    if hasattr(v, "item"):
        return v.item()
    return v


def _cell(x):
    """Map cells are JSON value text; equal numbers may be written differently."""
    if isinstance(x, str):
        try:
            return ("n", round(float(x), 6)) if x.strip() and x.strip()[0] in "-0123456789" else ("s", x)
        except ValueError:
            return ("s", x)
    return ("s", x)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, root: str, sql: str, columns: list[str] | None = None):
    expected = duck(root, sql)
    columns = columns or list(df.columns)
    got = df.toPandas()
    assert list(expected.columns)[: len(columns)] == columns or set(columns) <= set(expected.columns), \
        (list(expected.columns), columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected\nonly in Spark: {only_g}\nonly in SQL: {only_e}")
