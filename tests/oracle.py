"""Run reference SQL on DuckDB over the landed tables and compare with Spark."""

import math
import os

import duckdb
import pandas as pd

LANDED = ["businesses", "reviewers", "reviews", "tips", "checkins", "feed_lines", "feed_archives"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LANDED:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")]


def spark_rows(sdf, columns):
    return [tuple(_norm(getattr(r, c)) for c in columns) for r in sdf.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(sdf, tables_dir: str, sql: str, ordered: bool = False):
    columns = sdf.columns
    expected = duck(tables_dir, sql)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = spark_rows(sdf, columns)
    want = rows_of(expected, columns)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
