"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = ["stock_prices", "feed_responses", "securities", "holdings", "expected_returns",
          "covariances", "headlines", "sentiment_calls",
          "corporate_actions"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9,
                     abs_tol: float = 1e-9) -> int:
    """Both sides hold the same bag of rows (columns by position, floats within tolerance)."""
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    assert len(spark_df.columns) == len(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
