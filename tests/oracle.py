"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["retail_price_captures", "transport_use", "transport_releases", "feed_observations"]


def duck_connection(input_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(input_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.6g" % v))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-9, check_columns=True):
    rel_result = con.sql(sql)
    duck_cols = rel_result.columns
    duck_rows = [tuple(_norm(v) for v in r) for r in rel_result.fetchall()]
    if check_columns:
        assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    spark_rows.sort(key=_sort_key)
    duck_rows.sort(key=_sort_key)
    for s, d in zip(spark_rows, duck_rows):
        assert len(s) == len(d)
        assert all(_close(a, b, rel) for a, b in zip(s, d)), (s, d)


def assert_same_frames(left, right, rel=1e-9):
    """Two DataFrames hold the same rows (floats within ``rel``)."""
    assert left.columns == right.columns
    a = sorted((tuple(_norm(v) for v in r) for r in left.collect()), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right.collect()), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), (x, y)
