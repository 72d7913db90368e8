"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["dealer_listings", "birth_counts", "us_ad_feed", "eu_ad_feed", "us_ad_csv", "tracked_listings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9):
    """The Spark result and the DuckDB statement give the same columns and the same rows as multisets."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = normalise(expected.fetchall(), digits)
    assert list(spark_df.columns) == names, f"columns {spark_df.columns} != {names}"
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
