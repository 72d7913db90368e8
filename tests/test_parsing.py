"""Lenient text readers: every malformed value becomes NULL, never an error."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlens.functions import parsing


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_dates(spark):
    values = ["2018-07-04", "2018-7-4", "2019-02-30", "2019-13-01", "2018/07/04", "not-a-date", "", None,
              "20180-01-01", "2020-02-29", " 2018-07-04", "07/04/2019"]
    assert _one(spark, parsing.to_date, values) == [
        dt.date(2018, 7, 4), dt.date(2018, 7, 4), None, None, None, None, None, None, None, dt.date(2020, 2, 29),
        None, None,
    ]


def test_doubles(spark):
    values = ["27995", "27995.0", " 12.5 ", "1e3", "-1", "NaN", "Infinity", "call", "", None, "1e400", ".5", "5.",
              "1.5e5", "+3"]
    assert _one(spark, parsing.to_double, values) == [
        27995.0, 27995.0, 12.5, 1000.0, -1.0, None, None, None, None, None, None, 0.5, 5.0, 150000.0, 3.0,
    ]


def test_ints(spark):
    values = ["2018", "2018.0", "2014.7", "-2014.7", " 2015", "2147483647", "2147483648", "-2147483648", "n/a", "",
              None, "5.0", "1e3"]
    assert _one(spark, parsing.to_int, values) == [
        2018, 2018, 2014, -2014, 2015, 2147483647, None, -2147483648, None, None, None, 5, 1000,
    ]


def test_booleans(spark):
    assert _one(spark, parsing.to_bool, ["True", "false", "TRUE", " true", "yes", None]) == [
        True, False, True, None, None, None,
    ]


def test_strict_long_and_date_prefix(spark):
    assert _one(spark, parsing.to_long_strict, ["7300000033", "12.0", " 1", None]) == [7300000033, None, None, None]
    assert _one(spark, parsing.to_date_prefix, ["2024-02-11T09:14:03-0500", "2024-2-11", "x"]) == [
        dt.date(2024, 2, 11), None, None,
    ]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (-0.4,)], "x double")
    assert [r[0] for r in df.select(parsing.round_half_up("x")).collect()] == [3.0, -3.0, 1.0, 0.0]
    assert [r[0] for r in df.select(parsing.round_half_up("x", 2)).collect()][2] == 1.01


def test_lenient_cast_by_type_name(spark):
    df = spark.createDataFrame([("2014.0", "2018-7-4", "True", "12")], "a string, b string, c string, d string")
    row = df.select(parsing.lenient_cast(F.col("a"), "int"), parsing.lenient_cast(F.col("b"), "date"),
                    parsing.lenient_cast(F.col("c"), "boolean"), parsing.lenient_cast(F.col("d"), "bigint"),
                    parsing.lenient_cast(F.col("a"), "double")).first()
    assert tuple(row) == (2014, dt.date(2018, 7, 4), True, 12, 2014.0)


_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_LOOSE_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def _plain_double(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _plain_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    if not math.isfinite(v) or not (-2147483649.0 < v < 2147483648.0):
        return None
    return int(v)


def _plain_date(s):
    if s is None or not _LOOSE_DATE.fullmatch(s):
        return None
    y, m, d = (int(p) for p in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE naNI", max_size=9), min_size=400, max_size=400),
       st.lists(st.tuples(st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32), st.booleans()),
                min_size=300, max_size=300))
def test_readers_match_a_plain_statement(spark, numbers, dates):
    texts = [f"{y:04d}-{m}-{dd}" if pad else f"{y:04d}-{m:02d}-{dd:02d}" for y, m, dd, pad in dates]
    df = spark.createDataFrame([(n,) for n in numbers + ["1e400", "-0", "007", "2147483647.9"]], "s string")
    rows = df.select("s", parsing.to_double("s").alias("d"), parsing.to_int("s").alias("i")).collect()
    for r in rows:
        assert r.d == _plain_double(r.s), r.s
        assert r.i == _plain_int(r.s), r.s
    ddf = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in ddf.select("s", parsing.to_date("s").alias("d")).collect():
        assert r.d == _plain_date(r.s), r.s
