"""Texts that end in a line break, and records whose first field is empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorlens.functions import to_date, to_double, to_int, vin_is_valid
from motorlens.operators.feeds import split_csv_record


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("2014", "11111111111111111", "2020-01-02"), ("2014\n", "11111111111111111\n", "2020-01-02\n")],
                                 "n string, vin string, day string")
    got = rows.select(to_int("n").alias("i"), to_double("n").alias("d"), vin_is_valid("vin").alias("v"),
                      to_date("day").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in got] == [(2014, 2014.0, True, True), (None, None, False, False)]


def test_an_empty_first_field_counts(spark):
    lines = {",b,c": ["", "b", "c"], "a,b": ["a", "b"], "": [""], ',"x,""y""",': ["", 'x,"y"', ""], ",": ["", ""]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_csv_record(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == lines
