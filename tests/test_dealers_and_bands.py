"""Dealer, price and window statistics on a few made-up rows whose answers were worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlens.operators import dealers, live, market, pricing


def test_dealer_inventory_summary(spark):
    day = dt.date(2020, 1, 1)
    later = lambda n: day + dt.timedelta(days=n)
    rows = [
        ("x", "A", day, later(10), 200.0, 100.0), ("x", "A", day, later(10), 200.0, 100.0),  # an exact repeat
        ("x", "A", later(30), later(50), 200.0, 250.0), ("x", None, day, None, 0.0, 90.0),
        ("y", "A", None, day, None, None), (None, "B", day, later(3), 400.0, 100.0),
    ]
    table = spark.createDataFrame(rows, "dealer_id string, vin string, first_seen date, last_seen date, msrp double, ask_price double")
    got = {r.dealer_id: tuple(r)[1:] for r in dealers.dealer_inventory_summary(table).collect()}
    assert got == {"x": (3, 1, 15.0, 13.0), "y": (1, 1, None, None), None: (1, 1, 3.0, 75.0)}


def test_dealer_price_positioning(spark):
    rows = [
        ("x", "m", "b", 2018, 10.0), ("y", "m", "b", 2018, 30.0),
        ("x", "m", None, None, 8.0), ("z", "m", None, None, 24.0),  # missing keys match each other
        ("z", "m", "b", 2018, 0.0), ("w", "m", "b", 2018, None),
    ]
    table = spark.createDataFrame(rows, "dealer_id string, model string, brand string, model_year int, ask_price double")
    assert sorted(map(tuple, dealers.dealer_price_positioning(table).collect())) == [
        ("x", 2, 0.5, 0.0), ("y", 1, 1.5, 1.0), ("z", 1, 1.5, 1.0)]


def test_bands_of_days_on_market(spark):
    day = dt.date(2020, 1, 1)
    spans = [-1, 0, 6, 7, 29, 30, 89, 90, None, 400]
    rows = [(day, None if n is None else day + dt.timedelta(days=n)) for n in spans] + [(None, day), (dt.date(2019, 5, 5), dt.date(2019, 5, 6))]
    table = spark.createDataFrame(rows, "first_seen date, last_seen date")
    got = {(r.posting_year, r.band): (r.ads, r.share) for r in market.days_on_market_distribution(table).collect()}
    assert got == {
        (2020, "negative"): (1, 0.1), (2020, "0-6"): (2, 0.2), (2020, "7-29"): (2, 0.2), (2020, "30-89"): (2, 0.2),
        (2020, "90+"): (2, 0.2), (2020, "unknown"): (1, 0.1), (2019, "0-6"): (1, 1.0),
    }


@pytest.fixture(scope="module")
def curve(spark):
    """A car that doubles in price with each newer year, and one with too few years to fit."""
    rows = [("m", "b", 2018, 100.0, None, 4), ("m", "b", 2019, 200.0, None, 1), ("m", "b", 2020, 400.0, None, 2),
            ("m", "b", 2017, 0.0, None, 1), ("it's", "b", 2019, 50.0, -5.0, 3), ("it's", "b", 2020, 55.0, None, 1)]
    return spark.createDataFrame(rows, "model string, brand string, model_year int, avg_price double, price_diff double, cars long")


def test_depreciation_rate_fit(curve):
    (row,) = pricing.depreciation_rate_fit(curve).collect()
    assert (row.model, row.years) == ("m", 3)
    assert row.annual_decline == pytest.approx(0.5)


def test_price_dashboard_takes_the_model_literally(spark, curve):
    rows = pricing.price_dashboard(spark, curve.unionAll(curve), "it's").collect()
    assert [tuple(r) for r in rows] == [("b", "it's", 2020, 55.0, None, 1), ("b", "it's", 2019, 50.0, -5.0, 3)]
    assert pricing.price_dashboard(spark, curve, "m' OR '1' = '1").count() == 0


def test_top_states_per_window(spark):
    rows = [(0, "ca", 3), (0, None, 3), (0, "ny", 5), (30, "ny", 1)]
    counts = spark.createDataFrame(rows, "second int, state string, ads long").select(
        F.timestamp_seconds("second").alias("window_start"), F.timestamp_seconds(F.col("second") + 60).alias("window_end"), "state", "ads")
    top = live.top_states_per_window(counts, k=2).select(F.unix_timestamp("window_start"), "state", "ads", "rank")
    assert sorted(map(tuple, top.collect()), key=str) == [(0, "ny", 5, 1), (0, None, 3, 2), (30, "ny", 1, 1)]
