"""The listing analyses on a dozen hand-made rows whose answers were worked by hand."""

from __future__ import annotations

import pytest

from motorlens.operators import cleaning, dedup, market, pricing
from motorlens.schemas import RAW_LISTING_COLUMNS

# Made-up listings: vin, firstSeen, lastSeen, msrp, askPrice, mileage, isNew, brandName, modelName,
# vf_ModelYear, vf_Seats, dealerId. Repeated ads, a bad date, a decimal year and blanks are on purpose.
ROWS = [
    ("A", "2018-06-01", "2018-06-11", "20000", "18000", "10000", "False", "Toyota", "Corolla", "2018", "5", "d1"),
    ("A", "2018-06-01", "2018-06-05", "20000", "18000", "10000", "False", "Toyota", "Corolla", "2018", "5", "d2"),
    ("A", "2019-02-01", "2019-02-21", "20000", "15000", "8000", "False", "Toyota", "Corolla", "2018", "5", "d1"),
    ("B", "2018-05-31", "2018-06-15", "20000", "22000", "0", "True", "Toyota", "Corolla", "2020", "5", "d1"),
    ("C", "2019-03-01", "2019-03-31", "20000", "19000", "0", "False", "Toyota", "Corolla", "2019", None, "d2"),
    ("D", "2019-03-15", "2019-03-25", "0", "15000", "40000", "False", "Toyota", "Corolla", "2017", "4", "d2"),
    ("E", "2020-06-30", "2020-07-10", "20000", "13000", None, "False", "Toyota", "Corolla", "2016", "5", "d3"),
    ("F", "2020-07-01", "2020-07-06", "20000", "12000", "70000", None, "Toyota", "Corolla", "2015", "5", "d3"),
    ("G", "2018-09-01", "2018-09-09", "40000", "32000", None, "True", "Ford", "Escape", "2018", "7", "d4"),
    ("H", "2019-09-01", None, "40000", "500000", "0", None, "Ford", "Escape", "2019", "7", "d4"),
    ("I", "2017-12-31", "2018-01-10", "40000", "0", "5", "True", "Ford", "Escape", "2021", "8", "d4"),
    ("J", "not-a-date", "2019-01-01", "abc", "11500", "90000", "False", "Toyota", "Corolla", "2014.0", "5", "d5"),
]
FIELDS = ["vin", "firstSeen", "lastSeen", "msrp", "askPrice", "mileage", "isNew", "brandName", "modelName",
          "vf_ModelYear", "vf_Seats", "dealerId"]


@pytest.fixture(scope="module")
def raw(spark):
    full = [tuple(dict(zip(FIELDS, r)).get(c) for c in RAW_LISTING_COLUMNS) for r in ROWS]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_LISTING_COLUMNS))


@pytest.fixture(scope="module")
def listings(raw):
    return cleaning.clean_listings(raw)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning_keeps_every_row(listings):
    rows = listings.collect()
    assert len(rows) == 12
    j = [r for r in rows if r.vin == "J"][0]
    assert j.first_seen is None and j.msrp is None and j.model_year == 2014


def test_dedup_counts_and_choice(listings):
    ads = dedup.distinct_ads(listings)
    vehicles = dedup.distinct_vehicles(listings)
    assert ads.count() == 11 and vehicles.count() == 10
    a_ad = ads.filter("vin = 'A' and first_seen = '2018-06-01'").collect()[0]
    assert a_ad.dealer_id == "d1"  # the latest last_seen wins
    a_vehicle = vehicles.filter("vin = 'A'").collect()[0]
    assert a_vehicle.dealer_id == "d1" and str(a_vehicle.first_seen) == "2018-06-01"


def test_dedup_is_idempotent_and_order_free(listings):
    once = dedup.distinct_ads(listings)
    twice = dedup.distinct_ads(once)
    shuffled = dedup.distinct_ads(listings.repartition(5).orderBy("dealer_id"))
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_days_on_market(listings):
    got = as_dict(market.days_on_market(dedup.distinct_ads(listings)), "posting_year", "avg_days")
    assert got == {2018: 11.0, 2019: 20.0, 2020: 8.0}


def test_msrp_discount(listings):
    assert market.msrp_discount(dedup.distinct_ads(listings)).collect()[0][0] == -128.0


def test_plausible_and_relisting(listings):
    plausible = market.plausible_listings(dedup.distinct_ads(listings))
    assert plausible.count() == 6
    counts = as_dict(market.relisting_counts(plausible), "vin", "ads")
    assert counts == {"A": 2, "B": 1, "F": 1, "G": 1, "I": 1}
    history = market.vehicle_history(plausible, "A").collect()
    assert [str(r.first_seen) for r in history] == ["2018-06-01", "2019-02-01"]


def test_price_curve(listings):
    curve = pricing.price_curve(listings)
    corolla = {r.model_year: (r.avg_price, r.price_diff) for r in curve.filter("model = 'Corolla'").collect()}
    assert corolla == {
        2020: (22000.0, None), 2019: (19000.0, -3000.0), 2018: (17000.0, -2000.0), 2017: (15000.0, -2000.0),
        2016: (13000.0, -2000.0), 2015: (12000.0, -1000.0), 2014: (11500.0, -500.0),
    }
    escape = curve.filter("model = 'Escape'").collect()
    assert [(r.model_year, r.avg_price, r.price_diff) for r in escape] == [(2018, 32000.0, None)]
    literal = pricing.price_curve_as_written(listings).filter("model = 'Corolla' and model_year = 2020").collect()
    assert literal[0].price_diff == -10000.0


def test_depreciation_phases(listings):
    phases = pricing.depreciation_phases(pricing.price_curve(listings)).collect()
    corolla = [r for r in phases if r.model == "Corolla"][0]
    assert (corolla.early_avg_diff, corolla.late_avg_diff) == (-2250.0, -750.0)
    history = pricing.model_price_history(pricing.price_curve(listings)).collect()
    assert [r.age_rank for r in history] == list(range(7))


def test_mileage_by_model_year(listings):
    got = as_dict(market.mileage_by_model_year(dedup.distinct_vehicles(listings)), "model_year", "avg_mileage")
    assert got == {2020: 0.0, 2018: 10000.0, 2017: 40000.0, 2015: 70000.0, 2014: 90000.0}


def test_monthly_ad_volume(listings):
    got = as_dict(market.monthly_ad_volume(listings), "month", "ads")
    assert got == {"2018-6": 2, "2019-3": 2, "2018-9": 1, "2019-2": 1, "2019-9": 1, "2020-6": 1}


def test_top_brand_per_year(listings):
    rows = market.top_brand_per_year(dedup.distinct_vehicles(listings)).collect()
    assert sorted((r.brand, r.posting_year, r.ads) for r in rows if r.posting_year) == [
        ("Ford", 2017, 1), ("Toyota", 2018, 2), ("Toyota", 2019, 2), ("Toyota", 2020, 2),
    ]
    assert [(r.brand, r.ads) for r in rows if r.posting_year is None] == [("Toyota", 1)]
    assert market.top_brand_per_year_as_written(dedup.distinct_vehicles(listings)).count() == 17


def test_seats_vs_births(spark, listings):
    # Made-up births lookup: 2016, 2018 and 2019 known, 2020 blank.
    births = cleaning.clean_births(spark.createDataFrame(
        [("2016", "1100"), ("2018", "1000.0"), ("2019", "900"), ("2020", "")], "Year string, NumOfChildren string"))
    rows = market.seats_vs_births(dedup.distinct_vehicles(listings), births).collect()
    assert sorted(map(tuple, rows)) == [(2018, 5.67, 1000.0), (2019, 5.5, 900.0)]


def test_statistics_by_brand(listings):
    ads, vehicles = dedup.distinct_ads(listings), dedup.distinct_vehicles(listings)
    share = {(r.posting_year, r.brand): (r.vehicles, r.share) for r in market.brand_share_by_year(vehicles).collect()}
    assert share == {(2017, "Ford"): (1, 1.0), (2018, "Toyota"): (2, 2 / 3), (2018, "Ford"): (1, 1 / 3),
                     (2019, "Toyota"): (2, 2 / 3), (2019, "Ford"): (1, 1 / 3), (2020, "Toyota"): (2, 1.0)}
    discount = {(r.posting_year, r.brand): (r.ads, r.avg_discount_pct) for r in market.msrp_discount_by_brand_year(ads).collect()}
    assert discount == {(2018, "Toyota"): (2, 0), (2019, "Toyota"): (2, 15), (2020, "Toyota"): (2, 38),
                        (2018, "Ford"): (1, 20), (2019, "Ford"): (1, -1150)}
    days = {(r.posting_year, r.brand): (r.ads, r.avg_days) for r in market.days_on_market_by_brand(ads).collect()}
    assert days == {(2018, "Toyota"): (2, 13), (2019, "Toyota"): (3, 20), (2020, "Toyota"): (2, 8),
                    (2018, "Ford"): (1, 8), (2019, "Ford"): (1, None)}
    assert [tuple(r) for r in market.annual_mileage_by_brand(vehicles).collect()] == [("Toyota", 3, 11667)]


def test_price_drops(listings):
    plausible = market.plausible_listings(dedup.distinct_ads(listings))
    rows = market.price_drops_per_vehicle(plausible).collect()
    assert [tuple(r) for r in rows] == [("A", 2, 18000.0, 15000.0, 1, 3000.0)]


def test_quality_views(raw):
    bad = cleaning.quarantine_bad_listings(raw).collect()
    assert [(r.vin, r.bad_columns) for r in bad] == [("J", ["firstSeen", "msrp"])]
    quality = {r.column_name: (r.rows, r.missing, r.unreadable) for r in cleaning.listing_field_quality(raw).collect()}
    assert quality["firstSeen"] == (12, 0, 1)
    assert quality["lastSeen"] == (12, 1, 0)
    assert quality["vf_Seats"] == (12, 1, 0)
    assert quality["isNew"] == (12, 2, 0)


def test_as_written_flags(listings):
    vehicles = dedup.distinct_vehicles(listings)
    assert market.top_brand_per_year(vehicles, as_written=True).count() == 17
    literal = pricing.price_curve(listings, as_written=True).filter("model = 'Corolla' and model_year = 2020").first()
    assert literal.price_diff == -10000.0
