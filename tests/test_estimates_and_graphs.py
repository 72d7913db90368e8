"""Dealer networks against a plain union-find, approximate estimates against
exact answers, and the learned models against a constant baseline on held-out ads."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from motorlens.functions.vin import vin_is_valid
from motorlens.operators import cleaning, dealers, dedup, feeds, live, market, models, pricing
from motorlens.plans import queries
from motorlens.schemas import CLEAN_LISTING_SCHEMA


@pytest.fixture(scope="module")
def listings(spark, tables_root):
    return cleaning.clean_listings(spark.read.parquet(os.path.join(tables_root, "sf0.01", "dealer_listings.parquet")))


def _union_find(pairs, max_dealers):
    by_vin = defaultdict(set)
    for vin, dealer in pairs:
        by_vin[vin].add(dealer)
    parent = {d: d for _, d in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ds in by_vin.values():
        if len(ds) > max_dealers:
            continue
        ds = sorted(ds)
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    return {d: (min(m), len(m)) for m in groups.values() for d in m}


@pytest.mark.parametrize("max_dealers", [50, 3])
def test_dealer_networks_match_union_find(listings, max_dealers):
    pairs = [(r.vin, r.dealer_id) for r in listings.filter("vin IS NOT NULL AND dealer_id IS NOT NULL")
             .select("vin", "dealer_id").distinct().collect()]
    want = _union_find(pairs, max_dealers)
    got = {r.dealer_id: (r.component, r.size) for r in dealers.dealer_network_components(listings, max_dealers).collect()}
    assert got == want


def test_approx_distinct_vehicles_within_bounds(listings):
    exact = {(r.y, r.m): r.n for r in listings.filter("first_seen IS NOT NULL").groupBy(
        F.year("first_seen").alias("y"), F.month("first_seen").alias("m")).agg(F.countDistinct("vin").alias("n")).collect()}
    for r in market.approx_distinct_vehicles_by_month(listings).collect():
        n = exact[(r.posting_year, r.posting_month)]
        assert abs(r.distinct_vins_est - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_distinct_vins_within_bounds(spark, tables_root):
    ads = feeds.decode_us_ads(spark.read.parquet(os.path.join(tables_root, "sf0.01", "us_ad_feed.parquet")))
    valid = ads.filter(vin_is_valid("vin"))
    exact = {r.state: (r.ads, r.n) for r in valid.groupBy("state").agg(
        F.count(F.lit(1)).alias("ads"), F.countDistinct(F.upper("vin")).alias("n")).collect()}
    got = live.approx_distinct_vins(ads).collect()
    assert len(got) == len(exact)
    for r in got:
        ads_n, n = exact[r.state]
        assert r.ads == ads_n
        assert abs(r.distinct_vins_est - n) <= (2 if n < 20 else 0.1 * n)


def test_price_quantiles_within_rank_bounds(listings):
    kept = listings.filter("ask_price > 0 AND ask_price < 500000 AND model_year < 2021")
    prices = defaultdict(list)
    for r in kept.select("model", "brand", "ask_price").collect():
        prices[(r.model, r.brand)].append(r.ask_price)
    for r in pricing.approx_price_quantiles_by_model(listings).collect():
        values = sorted(prices[(r.model, r.brand)])
        assert r.cars == len(values)
        slack = math.floor(0.01 * len(values))
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _rmse(df, truth, guess):
    return df.select(F.sqrt(F.avg((F.col(truth) - F.col(guess)) ** 2))).first()[0]


def test_price_model_beats_the_mean_on_held_out_ads(listings):
    scored = models.price_model(dedup.distinct_ads(listings)).withColumn("log_price", F.log("ask_price")).withColumn(
        "log_fair", F.log("fair_price"))
    assert scored.count() == dedup.distinct_ads(listings).count() and scored.filter("fair_price is null").isEmpty()
    scored = scored.filter("ask_price > 0 and ask_price < 500000")
    train_mean = scored.filter("split = 'train'").agg(F.avg("log_price")).first()[0]
    test = scored.filter("split = 'test'").withColumn("baseline", F.lit(train_mean))
    assert test.count() > 100
    assert _rmse(test, "log_price", "log_fair") < 0.9 * _rmse(test, "log_price", "baseline")


def test_time_to_sell_model_learns_a_planted_signal(spark):
    # Made-up ads whose days on market grow with the discount from list price.
    rows = []
    for i in range(4000):
        msrp = 20000.0 + (i % 50) * 100
        ask = msrp * (0.7 + (i % 30) / 100)
        days = int(5 + (1 - ask / msrp) * 200 + (i * 7919) % 11)
        rows.append((f"v{i}", i % 900, msrp, ask, f"b{i % 5}", 2010 + i % 10, float(i % 97) * 1000, days))
    df = spark.createDataFrame(rows, "vin string, day int, msrp double, ask_price double, brand string, "
                                     "model_year int, mileage double, days int")
    ads = df.select("vin", F.date_add(F.lit("2019-01-01").cast("date"), F.col("day")).alias("first_seen"), "msrp",
                    "ask_price", "brand", "model_year", "mileage", "days").withColumn(
        "last_seen", F.date_add("first_seen", F.col("days"))).drop("days")
    # Some are still on offer, and one has no price: they get an estimate too.
    hidden = ads.withColumn("last_seen", F.when(F.col("first_seen") < "2020-06-01", F.col("last_seen"))).withColumn(
        "ask_price", F.when(F.col("vin") != "v1", F.col("ask_price")))
    scored = models.predict_time_to_sell(models.fit_time_to_sell(hidden), hidden)
    assert scored.count() == 4000 and scored.filter("predicted_days is null or predicted_days < 0").isEmpty()
    later = scored.join(ads.select("vin", F.datediff("last_seen", "first_seen").alias("truth")), "vin").filter("first_seen >= '2020-01-01'")
    middle = ads.filter("first_seen < '2020-01-01'").agg(F.median(F.datediff("last_seen", "first_seen"))).first()[0]
    errors = later.agg(F.avg(F.abs(F.col("truth") - F.col("predicted_days"))), F.avg(F.abs(F.col("truth") - F.lit(middle)))).first()
    assert errors[0] < 0.5 * errors[1]


def test_dealer_networks_on_a_long_chain_and_a_placeholder(spark):
    # Made-up listings: vehicle i is listed by dealers i and i+1 (a 200-dealer chain), and one
    # placeholder VIN is listed by 60 otherwise unrelated dealers.
    rows = [(f"v{i}", f"d{i:03d}") for i in range(199)] + [(f"v{i}", f"d{i + 1:03d}") for i in range(199)]
    rows += [("placeholder", f"x{j:02d}") for j in range(60)]
    listings = spark.createDataFrame(rows, "vin string, dealer_id string")
    got = {r.dealer_id: (r.component, r.size) for r in dealers.dealer_network_components(listings).collect()}
    assert all(got[f"d{i:03d}"] == ("d000", 200) for i in range(200))
    assert all(got[f"x{j:02d}"] == (f"x{j:02d}", 1) for j in range(60))


def test_a_year_at_the_end_of_its_range_gets_estimates(spark):
    """A made-up listing whose model year is the smallest integer."""
    day = dt.date(2019, 5, 1)
    rows = [(f"v{k}", day, day + dt.timedelta(k % 9), 20000.0, 15000.0 + k, 10.0, False, "a", "b", -2**31 if k == 3 else 2015, 5, "1") for k in range(60)]
    ads = spark.createDataFrame(rows, CLEAN_LISTING_SCHEMA)
    assert market.annual_mileage_by_brand(ads).count() == 1
    assert models.price_model(ads).count() == 60
    assert models.predict_time_to_sell(models.fit_time_to_sell(ads), ads).count() == 60
