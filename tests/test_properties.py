"""Results do not depend on the order or partitioning of the input rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from motorlens.operators import cleaning, dealers, dedup, market, pricing
from tests.compare import normalise

ANALYSES = {
    "distinct_vehicles": lambda l: dedup.distinct_vehicles(l),
    "days_on_market": lambda l: market.days_on_market(dedup.distinct_ads(l)),
    "relisting_counts": lambda l: market.relisting_counts(market.plausible_listings(dedup.distinct_ads(l))),
    "top_brand_per_year": lambda l: market.top_brand_per_year(dedup.distinct_vehicles(l)),
    "price_curve": lambda l: pricing.price_curve(l),
    "price_curve_as_written": lambda l: pricing.price_curve_as_written(l),
    "price_drops_per_vehicle": lambda l: market.price_drops_per_vehicle(market.plausible_listings(dedup.distinct_ads(l))),
    "dealer_inventory_summary": lambda l: dealers.dealer_inventory_summary(l),
}


@pytest.fixture(scope="module")
def listings(spark, tables_root):
    return cleaning.clean_listings(spark.read.parquet(os.path.join(tables_root, "odd", "dealer_listings.parquet")))


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_shuffled_input_gives_the_same_answer(listings, name):
    shuffled = listings.repartition(7).orderBy(F.rand(seed=7))
    a = normalise([tuple(r) for r in ANALYSES[name](listings).collect()])
    b = normalise([tuple(r) for r in ANALYSES[name](shuffled).collect()])
    assert a == b
