"""Serving-table shapes for the dashboard (the JDBC write itself needs a database)."""

from __future__ import annotations

import os

from motorlens.operators import cleaning, market, pricing
from motorlens.sources import jdbc


def test_serving_table_columns(spark, tables_root):
    listings = cleaning.clean_listings(spark.read.parquet(os.path.join(tables_root, "odd", "dealer_listings.parquet")))
    decline = jdbc.rename(pricing.price_curve(listings), jdbc.PRICE_DECLINE_NAMES)
    assert [(f.name, f.dataType.simpleString()) for f in decline.schema.fields] == [
        ("modelName", "string"), ("brandName", "string"), ("vf_ModelYear", "int"), ("MinPrice", "double"),
        ("MaxPrice", "double"), ("AvgPrice", "double"), ("TotalCars", "bigint"), ("PriceDiff", "double"),
    ]
    ads = jdbc.rename(market.monthly_ad_volume(listings), jdbc.NUM_OF_ADS_NAMES)
    assert [(f.name, f.dataType.simpleString()) for f in ads.schema.fields] == [
        ("PostingYear", "int"), ("PostingMonth", "int"), ("NumberOfAds", "bigint"), ("Month", "string"),
    ]
    assert ads.count() == market.monthly_ad_volume(listings).count()
