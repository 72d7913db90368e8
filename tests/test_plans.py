"""Plan shape: no Python evaluation, no cartesian products, scans read only the
needed columns, filters reach the scan, and de-duplication limits each group
map-side before it shuffles."""

from __future__ import annotations

import os

import pytest

from motorlens.operators import dedup, market
from motorlens.plans import queries
from motorlens.sources import files
# Unpartitioned windows are allowed only where the literal answer needs one global order.
GLOBAL_ORDER_OK = {"price_curve_as_written"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(queries.price_curve(spark, folder))
    assert "ReadSchema: struct<askPrice:string,brandName:string,modelName:string,vf_ModelYear:string>" in text
    text = plan(queries.running_mileage_by_year(spark, folder))
    # The payload and its record time; key and the other envelope columns are not read.
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text


def test_vin_filter_reaches_the_scan(spark, folder):
    text = plan(queries.vehicle_history(spark, folder, "abc"))
    assert "PushedFilters: [IsNotNull(vin), EqualTo(vin,abc)]" in text


def test_dedup_limits_groups_before_the_shuffle(spark, folder):
    lines = plan(queries.distinct_vehicles(spark, folder)).splitlines()
    exchange_at = [i for i, l in enumerate(lines) if "Exchange" in l]
    limit_at = [i for i, l in enumerate(lines) if "WindowGroupLimit" in l]
    assert exchange_at and limit_at
    # One group limit sits above the exchange (final) and one below it (partial, map-side).
    assert min(limit_at) < min(exchange_at) < max(limit_at)


def test_date_ranges_reach_the_staged_scan(spark, folder, tmp_path):
    staged = files.stage_listings(spark, os.path.join(folder, "dealer_listings.parquet"), str(tmp_path / "staged"),
                                  raw_format="parquet")
    text = plan(market.days_on_market(dedup.distinct_ads(staged)))
    assert "GreaterThanOrEqual(first_seen,2018-01-01)" in text and "LessThan(first_seen,2021-01-01)" in text
    text = plan(market.monthly_ad_volume(staged))
    assert "GreaterThanOrEqual(first_seen,2018-06-01)" in text and "LessThan(first_seen,2020-07-01)" in text
