"""The batch listing report: stage, answer the listing questions, publish.

Staging runs only when no complete staged table exists; raw rows with
unreadable values are also set aside in a quarantine folder beside it. The ad-level and
vehicle-level de-duplications and the price curve are each computed once,
with only the columns that the questions use, and reused by every question
that needs them. Results are written as
Parquet under ``results``; the two serving tables go to a relational
database when a JDBC address is given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators import cleaning, dedup, market, pricing
from motorlens.sources import files, jdbc

# What the report's questions read from the de-duplicated tables.
AD_COLUMNS = ["vin", "first_seen", "last_seen", "msrp", "ask_price", "mileage", "is_new"]
VEHICLE_COLUMNS = ["first_seen", "brand", "model_year", "mileage", "is_new", "seats"]


def listing_report(
    spark: SparkSession,
    raw_listings: str,
    raw_births: str,
    staged: str,
    results: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    raw_format: str = "csv",
    refresh: bool = False,
    parallel_writes: int = 4,
    multi_line: bool = False,
) -> DataFrame:
    """Run the whole report and return one row per result: its name, row count and folder."""
    listings = files.stage_listings(spark, raw_listings, staged, refresh=refresh, raw_format=raw_format,
                                    quarantine=f"{staged.rstrip('/')}_quarantine", multi_line=multi_line)
    births_raw = files.read_csv(spark, raw_births) if raw_format == "csv" else spark.read.format(raw_format).load(raw_births)
    births = cleaning.clean_births(births_raw)

    ads = dedup.distinct_ads(listings).select(*AD_COLUMNS).persist()
    vehicles = dedup.distinct_vehicles(listings).select(*VEHICLE_COLUMNS).persist()
    curve = pricing.price_curve(listings, ordered=False).persist()
    plausible = market.plausible_listings(ads)
    volume = market.monthly_ad_volume(listings)

    outputs = {
        "days_on_market": market.days_on_market(ads),
        "msrp_discount": market.msrp_discount(ads),
        "relisting_counts": market.relisting_counts(plausible),
        "price_curve": curve,
        "model_price_history": pricing.model_price_history(curve),
        "depreciation_phases": pricing.depreciation_phases(curve),
        "mileage_by_model_year": market.mileage_by_model_year(vehicles),
        "monthly_ad_volume": volume,
        "top_brand_per_year": market.top_brand_per_year(vehicles),
        "seats_vs_births": market.seats_vs_births(vehicles, births),
    }

    def write(name: str, df: DataFrame) -> tuple[str, int, str]:
        path = f"{results.rstrip('/')}/{name}"
        files.write_table(df, path)
        return name, spark.read.parquet(path).count(), path

    try:
        # Fill the shared caches once, then let the independent result writes run as concurrent jobs.
        for shared in (ads, vehicles, curve):
            shared.count()
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            summary = list(pool.map(lambda item: write(*item), outputs.items()))
        if jdbc_url:
            jdbc.publish_price_decline(curve, jdbc_url, jdbc_properties)
            jdbc.publish_monthly_ads(volume, jdbc_url, jdbc_properties)
    finally:
        for df in (ads, vehicles, curve):
            df.unpersist()
    return spark.createDataFrame(summary, "result string, rows long, path string").orderBy(F.col("result"))
