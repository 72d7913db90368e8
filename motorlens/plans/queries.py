"""Ready-to-run queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``dealer_listings``, ``birth_counts``, ``us_ad_feed``, ``eu_ad_feed``,
``us_ad_csv`` as ``<name>.parquet``) and returns the answer as a DataFrame.
Queries that must write (staging, round trips, streams) use a fresh folder
under the session's shared work root and read their output back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.functions.messages import encode_json
from motorlens.functions.parsing import read_as
from motorlens.operators import cleaning, comparisons, dealers, dedup, feeds, forecasts, inventory, live, market, models, pricing
from motorlens.plans.listing_report import listing_report
from motorlens.session import new_work_dir
from motorlens.sources import files
from motorlens.sources.ad_store import AdStore
from motorlens.sources.day_summaries import DaySummaries
from motorlens.streaming import jobs

ONCE = {"availableNow": True}


# ---------------------------------------------------------------- inputs

def raw_listings(spark: SparkSession, tables: str) -> DataFrame:
    return files.read_table(spark, tables, "dealer_listings")


def listings(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_listings(raw_listings(spark, tables))


def ads(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.distinct_ads(listings(spark, tables))


def vehicles(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.distinct_vehicles(listings(spark, tables))


def plausible(spark: SparkSession, tables: str) -> DataFrame:
    return market.plausible_listings(ads(spark, tables))


def births(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_births(files.read_table(spark, tables, "birth_counts"))


def us_messages(spark: SparkSession, tables: str) -> DataFrame:
    return files.read_table(spark, tables, "us_ad_feed")


def eu_messages(spark: SparkSession, tables: str) -> DataFrame:
    return files.read_table(spark, tables, "eu_ad_feed")


def us_ads(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The decoded US ads; with ``columns``, only those are parsed."""
    return feeds.decode_us_ads(us_messages(spark, tables), columns=columns or feeds.US_AD_COLUMNS)


def eu_ads(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.decode_eu_ads(eu_messages(spark, tables))


def curve(spark: SparkSession, tables: str) -> DataFrame:
    """The price curve as input to other analyses (not globally sorted)."""
    return pricing.price_curve(listings(spark, tables), ordered=False)


# ---------------------------------------------------------------- cleaning

def clean_listings(spark, tables):
    """Raw dealer listings typed into the twelve listing columns; no row dropped."""
    return listings(spark, tables)


def distinct_ads(spark, tables):
    """One listing row per ad, an ad being a (vin, first_seen) pair."""
    return ads(spark, tables)


def distinct_vehicles(spark, tables):
    """One listing row per vehicle (vin)."""
    return vehicles(spark, tables)


def plausible_listings(spark, tables):
    """Ads with a list price and believable mileage."""
    return plausible(spark, tables)


def clean_births(spark, tables):
    """The yearly births lookup, typed."""
    return births(spark, tables)


def quarantine_bad_listings(spark, tables):
    """Stage the listings with a quarantine folder beside them; return the quarantined rows."""
    work = new_work_dir(spark, "quarantine_bad_listings")
    files.stage_listings(spark, f"{tables}/dealer_listings.parquet", f"{work}/staged/listings",
                         raw_format="parquet", quarantine=f"{work}/quarantine/listings")
    return spark.read.parquet(f"{work}/quarantine/listings")


def listing_field_quality(spark, tables):
    """Per typed raw listing field: rows, missing values and unreadable values."""
    return cleaning.listing_field_quality(raw_listings(spark, tables))


def stage_listings(spark, tables):
    """Stage the raw listings into a fresh staged folder and read them back."""
    work = new_work_dir(spark, "stage_listings")
    return files.stage_listings(spark, f"{tables}/dealer_listings.parquet", f"{work}/staged/listings",
                                raw_format="parquet")


def listings_csv_round_trip(spark, tables):
    """Clean listings written as headed CSV and read back typed."""
    work = new_work_dir(spark, "listings_csv_round_trip")
    return files.csv_round_trip(spark, listings(spark, tables), f"{work}/listings_csv")


def read_staged_inferred(spark, tables):
    """Stage listings as headed CSV, then read them with inferred types."""
    work = new_work_dir(spark, "read_staged_inferred")
    staged = f"{work}/staged/listings_csv"
    files.stage_listings(spark, f"{tables}/dealer_listings.parquet", staged, raw_format="parquet", staged_format="csv")
    return files.read_csv_inferred(spark, staged)


# ---------------------------------------------------------------- market

def days_on_market(spark, tables):
    """Mean days an ad stays listed, per posting year 2018-2020."""
    return market.days_on_market(ads(spark, tables))


def msrp_discount(spark, tables):
    """Mean percentage of asking price below list price, over all ads."""
    return market.msrp_discount(ads(spark, tables))


def relisting_counts(spark, tables):
    """The twenty VINs with most plausible ads."""
    return market.relisting_counts(plausible(spark, tables))


def vehicle_history(spark, tables, vin: str | None = None):
    """History of one VIN; by default the most sighted VIN that names one model, so no placeholder."""
    if vin is None:
        seen = raw_listings(spark, tables).filter("vin is not null").groupBy("vin").agg(
            F.count(F.lit(1)).alias("n"), F.min("modelName").alias("least"), F.max("modelName").alias("most"))
        top = seen.filter("least = most").orderBy(F.desc("n"), "vin").first()
        vin = top["vin"] if top else None
    return market.vehicle_history(plausible(spark, tables), vin)


def mileage_by_model_year(spark, tables):
    """Mean mileage of vehicles per model year, newest first."""
    return market.mileage_by_model_year(vehicles(spark, tables))


def monthly_ad_volume(spark, tables):
    """Listing rows per posting month from 2018-06 to 2020-06, busiest first."""
    return market.monthly_ad_volume(listings(spark, tables))


def top_brand_per_year(spark, tables):
    """The brand or brands with most vehicles in each posting year."""
    return market.top_brand_per_year(vehicles(spark, tables))


def top_brand_per_year_as_written(spark, tables):
    """Brand counts matched to any year's maximum count (literal definition)."""
    return market.top_brand_per_year_as_written(vehicles(spark, tables))


def seats_vs_births(spark, tables):
    """Mean seats per posting year beside that year's births."""
    return market.seats_vs_births(vehicles(spark, tables), births(spark, tables))


def price_drops_per_vehicle(spark, tables):
    """For relisted vehicles: how often and how much the asking price fell."""
    return market.price_drops_per_vehicle(plausible(spark, tables))


def dealer_inventory_summary(spark, tables):
    """Per dealer: listings, vehicles, mean days listed and mean discount."""
    return dealers.dealer_inventory_summary(listings(spark, tables))


def dealer_price_positioning(spark, tables):
    """Per dealer: asking prices relative to the market for the same car."""
    return dealers.dealer_price_positioning(ads(spark, tables))


def annual_mileage_by_brand(spark, tables):
    """Per brand: mean mileage per year of age."""
    return market.annual_mileage_by_brand(vehicles(spark, tables))


def brand_share_by_year(spark, tables):
    """Each brand's share of vehicles per posting year."""
    return market.brand_share_by_year(vehicles(spark, tables))


def msrp_discount_by_brand_year(spark, tables):
    """Mean discount from list price per brand and posting year."""
    return market.msrp_discount_by_brand_year(ads(spark, tables))


def days_on_market_by_brand(spark, tables):
    """Mean days listed per brand and posting year."""
    return market.days_on_market_by_brand(ads(spark, tables))


def approx_distinct_vehicles_by_month(spark, tables):
    """Rows and an estimate of distinct vehicles per posting month."""
    return market.approx_distinct_vehicles_by_month(listings(spark, tables))


def dealer_network_components(spark, tables):
    """Dealers grouped into networks that list the same vehicles."""
    return dealers.dealer_network_components(listings(spark, tables))


def price_model(spark, tables):
    """A fair asking price per ad, learned from brand, model, year, mileage and new flag."""
    return models.price_model(ads(spark, tables))


def time_to_sell_model(spark, tables):
    """Expected days on market for every tracked ad; the learned model is saved and scores the ads from there."""
    tracked = dedup.distinct_ads(cleaning.clean_listings(files.read_table(spark, tables, "tracked_listings")))
    folder = new_work_dir(spark, "time-to-sell-model")
    models.fit_time_to_sell(tracked).write().save(folder)
    return models.predict_time_to_sell(PipelineModel.load(folder), tracked)


# ---------------------------------------------------------------- pricing

def price_curve(spark, tables):
    """Price by model year per model and brand, with the step to the next newer year."""
    return pricing.price_curve(listings(spark, tables))


def price_curve_as_written(spark, tables):
    """The price curve with its step taken over one global order of groups (literal definition)."""
    return pricing.price_curve_as_written(listings(spark, tables))


def model_price_history(spark, tables, model: str = "Corolla"):
    """One model's price curve (Corolla by default) with age ranks per brand."""
    return pricing.model_price_history(curve(spark, tables), model)


def depreciation_phases(spark, tables):
    """Mean yearly price step in early and later years of age, per series."""
    return pricing.depreciation_phases(curve(spark, tables))


def price_dashboard(spark, tables, model: str = "Corolla"):
    """The dashboard query: one model's curve, the model bound as a parameter."""
    return pricing.price_dashboard(spark, curve(spark, tables), model)


def depreciation_rate_fit(spark, tables):
    """Exponential depreciation rate per series, by least squares."""
    return pricing.depreciation_rate_fit(curve(spark, tables))


def approx_price_quantiles_by_model(spark, tables):
    """Approximate median and 90th percentile asking price per model and brand."""
    return pricing.approx_price_quantiles_by_model(listings(spark, tables))


# ---------------------------------------------------------------- feeds

def decode_us_ads(spark, tables):
    """US ad messages decoded into typed ad rows."""
    return us_ads(spark, tables)


def decode_us_ads_blank_as_null(spark, tables):
    """US ad messages decoded, empty text read as missing."""
    return feeds.decode_us_ads(us_messages(spark, tables), blank_as_null=True)


def decode_eu_ads(spark, tables):
    """European ad messages decoded, with integer mileage and year."""
    return eu_ads(spark, tables)


def validate_vins(spark, tables):
    """Check-digit verdict for every US ad's VIN."""
    return feeds.validate_vins(us_ads(spark, tables, "vin"))


def merge_feeds(spark, tables):
    """US and European ads in one feed with a market label."""
    return feeds.merge_feeds(us_ads(spark, tables, *feeds.MERGED_US_COLUMNS), eu_ads(spark, tables))


def encode_result_messages(spark, tables):
    """The busiest state windows encoded as keyless JSON messages."""
    return encode_json(live.busiest_state_windows(us_ads(spark, tables, "timestamp", "state")))


# ---------------------------------------------------------------- live statistics

def running_mileage_by_year(spark, tables):
    """Mean odometer per model-year text over the US feed."""
    return live.running_mileage_by_year(us_ads(spark, tables, "year", "odometer"))


def condition_leaderboard(spark, tables):
    """Ads in excellent condition per manufacturer, largest first."""
    return live.condition_leaderboard(us_ads(spark, tables, "manufacturer", "condition"))


def busiest_state_windows(spark, tables):
    """The ten busiest (sliding window, state) pairs over the whole feed."""
    return live.busiest_state_windows(us_ads(spark, tables, "timestamp", "state"))


def combined_mileage_by_year(spark, tables):
    """Mean odometer per year over both feeds."""
    return live.combined_mileage_by_year(merge_feeds(spark, tables))


def mileage_by_year_and_market(spark, tables):
    """Mean odometer per year, side by side for both feeds."""
    return live.mileage_by_year_and_market(merge_feeds(spark, tables))


def state_window_counts(spark, tables):
    """US ads per sliding window and state."""
    return live.state_window_counts(us_ads(spark, tables, "timestamp", "state"))


def top_states_per_window(spark, tables):
    """The ten busiest states within each sliding window."""
    return live.top_states_per_window(live.state_window_counts(us_ads(spark, tables, "timestamp", "state")))


def vin_validity_by_state(spark, tables):
    """Share of US ads per state with a valid VIN."""
    return live.vin_validity_by_state(us_ads(spark, tables, "vin", "state"))


def feed_quality_by_hour(spark, tables):
    """Per hour: messages, unparseable payloads, valid VINs, missing years."""
    return live.feed_quality_by_hour(us_messages(spark, tables))


def days_on_market_distribution(spark, tables):
    """Ads per posting year in bands of days listed."""
    return market.days_on_market_distribution(ads(spark, tables))


def repeated_vins_in_feed(spark, tables):
    """Valid VINs seen in two or more distinct US ads."""
    return live.repeated_vins_in_feed(us_ads(spark, tables, "vin", "id", "state"))


# ---------------------------------------------------------------- streaming jobs


# ---------------------------------------------------------------- stays and comparisons

def merge_listing_deliveries(spark, tables):
    """Merge the raw listings into a stored table of ads, one delivery per year in which ads were last seen."""
    work = new_work_dir(spark, "merge_listing_deliveries")
    last_seen = F.coalesce(F.year(read_as("date", F.col("lastSeen"))), F.lit(0))
    raw_listings(spark, tables).withColumn("delivery", last_seen).write.partitionBy("delivery").parquet(f"{work}/deliveries")
    store = AdStore(spark, f"{work}/ads")
    for row in spark.read.parquet(f"{work}/deliveries").select("delivery").distinct().orderBy("delivery").collect():
        store.merge(cleaning.clean_listings(spark.read.parquet(f"{work}/deliveries/delivery={row['delivery']}")))
    return store.read()


def daily_inventory(spark, tables):
    """Ads of each brand on the market day by day, with arrivals and departures."""
    return inventory.daily_inventory(ads(spark, tables))


def stay_survival_curve(spark, tables):
    """Share of each brand's ads still on offer after a number of days, those not yet gone included."""
    return inventory.stay_survival_curve(cleaning.clean_listings(files.read_table(spark, tables, "tracked_listings")))


def vehicle_stays(spark, tables):
    """How long each vehicle was on the market, with ads that follow each other closely taken together."""
    return inventory.vehicle_stays(ads(spark, tables))


def odometer_rollbacks(spark, tables):
    """Ads with a lower mileage than the same vehicle's ad before."""
    return inventory.odometer_rollbacks(plausible(spark, tables))


def used_price_index(spark, tables):
    """Monthly index of what dealers ask for the same cars."""
    return comparisons.used_price_index(listings(spark, tables))


def price_as_of_listing(spark, tables):
    """What another dealer last asked for the same car before."""
    return comparisons.price_as_of_listing(listings(spark, tables))


def vehicles_in_any_period(spark, tables):
    """About how many vehicles were advertised in each period of whole months, from stored summaries of its days."""
    summaries = DaySummaries(spark, f"{new_work_dir(spark, 'vehicles_in_any_period')}/days")
    summaries.add(listings(spark, tables))
    return summaries.vehicles_by_months()


def brand_volume_forecast(spark, tables):
    """Expected ads of each brand in the twelve months from July 2020 on, beside those that came."""
    return forecasts.brand_volume_forecast(listings(spark, tables))


# ---------------------------------------------------------------- batch job

def listing_report_job(spark, tables):
    """Stage (once), answer the listing questions and write each result under a fresh folder."""
    work = new_work_dir(spark, "listing_report_job")
    return listing_report(spark, f"{tables}/dealer_listings.parquet", f"{tables}/birth_counts.parquet",
                          f"{work}/staged/listings", f"{work}/results", raw_format="parquet")
