"""Market analyses over cleaned listings: time on market, discounts, mileage,
ad volume, leading brands, seats beside births, relisting and price drops.

Inputs are named by the stage they expect: ``listings`` (clean, not
de-duplicated), ``ads`` (after ``distinct_ads``) or ``vehicles`` (after
``distinct_vehicles``). Every function is lazy and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.parsing import round_half_up
from motorlens.operators.cleaning import CLEAN_BIRTHS_SQL, CLEAN_LISTINGS_SQL
from motorlens.operators.dedup import (
    PLAUSIBLE_MILEAGE_SQL,
    distinct_ads_sql,
    distinct_vehicles_sql,
    mileage_is_plausible,
)


def _discount_pct():
    return (F.lit(1.0) - F.try_divide(F.col("ask_price"), F.col("msrp"))) * 100


def _days_listed():
    return F.datediff(F.col("last_seen"), F.col("first_seen"))


def _seen_in_years(first_year: int, last_year: int):
    """``first_seen`` within the calendar years, as a date range the Parquet reader can use."""
    return (F.col("first_seen") >= F.lit(dt.date(first_year, 1, 1))) & (
        F.col("first_seen") < F.lit(dt.date(last_year + 1, 1, 1)))


def _month_starts_between(start: str, end: str):
    """``first_seen`` in a month whose first day lies in ``[start, end]``, as a date range."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if lo.day != 1:
        lo = dt.date(lo.year + lo.month // 12, lo.month % 12 + 1, 1)
    hi = dt.date(hi.year + hi.month // 12, hi.month % 12 + 1, 1)
    return (F.col("first_seen") >= F.lit(lo)) & (F.col("first_seen") < F.lit(hi))


def days_on_market(ads: DataFrame, first_year: int = 2018, last_year: int = 2020) -> DataFrame:
    """Rounded mean of signed days listed per posting year, bounds inclusive."""
    return (
        ads.filter(_seen_in_years(first_year, last_year))
        .select(F.year("first_seen").alias("posting_year"), _days_listed().alias("days"))
        .groupBy("posting_year")
        .agg(round_half_up(F.avg("days")).alias("avg_days"))
    )


def msrp_discount(ads: DataFrame) -> DataFrame:
    """One row: rounded mean percentage of asking price below list price."""
    return (
        ads.filter((F.col("msrp") > 0) & (F.col("ask_price") > 0))
        .agg(round_half_up(F.avg(_discount_pct())).alias("avg_discount_pct"))
    )


def plausible_listings(ads: DataFrame) -> DataFrame:
    """Ads with a positive list price and believable mileage."""
    return ads.filter((F.col("msrp") > 0) & mileage_is_plausible())


def relisting_counts(plausible: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` VINs with most plausible ads, ties broken by VIN (NULL last)."""
    return (
        plausible.groupBy("vin").agg(F.count(F.lit(1)).alias("ads"))
        .orderBy(F.col("ads").desc(), F.col("vin").asc_nulls_last())
        .limit(limit)
    )


def vehicle_history(plausible: DataFrame, vin: str | None) -> DataFrame:
    """Plausible ads of one VIN, oldest first, for a person to inspect.

    The VIN is a de-duplication key, so Catalyst pushes this filter below the
    de-duplication window and into the scan.
    """
    if vin is None:
        return plausible.limit(0)
    return (
        plausible.filter(F.col("vin") == F.lit(vin))
        .orderBy(F.col("first_seen").asc_nulls_last(), F.col("last_seen").asc_nulls_last())
    )


def mileage_by_model_year(vehicles: DataFrame, before_year: int = 2021) -> DataFrame:
    """Rounded mean mileage per model year before ``before_year``, newest first."""
    return (
        vehicles.filter(mileage_is_plausible() & (F.col("model_year") < before_year))
        .groupBy("model_year")
        .agg(round_half_up(F.avg("mileage")).alias("avg_mileage"))
        .orderBy(F.col("model_year").desc())
    )


def monthly_ad_volume(listings: DataFrame, start: str = "2018-06-01", end: str = "2020-06-30") -> DataFrame:
    """Listing rows per posting month whose first day lies in ``[start, end]``.

    The month filter is a date range applied before the aggregation, so only
    rows in range are read and shuffled.
    """
    return (
        listings.filter(_month_starts_between(start, end))
        .groupBy(F.year("first_seen").alias("posting_year"), F.month("first_seen").alias("posting_month"))
        .agg(F.count(F.lit(1)).alias("ads"))
        .withColumn("month", F.concat_ws("-", F.col("posting_year").cast("string"), F.col("posting_month").cast("string")))
        .orderBy(F.col("ads").desc(), "posting_year", "posting_month")
    )


def _brand_counts(vehicles: DataFrame) -> DataFrame:
    return (
        vehicles.groupBy(F.year("first_seen").alias("posting_year"), "brand")
        .agg(F.count(F.lit(1)).alias("ads"))
    )


def top_brand_per_year(vehicles: DataFrame, as_written: bool = False) -> DataFrame:
    """Brands with the most vehicles in each posting year, ties kept
    (``as_written`` gives ``top_brand_per_year_as_written``).

    The window runs over the per-(year, brand) counts, which are small.
    """
    if as_written:
        return top_brand_per_year_as_written(vehicles)
    counts = _brand_counts(vehicles)
    best = F.max("ads").over(Window.partitionBy("posting_year"))
    return (
        counts.withColumn("_best", best)
        .filter(F.col("ads") == F.col("_best"))
        .select("brand", "posting_year", "ads")
        .orderBy(F.col("posting_year").desc_nulls_last(), F.col("brand").asc_nulls_last())
    )


def top_brand_per_year_as_written(vehicles: DataFrame) -> DataFrame:
    """Literal variant: brand counts matched to any year's maximum count.

    Joins every (year, brand) count with every yearly maximum of equal size,
    labelling the row with the maximum's year. An equi-join on the count,
    between two aggregated frames.
    """
    counts = _brand_counts(vehicles)
    maxima = counts.groupBy("posting_year").agg(F.max("ads").alias("top_ads"))
    return (
        counts.alias("c")
        .join(maxima.alias("m"), F.col("c.ads") == F.col("m.top_ads"))
        .select(F.col("c.brand").alias("brand"), F.col("m.posting_year").alias("posting_year"), F.col("c.ads").alias("ads"))
        .orderBy(F.col("posting_year").desc())
    )


def seats_vs_births(vehicles: DataFrame, births: DataFrame) -> DataFrame:
    """Mean seats per posting year (two decimals) beside that year's births.

    ``births`` is the typed births lookup. Both join sides are aggregated or
    yearly, so the join stays small; Spark broadcasts whichever side its size
    check allows.
    """
    seats = (
        vehicles.filter(F.col("seats").isNotNull())
        .groupBy(F.year("first_seen").alias("posting_year"))
        .agg(round_half_up(F.avg("seats"), 2).alias("avg_seats"))
    )
    known = births.filter(F.col("births").isNotNull() & F.col("year").isNotNull())
    return (
        seats.join(known, seats["posting_year"] == known["year"])
        .select("posting_year", "avg_seats", "births")
    )


def price_drops_per_vehicle(plausible: DataFrame) -> DataFrame:
    """For VINs with two or more priced ads: how often and how much the price fell.

    Ads of a VIN are ordered by ``first_seen`` (NULL last); after ad-level
    de-duplication a VIN has at most one ad per day, so its window is bounded
    by the number of posting days even for a placeholder VIN. The window and
    the following aggregation share the same partitioning by VIN.
    """
    priced = plausible.filter(F.col("ask_price") > 0).select("vin", "first_seen", "ask_price")
    w = Window.partitionBy("vin").orderBy(F.col("first_seen").asc_nulls_last())
    previous = F.lag("ask_price").over(w)
    steps = priced.select(
        "vin",
        "ask_price",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("vin")).alias("n"),
        F.when(F.col("ask_price") < previous, previous - F.col("ask_price")).alias("drop"),
    )
    return (
        steps.filter(F.col("n") >= 2)
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.max(F.when(F.col("pos") == 1, F.col("ask_price"))).alias("first_price"),
            F.max(F.when(F.col("pos") == F.col("n"), F.col("ask_price"))).alias("last_price"),
            F.count("drop").alias("drops"),
            F.coalesce(F.sum("drop"), F.lit(0.0)).alias("total_drop"),
        )
    )


def brand_share_by_year(vehicles: DataFrame) -> DataFrame:
    """Each brand's share of the vehicles first seen in a year."""
    counts = (
        vehicles.filter(F.col("first_seen").isNotNull())
        .groupBy(F.year("first_seen").alias("posting_year"), "brand")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    year_total = F.sum("vehicles").over(Window.partitionBy("posting_year"))
    return counts.select("posting_year", "brand", "vehicles", (F.col("vehicles") / year_total).alias("share"))


def msrp_discount_by_brand_year(ads: DataFrame) -> DataFrame:
    """Rounded mean discount from list price per brand and posting year."""
    return (
        ads.filter((F.col("msrp") > 0) & (F.col("ask_price") > 0) & F.col("first_seen").isNotNull())
        .groupBy("brand", F.year("first_seen").alias("posting_year"))
        .agg(F.count(F.lit(1)).alias("ads"), round_half_up(F.avg(_discount_pct())).alias("avg_discount_pct"))
    )


def days_on_market_by_brand(ads: DataFrame, first_year: int = 2018, last_year: int = 2020) -> DataFrame:
    """Ads and rounded mean days listed per brand and posting year."""
    return (
        ads.filter(_seen_in_years(first_year, last_year))
        .select("brand", F.year("first_seen").alias("posting_year"), _days_listed().alias("days"))
        .groupBy("brand", "posting_year")
        .agg(F.count(F.lit(1)).alias("ads"), round_half_up(F.avg("days")).alias("avg_days"))
    )


def approx_distinct_vehicles_by_month(listings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct VINs per posting month.

    The sketch is merged map-side, so a month's distinct count never needs
    all of its VINs in one task.
    """
    return (
        listings.filter(F.col("first_seen").isNotNull())
        .groupBy(F.year("first_seen").alias("posting_year"), F.month("first_seen").alias("posting_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("vin", relative_sd).alias("distinct_vins_est"),
        )
    )


def annual_mileage_by_brand(vehicles: DataFrame) -> DataFrame:
    """Typical yearly mileage per brand: each vehicle's mileage divided by its
    age in years when first seen.

    Age counts the model year as year one (``posting_year - model_year +
    1``); vehicles with a non-positive age (model years past the posting
    date), unknown year or date, or no positive mileage are left out.
    """
    age = F.year("first_seen") - F.col("model_year").cast("bigint") + 1
    rows = vehicles.filter(mileage_is_plausible() & (F.col("mileage") > 0) & (age >= 1))
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("vehicles"),
        round_half_up(F.avg(F.col("mileage") / age)).alias("avg_annual_mileage"),
    )


# Bands of days listed, as (label, lowest day, highest day); the last band is open-ended.
DAY_BANDS = [("0-6", 0, 6), ("7-29", 7, 29), ("30-89", 30, 89), ("90+", 90, None)]


def _day_band():
    days = _days_listed()
    band = F.when(F.col("last_seen").isNull(), F.lit("unknown")).when(days < 0, F.lit("negative"))
    for label, low, high in DAY_BANDS:
        band = band.when(days >= low, F.lit(label)) if high is None else band.when(days <= high, F.lit(label))
    return band


def days_on_market_distribution(ads: DataFrame) -> DataFrame:
    """Ads per posting year and band of days listed, with the band's share of the year.

    Bands are ``0-6``, ``7-29``, ``30-89`` and ``90+`` days; spans where
    ``last_seen`` precedes ``first_seen`` are ``negative``, and a missing
    ``last_seen`` is ``unknown``. Ads without ``first_seen`` are left out.
    """
    counts = (
        ads.filter(F.col("first_seen").isNotNull())
        .groupBy(F.year("first_seen").alias("posting_year"), _day_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("ads"))
    )
    year_total = F.sum("ads").over(Window.partitionBy("posting_year"))
    return counts.select("posting_year", "band", "ads", (F.col("ads") / year_total).alias("share"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the analyses over the raw tables, used by the tests.

def _with(body: str) -> str:
    return (
        f"WITH listings AS ({CLEAN_LISTINGS_SQL}), "
        f"ads AS ({distinct_ads_sql('SELECT * FROM listings')}), "
        f"vehicles AS ({distinct_vehicles_sql('SELECT * FROM listings')}), "
        f"plausible AS (SELECT * FROM ads WHERE msrp > 0 AND {PLAUSIBLE_MILEAGE_SQL}), "
        f"births AS ({CLEAN_BIRTHS_SQL}) "
        + body
    )


_SQL_DISCOUNT = "(1 - ask_price / msrp) * 100"

DISTINCT_ADS_SQL = _with("SELECT * FROM ads")
DISTINCT_VEHICLES_SQL = _with("SELECT * FROM vehicles")
PLAUSIBLE_LISTINGS_SQL = _with("SELECT * FROM plausible")

DAYS_ON_MARKET_SQL = _with(
    "SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, "
    "CAST(round(avg(CAST(last_seen - first_seen AS DOUBLE))) AS DOUBLE) AS avg_days "
    "FROM ads WHERE year(first_seen) BETWEEN 2018 AND 2020 GROUP BY 1"
)

MSRP_DISCOUNT_SQL = _with(
    f"SELECT CAST(round(avg({_SQL_DISCOUNT})) AS DOUBLE) AS avg_discount_pct FROM ads WHERE msrp > 0 AND ask_price > 0"
)

RELISTING_COUNTS_SQL = _with(
    "SELECT vin, count(*) AS ads FROM plausible GROUP BY vin ORDER BY ads DESC, vin ASC NULLS LAST LIMIT 20"
)

MILEAGE_BY_MODEL_YEAR_SQL = _with(
    f"SELECT model_year, CAST(round(avg(mileage)) AS DOUBLE) AS avg_mileage FROM vehicles "
    f"WHERE {PLAUSIBLE_MILEAGE_SQL} AND model_year < 2021 GROUP BY model_year ORDER BY model_year DESC"
)

MONTHLY_AD_VOLUME_SQL = _with(
    "SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, CAST(month(first_seen) AS INTEGER) AS posting_month, "
    "count(*) AS ads, year(first_seen) || '-' || month(first_seen) AS month FROM listings "
    "WHERE date_trunc('month', first_seen) BETWEEN DATE '2018-06-01' AND DATE '2020-06-30' "
    "GROUP BY 1, 2, 4 ORDER BY ads DESC, posting_year, posting_month"
)

_SQL_BRAND_COUNTS = (
    "counts AS (SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, brand, count(*) AS ads "
    "FROM vehicles GROUP BY 1, 2), maxima AS (SELECT posting_year, max(ads) AS top_ads FROM counts GROUP BY 1) "
)

TOP_BRAND_PER_YEAR_SQL = (
    f"WITH listings AS ({CLEAN_LISTINGS_SQL}), vehicles AS ({distinct_vehicles_sql('SELECT * FROM listings')}), "
    + _SQL_BRAND_COUNTS
    + "SELECT c.brand, c.posting_year, c.ads FROM counts c JOIN maxima m "
    "ON c.posting_year IS NOT DISTINCT FROM m.posting_year AND c.ads = m.top_ads "
    "ORDER BY c.posting_year DESC NULLS LAST, c.brand"
)

TOP_BRAND_PER_YEAR_AS_WRITTEN_SQL = (
    f"WITH listings AS ({CLEAN_LISTINGS_SQL}), vehicles AS ({distinct_vehicles_sql('SELECT * FROM listings')}), "
    + _SQL_BRAND_COUNTS
    + "SELECT c.brand, m.posting_year, c.ads FROM counts c JOIN maxima m ON c.ads = m.top_ads "
    "ORDER BY m.posting_year DESC"
)

# Two-decimal rounding on the shortest decimal form of the mean, as Spark rounds.
SEATS_VS_BIRTHS_SQL = _with(
    "SELECT s.posting_year, s.avg_seats, b.births FROM (SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, "
    "CAST(round(CAST(CAST(avg(seats) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_seats "
    "FROM vehicles WHERE seats IS NOT NULL GROUP BY 1) s "
    "JOIN births b ON s.posting_year = b.year WHERE b.births IS NOT NULL"
)

PRICE_DROPS_PER_VEHICLE_SQL = _with(
    "SELECT vin, count(*) AS ads, max(ask_price) FILTER (WHERE pos = 1) AS first_price, "
    "max(ask_price) FILTER (WHERE pos = n) AS last_price, count(drop) AS drops, "
    "coalesce(sum(drop), 0.0) AS total_drop FROM (SELECT vin, ask_price, "
    "row_number() OVER (PARTITION BY vin ORDER BY first_seen ASC NULLS LAST) AS pos, "
    "count(*) OVER (PARTITION BY vin) AS n, "
    "CASE WHEN ask_price < lag(ask_price) OVER (PARTITION BY vin ORDER BY first_seen ASC NULLS LAST) "
    "THEN lag(ask_price) OVER (PARTITION BY vin ORDER BY first_seen ASC NULLS LAST) - ask_price END AS drop "
    "FROM plausible WHERE ask_price > 0) WHERE n >= 2 GROUP BY vin"
)

BRAND_SHARE_BY_YEAR_SQL = _with(
    "SELECT posting_year, brand, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY posting_year) AS share "
    "FROM (SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, brand, count(*) AS vehicles FROM vehicles "
    "WHERE first_seen IS NOT NULL GROUP BY 1, 2)"
)

MSRP_DISCOUNT_BY_BRAND_YEAR_SQL = _with(
    f"SELECT brand, CAST(year(first_seen) AS INTEGER) AS posting_year, count(*) AS ads, "
    f"CAST(round(avg({_SQL_DISCOUNT})) AS DOUBLE) AS avg_discount_pct FROM ads "
    f"WHERE msrp > 0 AND ask_price > 0 AND first_seen IS NOT NULL GROUP BY 1, 2"
)

DAYS_ON_MARKET_BY_BRAND_SQL = _with(
    "SELECT brand, CAST(year(first_seen) AS INTEGER) AS posting_year, count(*) AS ads, "
    "CAST(round(avg(CAST(last_seen - first_seen AS DOUBLE))) AS DOUBLE) AS avg_days FROM ads "
    "WHERE year(first_seen) BETWEEN 2018 AND 2020 GROUP BY 1, 2"
)

ANNUAL_MILEAGE_BY_BRAND_SQL = _with(
    f"SELECT brand, count(*) AS vehicles, CAST(round(avg(mileage / (year(first_seen) - model_year + 1))) AS DOUBLE) "
    f"AS avg_annual_mileage FROM vehicles WHERE {PLAUSIBLE_MILEAGE_SQL} AND mileage > 0 "
    f"AND year(first_seen) - model_year + 1 >= 1 GROUP BY brand"
)

DAYS_ON_MARKET_DISTRIBUTION_SQL = _with(
    "SELECT posting_year, band, ads, ads / sum(ads) OVER (PARTITION BY posting_year) AS share FROM ("
    "SELECT CAST(year(first_seen) AS INTEGER) AS posting_year, CASE WHEN last_seen IS NULL THEN 'unknown' "
    "WHEN last_seen - first_seen < 0 THEN 'negative' WHEN last_seen - first_seen <= 6 THEN '0-6' "
    "WHEN last_seen - first_seen <= 29 THEN '7-29' WHEN last_seen - first_seen <= 89 THEN '30-89' ELSE '90+' END "
    "AS band, count(*) AS ads FROM ads WHERE first_seen IS NOT NULL GROUP BY 1, 2)"
)
