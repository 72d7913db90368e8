"""Dealer-level views: inventory summary and dealer networks linked by shared VINs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.parsing import round_half_up
from motorlens.operators.cleaning import CLEAN_LISTINGS_SQL
from motorlens.operators.dedup import distinct_ads_sql
from motorlens.operators.graph import connected_components, join_hot


def dealer_inventory_summary(listings: DataFrame) -> DataFrame:
    """Per dealer: rows, distinct VINs, mean days listed and mean discount.

    Exact repeats count once. Rows are first summed per (dealer, vin), so
    the distinct VIN count is a plain count in the second aggregation and
    no row expansion is needed.
    """
    rows = listings.dropDuplicates()
    days = F.datediff("last_seen", "first_seen")
    priced = (F.col("msrp") > 0) & (F.col("ask_price") > 0)
    discount = F.when(priced, (F.lit(1.0) - F.try_divide(F.col("ask_price"), F.col("msrp"))) * 100)
    per_vehicle = rows.groupBy("dealer_id", "vin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
        F.sum(discount).alias("disc_sum"),
        F.count(discount).alias("disc_n"),
    )
    return per_vehicle.groupBy("dealer_id").agg(
        F.sum("n").alias("ads"),
        F.count("vin").alias("vehicles"),
        round_half_up(F.try_divide(F.sum("days_sum"), F.sum("days_n"))).alias("avg_days"),
        round_half_up(F.try_divide(F.sum("disc_sum"), F.sum("disc_n"))).alias("avg_discount_pct"),
    )


def dealer_network_components(listings: DataFrame, max_dealers: int = 50) -> DataFrame:
    """Connected components of dealers linked by VINs they both list.

    A VIN listed at more than ``max_dealers`` dealers is a placeholder and
    links nothing. Instead of emitting every dealer pair of a VIN, each VIN
    links its dealers to its smallest dealer (a star), so links grow
    linearly. The label of a component is its smallest dealer id. A dealer
    that shares no VIN is a component of one.
    """
    pairs = (
        listings.filter(F.col("vin").isNotNull() & F.col("dealer_id").isNotNull())
        .select("vin", "dealer_id")
        .distinct()
    )
    per_vin = pairs.groupBy("vin").agg(F.count(F.lit(1)).alias("dealers"), F.min("dealer_id").alias("hub"))
    linking = per_vin.filter((F.col("dealers") >= 2) & (F.col("dealers") <= max_dealers)).select("vin", "hub")
    links = pairs.join(linking, "vin").select(F.col("dealer_id").alias("a"), F.col("hub").alias("b"))
    found = connected_components(links)
    networks = (
        pairs.select(F.col("dealer_id").alias("node")).distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = networks.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_hot(networks, sizes, "component", "node").select(F.col("node").alias("dealer_id"), "component", "size")


def dealer_price_positioning(ads: DataFrame) -> DataFrame:
    """How each dealer prices against the market for the same car.

    Each ad with a price above 0 is compared with the mean asking price of all
    such ads of its (model, brand, model year), NULL keys matching each other.
    ``price_index`` is the dealer's mean of ask / market mean (1.0 is at
    market); ``above_market_share`` the share of its ads priced above it.
    A dealer's ads of one car and price are counted first, and the ads of a
    popular car are dealt over several join keys.
    """
    keys = ["model", "brand", "model_year"]
    priced = ads.filter(F.col("ask_price") > 0).select("dealer_id", *keys, "ask_price")
    car = F.xxhash64(*(F.struct(k) for k in keys)).alias("car")
    counted = priced.groupBy("dealer_id", *keys, "ask_price").agg(F.count(F.lit(1)).alias("n")).withColumn("car", car)
    market = priced.groupBy(*keys).agg(F.avg("ask_price").alias("market_price")).select(
        *(F.col(k).alias(f"_{k}") for k in keys), "market_price", car)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    ratio = F.col("ask_price") / F.col("market_price")
    joined = join_hot(counted, market, "car", "dealer_id").filter(same)
    return joined.groupBy("dealer_id").agg(
        F.sum("n").alias("ads"),
        (F.sum(ratio * F.col("n")) / F.sum("n")).alias("price_index"),
        (F.sum(F.when(F.col("ask_price") > F.col("market_price"), F.col("n")).otherwise(0)) / F.sum("n")).alias("above_market_share"),
    )


# ---------------------------------------------------------------- DuckDB statements

DEALER_INVENTORY_SUMMARY_SQL = (
    f"WITH rows AS (SELECT DISTINCT * FROM ({CLEAN_LISTINGS_SQL})) "
    "SELECT dealer_id, count(*) AS ads, count(DISTINCT vin) AS vehicles, "
    "CAST(round(avg(CAST(last_seen - first_seen AS DOUBLE))) AS DOUBLE) AS avg_days, "
    "CAST(round(avg((1 - ask_price / msrp) * 100) FILTER (WHERE msrp > 0 AND ask_price > 0)) AS DOUBLE) "
    "AS avg_discount_pct FROM rows GROUP BY dealer_id"
)

DEALER_PRICE_POSITIONING_SQL = (
    f"WITH listings AS ({CLEAN_LISTINGS_SQL}), ads AS ({distinct_ads_sql('SELECT * FROM listings')}), "
    "priced AS (SELECT dealer_id, model, brand, model_year, ask_price FROM ads WHERE ask_price > 0), "
    "market AS (SELECT model, brand, model_year, "
    "avg(ask_price) AS market_price FROM priced GROUP BY ALL) "
    "SELECT a.dealer_id, count(*) AS ads, avg(a.ask_price / m.market_price) AS price_index, "
    "avg(CAST(a.ask_price > m.market_price AS DOUBLE)) AS above_market_share FROM priced a JOIN market m "
    "ON a.model IS NOT DISTINCT FROM m.model AND a.brand IS NOT DISTINCT FROM m.brand "
    "AND a.model_year IS NOT DISTINCT FROM m.model_year GROUP BY a.dealer_id"
)
