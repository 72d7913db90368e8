"""How long ads and vehicles stay on the market, and how many are there on a day.

Inputs are named by stage: ``ads`` is ``dedup.distinct_ads`` output,
``listings`` is ``cleaning.clean_listings`` output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.dedup import distinct_ads_sql, distinct_ads
from motorlens.operators.cleaning import CLEAN_LISTINGS_SQL

#: Days that a vehicle may be off the market within one stay.
MAX_GAP = 30


def last_day() -> Column:
    """An ad's last day on the market: ``last_seen``, or its first day when that is unknown or earlier."""
    return F.when(F.col("last_seen") >= F.col("first_seen"), F.col("last_seen")).otherwise(F.col("first_seen"))


def of_one_model(rows: DataFrame) -> DataFrame:
    """Rows whose ``vin`` names one model at most. A vin of several models stands for unrelated cars.

    Two values per vin and task decide it, however many rows a placeholder has.
    """
    mixed = rows.groupBy("vin").agg(F.min("model").alias("one"), F.max("model").alias("other")).filter("one <> other")
    return rows.join(mixed.select("vin"), "vin", "left_anti")


def daily_inventory(ads: DataFrame) -> DataFrame:
    """Per brand and day on which an ad arrives or ends: ads on the market, arrivals, departures and mean days listed.

    Every ad counts on two days only, its first and its last, and running sums
    over the days of a brand give the stock between them. So the work grows
    with the number of ads, not with the days they stay. Between two rows of
    a brand its stock is ``live - ended`` of the earlier one.
    """
    first = F.unix_date("first_seen").cast("bigint")
    events = ads.filter("first_seen is not null").select("brand", F.inline(F.array(
        F.struct(F.col("first_seen").alias("day"), F.lit(1).alias("arrives"), F.lit(0).alias("ends"), first.alias("since")),
        F.struct(last_day().alias("day"), F.lit(0).alias("arrives"), F.lit(1).alias("ends"), first.alias("since")))))
    days = events.groupBy("brand", "day").agg(
        F.sum("arrives").alias("arrived"), F.sum("ends").alias("ended"),
        F.sum(F.col("arrives") * F.col("since")).alias("since_in"), F.sum(F.col("ends") * F.col("since")).alias("since_out"))
    so_far = Window.partitionBy("brand").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ads on their last day are still on the market.
    live = F.sum(F.col("arrived") - F.col("ended")).over(so_far) + F.col("ended")
    since = F.sum(F.col("since_in") - F.col("since_out")).over(so_far) + F.col("since_out")
    return days.select("brand", "day", live.alias("live"), "arrived", "ended", since.alias("since")).select(
        "brand", "day", "live", "arrived", "ended",
        (F.unix_date("day") - F.col("since") / F.col("live")).alias("avg_days_listed"))


def stay_survival_curve(listings: DataFrame) -> DataFrame:
    """Share of each brand's ads still on offer after a number of days (product-limit estimate).

    Ads without ``last_seen`` were on offer until tracking ended. They count
    among those at risk for as long as they were watched, and never end;
    leaving them out would make ads look shorter than they are.
    """
    ads = distinct_ads(listings).filter("first_seen is not null and (last_seen is null or last_seen >= first_seen)")
    tracking_end = ads.agg(F.max(F.greatest("first_seen", "last_seen"))).scalar()
    days = ads.select("brand", F.datediff(F.coalesce("last_seen", tracking_end), "first_seen").alias("days"),
                      F.col("last_seen").isNotNull().cast("int").alias("ends"))
    counts = days.groupBy("brand", "days").agg(F.count(F.lit(1)).alias("ads"), F.sum("ends").alias("ended"))
    longer = Window.partitionBy("brand").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy("brand").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("ads").over(longer)).filter("ended > 0")
    return at_risk.select("brand", "days", "at_risk", "ended",
                          F.product(F.lit(1.0) - F.col("ended") / F.col("at_risk")).over(shorter).alias("share_left"))


def vehicle_stays(ads: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Each vehicle's stays on the market; an ad posted up to ``max_gap`` days after all before it ended continues a stay."""
    known = of_one_model(ads.filter("vin is not null and first_seen is not null"))
    order = Window.partitionBy("vin").orderBy("first_seen")
    before = F.max(last_day()).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.datediff("first_seen", before) <= max_gap, 0).otherwise(1)
    stays = known.select("vin", "first_seen", last_day().alias("until"), F.when(F.col("ask_price") > 0, F.col("ask_price")).alias("price"),
                         starts.alias("starts")).withColumn("stay", F.sum("starts").over(order))
    first, last = (f(F.struct("first_seen", "price")) for f in (F.min, F.max))
    return stays.groupBy("vin", "stay").agg(
        F.min("first_seen").alias("listed_from"), F.max("until").alias("listed_until"), F.count(F.lit(1)).alias("ads"),
        first["price"].alias("first_price"), last["price"].alias("last_price")).select(
        "vin", "listed_from", "listed_until", F.datediff("listed_until", "listed_from").alias("days"), "ads", "first_price", "last_price")


def odometer_rollbacks(plausible: DataFrame) -> DataFrame:
    """Ads with a lower mileage than the same vehicle's ad before. Input is ``market.plausible_listings`` output."""
    known = of_one_model(plausible.filter("vin is not null and first_seen is not null and mileage is not null"))
    before = F.lag(F.struct("first_seen", "dealer_id", "mileage")).over(Window.partitionBy("vin").orderBy("first_seen"))
    return known.select("vin", "first_seen", "dealer_id", "mileage", before.alias("before")).filter("mileage < before.mileage").select(
        "vin", "first_seen", "dealer_id", "mileage", F.col("before.first_seen").alias("previous_seen"),
        F.col("before.dealer_id").alias("previous_dealer_id"), F.col("before.mileage").alias("previous_mileage"),
        (F.col("before.mileage") - F.col("mileage")).alias("rolled_back"))


# ---------------------------------------------------------------- DuckDB statements

_ADS = f"({distinct_ads_sql(CLEAN_LISTINGS_SQL)})"
_LAST_DAY = "CASE WHEN last_seen >= first_seen THEN last_seen ELSE first_seen END"

#: Counts the live ads of each day one by one.
DAILY_INVENTORY_SQL = f"""
WITH a AS (SELECT brand, first_seen AS f, {_LAST_DAY} AS u FROM {_ADS} WHERE first_seen IS NOT NULL),
     d AS (SELECT brand, f AS day FROM a UNION SELECT brand, u FROM a)
SELECT d.brand, d.day, count(*) AS live, count(*) FILTER (WHERE f = day) AS arrived, count(*) FILTER (WHERE u = day) AS ended,
       avg(day - f) AS avg_days_listed
FROM d JOIN a ON a.brand IS NOT DISTINCT FROM d.brand AND day BETWEEN f AND u GROUP BY ALL
"""

STAY_SURVIVAL_CURVE_SQL = f"""
WITH a AS (SELECT * FROM ({distinct_ads_sql(CLEAN_LISTINGS_SQL.replace('dealer_listings', 'tracked_listings'))})
           WHERE first_seen IS NOT NULL AND (last_seen IS NULL OR last_seen >= first_seen)),
     s AS (SELECT brand, coalesce(last_seen, (SELECT greatest(max(first_seen), max(last_seen)) FROM a)) - first_seen AS days,
                  last_seen IS NOT NULL AS ends FROM a),
     r AS (SELECT e.brand, e.days, count(*) AS at_risk, count(*) FILTER (WHERE s.ends AND s.days = e.days) AS ended
           FROM (SELECT DISTINCT brand, days FROM s WHERE ends) e JOIN s ON s.brand IS NOT DISTINCT FROM e.brand AND s.days >= e.days
           GROUP BY ALL)
SELECT brand, CAST(days AS INTEGER) AS days, at_risk, ended,
       (SELECT product(1 - q.ended / q.at_risk) FROM r q WHERE q.brand IS NOT DISTINCT FROM r.brand AND q.days <= r.days) AS share_left
FROM r
"""

_ONE_MODEL = "vin NOT IN (SELECT vin FROM k GROUP BY vin HAVING count(DISTINCT model) > 1)"

VEHICLE_STAYS_SQL = f"""
WITH k AS (SELECT *, {_LAST_DAY} AS u FROM {_ADS} WHERE vin IS NOT NULL AND first_seen IS NOT NULL),
     b AS (SELECT *, max(u) OVER (PARTITION BY vin ORDER BY first_seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM k WHERE {_ONE_MODEL}),
     s AS (SELECT *, sum(CASE WHEN first_seen - before <= {MAX_GAP} THEN 0 ELSE 1 END) OVER (PARTITION BY vin ORDER BY first_seen) AS stay FROM b)
SELECT vin, min(first_seen) AS listed_from, max(u) AS listed_until, CAST(max(u) - min(first_seen) AS INTEGER) AS days, count(*) AS ads,
       first(CASE WHEN ask_price > 0 THEN ask_price END ORDER BY first_seen) AS first_price,
       last(CASE WHEN ask_price > 0 THEN ask_price END ORDER BY first_seen) AS last_price
FROM s GROUP BY vin, stay
"""

ODOMETER_ROLLBACKS_SQL = f"""
WITH k AS (SELECT * FROM {_ADS} WHERE msrp > 0 AND NOT (mileage = 0 AND is_new = false)
           AND vin IS NOT NULL AND first_seen IS NOT NULL AND mileage IS NOT NULL),
     b AS (SELECT *, lag(first_seen) OVER w AS previous_seen, lag(dealer_id) OVER w AS previous_dealer_id, lag(mileage) OVER w AS previous_mileage
           FROM k WHERE {_ONE_MODEL} WINDOW w AS (PARTITION BY vin ORDER BY first_seen))
SELECT vin, first_seen, dealer_id, mileage, previous_seen, previous_dealer_id, previous_mileage, previous_mileage - mileage AS rolled_back
FROM b WHERE mileage < previous_mileage
"""
