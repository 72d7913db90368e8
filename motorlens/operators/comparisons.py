"""What others ask for the same car: dealer prices beside classified ads, a price index, and prices before a car changed hands.

``listings`` is ``cleaning.clean_listings`` output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.parsing import to_int
from motorlens.operators.cleaning import CLEAN_LISTINGS_SQL, sql_int
from motorlens.operators.feeds import DECODE_US_ADS_FROM_MESSAGES_SQL
from motorlens.operators.inventory import of_one_model

#: Asking prices from here on are taken for typing errors.
MAX_PRICE = 500_000


def _believable() -> Column:
    return (F.col("ask_price") > 0) & (F.col("ask_price") < MAX_PRICE)


def _plain(text: Column | str) -> Column:
    """Lower-cased and without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.lower(text)), F.lit(""))


def dealer_prices(listings: DataFrame) -> DataFrame:
    """What dealers ask: per ``brand`` and ``model_year`` a map ``models`` from a model to its cars and the sum of their prices.

    A small table next to the listings, to be stored once for a stream.
    """
    cars = listings.filter(_believable()).groupBy(_plain("brand").alias("brand"), _plain("model").alias("model"), "model_year").agg(
        F.count(F.lit(1)).alias("cars"), F.sum("ask_price").alias("total"))
    return cars.filter("brand is not null and model is not null and model_year is not null").groupBy("brand", "model_year").agg(
        F.map_from_entries(F.collect_list(F.struct("model", F.struct("cars", "total")))).alias("models"))


def check_prices(ads: DataFrame, prices: DataFrame) -> DataFrame:
    """Each ad's price against what dealers ask for the same car. Works on a stream of ads; every ad gives one row.

    An ad's model often goes on behind the dealers' name for it ("civic ex
    sedan"), so the dealers' model is the longest one that the ad's begins
    with, up to a space. Brand, year and all beginnings are looked up in one
    row of ``dealer_prices``, so ads need no grouping and no state.
    """
    words = F.split(_plain("model"), "\x20")
    beginnings = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), "\x20"))
    asked = ads.select("partition", "offset", "id", "price", _plain("manufacturer").alias("brand"),
                       to_int(F.col("year")).alias("model_year"), F.when(_plain("model").isNotNull(), beginnings).alias("beginnings"))
    found = F.get(F.filter(F.transform("beginnings", lambda b: F.try_element_at("models", b)), lambda x: x.isNotNull()), F.lit(0))
    return asked.join(prices, ["brand", "model_year"], "left").select("partition", "offset", "id", "price", found.alias("found")).select(
        "partition", "offset", "id", "price", F.coalesce("found.cars", F.lit(0)).alias("dealer_cars"),
        (F.col("found.total") / F.col("found.cars")).alias("dealer_price")).withColumn(
        "price_ratio", F.when(F.col("price") > 0, F.col("price") / F.col("dealer_price")))


def used_price_index(listings: DataFrame) -> DataFrame:
    """Monthly index of asking prices over cars on offer in neighbouring months, 100 in the first month.

    A car is a brand, model and model year. Each month's step is the mean
    change of the cars that were also on offer in the month before, so a
    changing mix of cars does not move the index. Rows equal in all columns
    count once. Only one row per month meets in one place.
    """
    known = listings.filter("first_seen is not null and brand is not null and model is not null and model_year is not null").filter(_believable())
    cars = known.distinct().groupBy("brand", "model", "model_year", F.trunc("first_seen", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ads"), F.avg(F.ln("ask_price")).alias("price"))
    months = cars.groupBy("month").agg(F.sum("ads").alias("ads")).withColumn("before", F.lag("month").over(Window.orderBy("month")))
    earlier = Window.partitionBy("brand", "model", "model_year").orderBy("month")
    moves = cars.select("month", F.lag("month").over(earlier).alias("before"), (F.col("price") - F.lag("price").over(earlier)).alias("move"))
    steps = moves.groupBy("month", "before").agg(F.count("move").alias("shared_cars"), F.avg("move").alias("step"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(steps, ["month", "before"], "left").select(
        "month", "ads", F.coalesce("shared_cars", F.lit(0)).alias("shared_cars"),
        (F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(so_far)) * 100).alias("price_index"))


def price_as_of_listing(listings: DataFrame) -> DataFrame:
    """For each dealer's offer of a car, what another dealer last asked for it on an earlier day.

    An as-of join without a join: along a car's offers in order, each carries
    the last one before it at another dealer. The last offer of an earlier
    day is then either itself at another dealer, or carries the answer.
    """
    known = of_one_model(listings.filter("vin is not null and first_seen is not null and dealer_id is not null").filter(_believable()))
    offers = known.groupBy("vin", "first_seen", "dealer_id").agg(F.min("ask_price").alias("ask_price"))
    # The best offer of a day comes last: the cheapest, then the smallest dealer.
    order = Window.partitionBy("vin").orderBy("first_seen", F.desc("ask_price"), F.desc("dealer_id"))
    offer = F.struct("first_seen", "dealer_id", "ask_price")
    changes = F.when(F.lag("dealer_id").over(order) != F.col("dealer_id"), F.lag(offer).over(order))
    marked = offers.select("*", changes.alias("changes"), (~F.lead("first_seen").over(order).eqNullSafe(F.col("first_seen"))).alias("closes_day"))
    carried = marked.select("*", F.last("changes", ignorenulls=True).over(order).alias("other"))
    earlier_days = Window.partitionBy("vin").orderBy(F.unix_date("first_seen")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("closes_day"), F.struct(offer.alias("own"), "other")), ignorenulls=True).over(earlier_days)
    found = carried.select("vin", "first_seen", "dealer_id", "ask_price", last.alias("last")).select(
        "vin", "first_seen", "dealer_id", "ask_price",
        F.when(F.col("last.own.dealer_id") != F.col("dealer_id"), F.col("last.own")).otherwise(F.col("last.other")).alias("previous"))
    return found.filter("previous is not null").select(
        "vin", "first_seen", "dealer_id", "ask_price", F.col("previous.dealer_id").alias("previous_dealer_id"),
        F.col("previous.first_seen").alias("previous_seen"), F.col("previous.ask_price").alias("previous_price"),
        (F.col("ask_price") - F.col("previous.ask_price")).alias("price_change"))


# ---------------------------------------------------------------- DuckDB statements

_PRICED = f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) WHERE ask_price > 0 AND ask_price < {MAX_PRICE}"

AD_PRICE_CHECK_SQL = f"""
WITH d AS (SELECT trim(lower(brand), ' ') AS brand, trim(lower(model), ' ') AS model, model_year, ask_price FROM ({_PRICED})
           WHERE trim(brand, ' ') <> '' AND trim(model, ' ') <> ''),
     a AS (SELECT "partition", "offset", id, price, trim(lower(manufacturer), ' ') AS brand, trim(lower(model), ' ') AS model,
                  {sql_int('year')} AS model_year FROM ({DECODE_US_ADS_FROM_MESSAGES_SQL})),
     m AS (SELECT a."partition", a."offset", d.model, count(*) AS cars, avg(ask_price) AS dealer_price
           FROM a JOIN d ON a.brand = d.brand AND a.model_year = d.model_year AND starts_with(a.model || ' ', d.model || ' ') GROUP BY ALL),
     b AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY length(model) DESC) = 1)
SELECT a."partition", a."offset", id, price, coalesce(cars, 0) AS dealer_cars, dealer_price,
       CASE WHEN price > 0 THEN price / dealer_price END AS price_ratio
FROM a LEFT JOIN b ON a."partition" = b."partition" AND a."offset" = b."offset"
"""

USED_PRICE_INDEX_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT * FROM ({_PRICED})
                     WHERE first_seen IS NOT NULL AND brand IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL),
     c AS (SELECT brand, model, model_year, CAST(date_trunc('month', first_seen) AS DATE) AS month, avg(ln(ask_price)) AS p FROM r GROUP BY ALL),
     m AS (SELECT CAST(date_trunc('month', first_seen) AS DATE) AS month, count(*) AS ads, row_number() OVER (ORDER BY month) AS n FROM r GROUP BY 1),
     s AS (SELECT b.n, count(*) AS shared, exp(avg(y.p - x.p)) AS step
           FROM m a JOIN m b ON b.n = a.n + 1 JOIN c x ON x.month = a.month
           JOIN c y ON y.month = b.month AND y.brand = x.brand AND y.model = x.model AND y.model_year = x.model_year GROUP BY b.n),
     i AS (SELECT n, 100.0::DOUBLE AS v FROM m WHERE n = 1
           UNION ALL SELECT m.n, i.v * coalesce(s.step, 1) FROM i JOIN m ON m.n = i.n + 1 LEFT JOIN s ON s.n = m.n)
SELECT month, ads, coalesce(shared, 0) AS shared_cars, v AS price_index FROM m JOIN i USING (n) LEFT JOIN s USING (n)
"""

PRICE_AS_OF_LISTING_SQL = f"""
WITH k AS (SELECT * FROM ({_PRICED}) WHERE vin IS NOT NULL AND first_seen IS NOT NULL AND dealer_id IS NOT NULL),
     o AS (SELECT vin, first_seen, dealer_id, min(ask_price) AS ask_price FROM k
           WHERE vin NOT IN (SELECT vin FROM k GROUP BY vin HAVING count(DISTINCT model) > 1) GROUP BY ALL)
SELECT o.vin, o.first_seen, o.dealer_id, o.ask_price, p.dealer_id AS previous_dealer_id, p.first_seen AS previous_seen,
       p.ask_price AS previous_price, o.ask_price - p.ask_price AS price_change
FROM o JOIN o p ON p.vin = o.vin AND p.dealer_id <> o.dealer_id AND p.first_seen < o.first_seen
QUALIFY row_number() OVER (PARTITION BY o.vin, o.first_seen, o.dealer_id ORDER BY p.first_seen DESC, p.ask_price, p.dealer_id) = 1
"""
