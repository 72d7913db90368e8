"""Forecasts of ad volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A brand's own growth counts as much as that of all brands once it has so many ads a year.
STEADY_ADS = 200


def brand_volume_forecast(listings: DataFrame, cutoff: dt.date = dt.date(2020, 7, 1)) -> DataFrame:
    """Expected ads of each brand in each of the twelve months from ``cutoff`` on, beside the ads that came.

    Volumes are taken to go on rising or falling from year to year by as many
    ads as in the last two years. A small brand's own rise is mostly chance,
    so it leans on the rise of all brands together. The months of all brands
    together shape the year, since those of one brand are few. Only ads from
    before ``cutoff`` are learned from; brands without any in the twelve
    months before it have no rows. Without two full years no rise is assumed.
    """
    month = (F.year("first_seen") - cutoff.year) * 12 + F.month("first_seen") - cutoff.month
    counts = listings.filter("first_seen is not null").groupBy("brand", month.alias("month")).agg(F.count(F.lit(1)).alias("ads"))

    def ads_in(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("month").between(first, last), F.col("ads"))), F.lit(0))

    year, before = ads_in(-12, -1).alias("year"), ads_in(-24, -13).alias("before")
    # One row for all brands: a scalar subquery, computed from a row per brand and month.
    total = counts.filter("month < 0").agg(
        year, before, F.min("month").alias("oldest"), F.array(*(ads_in(k - 12, k - 12) for k in range(12))).alias("months"))
    rise = F.when(F.col("oldest") <= -24, F.col("year") - F.col("before")).otherwise(0)
    shape = F.transform("months", lambda ads: F.greatest(ads + F.col("rise") / 12, F.lit(0)) + 1)
    total = total.withColumn("rise", rise).select(F.struct(
        (F.col("rise") / F.col("year")).alias("growth"), (F.col("oldest") <= -24).alias("known"), shape.alias("shape"),
        F.aggregate(shape, F.lit(0.0), lambda a, x: a + x).alias("whole")).alias("total")).scalar()

    brands = counts.groupBy("brand").agg(year, before, F.array(*(ads_in(k, k) for k in range(12))).alias("months")).filter("year > 0")
    own = F.col("year") / (F.col("year") + STEADY_ADS)
    growth = F.when(F.col("total.known"), own * (1 - F.col("before") / F.col("year"))).otherwise(0) + (1 - own) * F.col("total.growth")
    expected = F.greatest(F.col("year") * (1 + growth), F.lit(0.0))
    return brands.withColumn("total", total).select("brand", "total", expected.alias("expected"), F.posexplode("months").alias("k", "ads")).select(
        "brand", F.add_months(F.lit(cutoff), F.col("k")).alias("month"), "ads",
        (F.col("expected") * F.get("total.shape", F.col("k")) / F.col("total.whole")).alias("predicted_ads"))
