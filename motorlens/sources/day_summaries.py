"""Small stored summaries that tell how many vehicles were advertised in any period.

Each day has a sketch of the vehicles first seen on it, of 16 KB at most.
Sketches can be united, so the vehicles of a period are counted from its days
alone, and one that was advertised on several of them counts once. Adding
listings only appends sketches of their own days. A vehicle that a day's
sketches already hold changes nothing, so listings may be added again after
an addition that broke off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size. Counts are within 2.5 % in 99 of 100 periods.
SIZE = 14


class DaySummaries:
    """Sketches under ``folder``, one row per day and addition: ``day``, ``vehicles``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, listings: DataFrame) -> None:
        """Summarise clean listings by the day they were first seen. Rows without that day are left out, unknown vins not counted."""
        # Sketches pass over empty text, hence the letter before each vin.
        vin = F.concat(F.lit("v"), "vin")
        listings.filter("first_seen is not null").groupBy(F.col("first_seen").alias("day")).agg(
            F.hll_sketch_agg(vin, F.lit(SIZE)).alias("vehicles")).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema("day date, vehicles binary").parquet(self.folder)

    def vehicles_between(self, first: dt.date, last: dt.date) -> int:
        """About how many different vehicles were first seen from ``first`` through ``last``."""
        days = self.read().filter(F.col("day").between(first, last))
        return days.agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles"))).first()[0] or 0

    def vehicles_by_months(self) -> DataFrame:
        """The same for every period of whole months that starts and ends in a month with listings.

        A running union from each first month on adds one month at a time,
        so a period costs one union, however long it is.
        """
        months = self.read().groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("vehicles").alias("vehicles"))
        known = self.read().agg(F.collect_set(F.trunc("day", "month"))).scalar()
        so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        starts = months.withColumn("known", known).select(
            "month", "vehicles", F.explode(F.filter("known", lambda first: first <= F.col("month"))).alias("from_month"))
        return starts.select(
            "from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(so_far)).alias("vehicles_est"))
