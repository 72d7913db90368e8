"""A stored table of ads that new deliveries are merged into.

Ads are filed by the month they were first seen. A merge rewrites only the
months that its delivery touches, each into a new folder, and then appends one
small file that says where every month now lies. Readers follow the last such
file. Nothing they read is changed or moved, so a merge that breaks off leaves
the table as it was and can simply be run again. Only one merge may run at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators.dedup import distinct_ads
from motorlens.schemas import CLEAN_LISTING_COLUMNS, CLEAN_LISTING_SCHEMA
from motorlens.sources.files import path_exists

_VERSIONS = "version bigint, month string, folder string"


class AdStore:
    """One row per ad under ``folder``: months of ads in ``ads``, and where they lie in ``versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _last(self) -> tuple[int, dict[str, str]]:
        """Number and months of the last complete version; there are as many rows as months."""
        if not path_exists(self.spark, f"{self.folder}/versions"):
            return 0, {}
        rows = self.spark.read.schema(_VERSIONS).parquet(f"{self.folder}/versions")
        rows = rows.join(rows.agg(F.max("version").alias("version")), "version").collect()
        return (rows[0]["version"], {r["month"]: r["folder"] for r in rows}) if rows else (0, {})

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CLEAN_LISTING_SCHEMA)
        return self.spark.read.schema(CLEAN_LISTING_SCHEMA).parquet(*(f"{self.folder}/ads/{f}" for f in folders))

    def read(self) -> DataFrame:
        """The ads of the last complete version; later merges don't change this table."""
        return self._read(list(self._last()[1].values()))

    def merge(self, listings: DataFrame) -> None:
        """Take in a delivery of clean listings.

        A new ad is added. Of a known ad the row stays that ``distinct_ads``
        would keep, so the order of deliveries doesn't matter, and merging
        one again changes nothing.
        """
        version, months = self._last()
        month = F.coalesce(F.date_format("first_seen", "yyyy-MM"), F.lit("unknown"))
        touched = [r["month"] for r in listings.select(month.alias("month")).distinct().collect()]
        if not touched:
            return
        known = self._read([months[m] for m in touched if m in months])
        written = uuid.uuid4().hex
        merged = distinct_ads(known.unionByName(listings.select(CLEAN_LISTING_COLUMNS)))
        merged.withColumn("month", month).write.partitionBy("month").parquet(f"{self.folder}/ads/{written}")
        months |= {m: f"{written}/month={m}" for m in touched}
        self._publish(version + 1, months)

    def _publish(self, version: int, months: dict[str, str]) -> None:
        """Make a version visible. It is a single file, which appears whole or not at all."""
        rows = self.spark.createDataFrame([(version, *item) for item in months.items()], _VERSIONS)
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
