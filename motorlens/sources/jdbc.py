"""Relational serving tables over JDBC.

The database address and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names of the serving tables the dashboard reads.
PRICE_DECLINE_NAMES = {
    "model": "modelName",
    "brand": "brandName",
    "model_year": "vf_ModelYear",
    "min_price": "MinPrice",
    "max_price": "MaxPrice",
    "avg_price": "AvgPrice",
    "cars": "TotalCars",
    "price_diff": "PriceDiff",
}
NUM_OF_ADS_NAMES = {
    "posting_year": "PostingYear",
    "posting_month": "PostingMonth",
    "ads": "NumberOfAds",
    "month": "Month",
}


def rename(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select and rename columns to a serving table's names."""
    return df.select(*[df[src].alias(dst) for src, dst in names.items()])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int = 8) -> None:
    """Replace the contents of ``table``; running twice leaves one copy.

    ``truncate`` keeps the table definition where the database allows it.
    Writes are spread over at most ``num_partitions`` connections.
    """
    (
        df.coalesce(num_partitions)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**(properties or {}))
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table back."""
    return (
        spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
    )


def publish_price_decline(curve: DataFrame, url: str, properties: dict[str, str] | None = None,
                          table: str = "price_decline") -> None:
    """Replace the dashboard's price-decline table with a price curve."""
    write_jdbc(rename(curve, PRICE_DECLINE_NAMES), url, table, properties)


def publish_monthly_ads(volume: DataFrame, url: str, properties: dict[str, str] | None = None,
                        table: str = "num_of_ads") -> None:
    """Replace the monthly ad-volume serving table."""
    write_jdbc(rename(volume, NUM_OF_ADS_NAMES), url, table, properties)
