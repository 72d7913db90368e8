"""Repeatable de-duplication of listings.

Both operators keep one row per key chosen by a total order over the other
columns, so the answer does not depend on input order or partitioning.
``row_number() == 1`` plans as a window group limit: each map task keeps only
its best row per key before the shuffle, so a placeholder VIN that covers a
large share of all rows sends one row per task, not all of its rows, to the
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-breaking columns after the key-specific ones, all ascending with NULLs last.
_TIE_BREAK = ["msrp", "ask_price", "mileage", "is_new", "brand", "model", "model_year", "seats", "dealer_id"]


def _keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def distinct_ads(listings: DataFrame) -> DataFrame:
    """One row per ad, an ad being a ``(vin, first_seen)`` pair (NULL is a value).

    Keeps the latest ``last_seen``, then the smallest of the remaining columns.
    """
    order = [F.col("last_seen").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    return _keep_first(listings, ["vin", "first_seen"], order)


def distinct_vehicles(listings: DataFrame) -> DataFrame:
    """One row per ``vin``; all NULL VINs form one vehicle.

    Keeps the earliest ``first_seen``, then the latest ``last_seen``, then the
    smallest of the remaining columns.
    """
    order = [F.col("first_seen").asc_nulls_last(), F.col("last_seen").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in _TIE_BREAK
    ]
    return _keep_first(listings, ["vin"], order)


def mileage_is_plausible():
    """``NOT (mileage = 0 AND is_new = false)`` under three-valued logic.

    Used as a filter, a NULL verdict drops the row: used cars with zero or
    unknown mileage go, and so do rows whose new flag is unknown unless their
    mileage is known and non-zero.
    """
    return ~((F.col("mileage") == 0) & (F.col("is_new") == F.lit(False)))


# ---------------------------------------------------------------- DuckDB statements

def _sql_keep_first(source: str, keys: str, order: str) -> str:
    return (f"SELECT * EXCLUDE (_pick) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) "
            f"AS _pick FROM ({source})) WHERE _pick = 1")


_SQL_TIE_BREAK = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE_BREAK)


def distinct_ads_sql(source: str) -> str:
    """DuckDB statement of ``distinct_ads`` over a clean-listings query."""
    return _sql_keep_first(source, "vin, first_seen", f"last_seen DESC NULLS LAST, {_SQL_TIE_BREAK}")


def distinct_vehicles_sql(source: str) -> str:
    """DuckDB statement of ``distinct_vehicles`` over a clean-listings query."""
    return _sql_keep_first(source, "vin", f"first_seen ASC NULLS LAST, last_seen DESC NULLS LAST, {_SQL_TIE_BREAK}")


PLAUSIBLE_MILEAGE_SQL = "NOT (mileage = 0 AND is_new = false)"
