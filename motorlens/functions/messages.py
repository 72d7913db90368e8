"""JSON encoding of result rows and UTF-8 views of message bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bytes_as_text(c) -> Column:
    """Message bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def encode_json(df: DataFrame, nest_window: bool = True) -> DataFrame:
    """One JSON object per row in column ``value``; NULL fields are left out.

    ``window_start`` and ``window_end`` columns become a nested ``window``
    member with ``start`` and ``end``, as Spark encodes its window struct.
    Timestamps are written in ISO-8601 in UTC, whatever the session time zone.
    """
    cols = df.columns
    members = []
    if nest_window and "window_start" in cols and "window_end" in cols:
        members.append(F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"))
        cols = [c for c in cols if c not in ("window_start", "window_end")]
    members.extend(F.col(c) for c in cols)
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    return df.select(F.to_json(F.struct(*members), options).alias("value"))
