"""Running and windowed statistics over decoded ad feeds.

Each function accepts a static DataFrame or a streaming one. On a stream the
aggregations keep state per group; the ones that sort or cut to a top list
run in complete mode, where the re-emitted table after the last trigger
equals the static answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.parsing import round_half_up
from motorlens.functions.vin import vin_is_valid
from motorlens.operators.feeds import (
    DECODE_US_ADS_SQL,
    DECODE_US_ADS_WITH_BAD_SQL,
    MERGE_FEEDS_SQL,
    decode_us_ads,
    sql_vin_is_valid,
)


def running_mileage_by_year(ads: DataFrame) -> DataFrame:
    """Rounded mean odometer per model-year text; the blank year is a group."""
    return (
        ads.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(round_half_up(F.avg("odometer")).alias("avg_mileage"))
        .orderBy(F.col("year").desc())
    )


def condition_leaderboard(ads: DataFrame, condition: str = "excellent") -> DataFrame:
    """Ads per manufacturer whose condition matches exactly, largest first."""
    return (
        ads.filter(F.col("condition") == F.lit(condition))
        .groupBy("manufacturer")
        .agg(F.count(F.lit(1)).alias("cars"))
        .orderBy(F.col("cars").desc(), F.col("manufacturer").asc())
    )


def state_window_counts(ads: DataFrame, size: str = "1 minute", slide: str = "30 seconds") -> DataFrame:
    """Ads per sliding window of record time and state; each ad lies in size/slide windows."""
    return (
        ads.groupBy(F.window("timestamp", size, slide).alias("w"), "state")
        .agg(F.count(F.lit(1)).alias("ads"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "state", "ads")
    )


def busiest_state_windows(ads: DataFrame, size: str = "1 minute", slide: str = "30 seconds", k: int = 10) -> DataFrame:
    """The ``k`` largest (window, state) counts over the whole history, in window order.

    Ties at the cut go to the earlier window, then the smaller state (NULL
    first). Sort and limit stay adjacent, so Spark plans a top-k.
    """
    counts = state_window_counts(ads, size, slide)
    return (
        counts.orderBy(F.col("ads").desc(), F.col("window_start").asc(), F.col("state").asc_nulls_first())
        .limit(k)
        .orderBy("window_start", F.col("state").asc_nulls_first())
    )


def top_states_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest states within each window, ranked from 1.

    ``counts`` is the output of ``state_window_counts`` (static). The rank
    window is partitioned by window, and plans as a group limit that keeps
    at most ``k`` rows per window on each task before the shuffle.
    """
    w = Window.partitionBy("window_start", "window_end").orderBy(F.col("ads").desc(), F.col("state").asc_nulls_first())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
    )


def vin_validity_by_state(ads: DataFrame) -> DataFrame:
    """Per state: ads, ads with a valid VIN, and their share."""
    valid = vin_is_valid("vin").cast("long")
    return (
        ads.groupBy("state")
        .agg(F.count(F.lit(1)).alias("ads"), F.sum(valid).alias("valid_vins"))
        .withColumn("valid_share", F.col("valid_vins") / F.col("ads"))
    )


def repeated_vins_in_feed(ads: DataFrame) -> DataFrame:
    """Valid VINs (compared in upper case) seen in two or more distinct ads.

    Both distinct counts come from one pass over the decoded feed; Spark
    plans them as one aggregation keyed by (vin, id) and (vin, state), so a
    VIN's rows are combined map-side.
    """
    valid = ads.filter(vin_is_valid("vin")).select(F.upper("vin").alias("vin"), "id", "state")
    return (
        valid.groupBy("vin")
        .agg(F.countDistinct("id").alias("ads"), F.countDistinct("state").alias("states"))
        .filter(F.col("ads") >= 2)
    )


def approx_distinct_vins(ads: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per state: valid-VIN ads and a HyperLogLog++ estimate of distinct VINs."""
    return (
        ads.filter(vin_is_valid("vin"))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.approx_count_distinct(F.upper("vin"), relative_sd).alias("distinct_vins_est"),
        )
    )


def combined_mileage_by_year(merged: DataFrame) -> DataFrame:
    """Rounded mean odometer per integer year over both markets."""
    return (
        merged.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(round_half_up(F.avg("odometer")).alias("avg_mileage"))
        .orderBy(F.col("year").desc())
    )


def mileage_by_year_and_market(merged: DataFrame) -> DataFrame:
    """Ads and rounded mean odometer per market and year."""
    return (
        merged.filter(F.col("year").isNotNull())
        .groupBy("market", "year")
        .agg(F.count(F.lit(1)).alias("ads"), round_half_up(F.avg("odometer")).alias("avg_mileage"))
        .orderBy(F.col("year").desc(), "market")
    )


def closed_state_windows(
    ads: DataFrame, delay: str = "35 minutes", size: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """Bounded-state window counts: each (window, state) count is emitted
    once its window closes under the watermark, and its state is dropped.

    Records later than the watermark are dropped, so this is not the
    default; it suits unbounded runs, where complete mode keeps state
    forever. The default delay allows for ad records stamped up to half an
    hour early and locally reordered. Run in append mode and rank the closed windows downstream with
    ``rank_closed_windows``.
    """
    return state_window_counts(ads.withWatermark("timestamp", delay), size, slide)


def rank_closed_windows(closed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest closed (window, state) pairs, in window order."""
    return (
        closed.orderBy(F.col("ads").desc(), F.col("window_start").asc(), F.col("state").asc_nulls_first())
        .limit(k)
        .orderBy("window_start", F.col("state").asc_nulls_first())
    )


def feed_quality_by_hour(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Per hour of record time: messages, unparseable payloads, valid VINs and
    ads without a usable year (absent, NULL or blank), for watching the feed.

    Takes raw messages; one pass, one aggregation per hour. On a stream, a
    ``delay`` sets a watermark so that each hour is appended once it closes
    and its state is dropped (records later than the watermark are dropped).
    """
    ads = decode_us_ads(messages, columns=["timestamp", "vin", "year"], bad_as="bad")
    if delay:
        ads = ads.withWatermark("timestamp", delay)
    hour = F.window("timestamp", "1 hour")
    return (
        ads.groupBy(hour.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("bad").alias("bad_payloads"),
            F.count_if(vin_is_valid("vin")).alias("valid_vins"),
            F.count_if(F.col("year").isNull() | (F.col("year") == "")).alias("missing_year"),
        )
        .select(F.col("w.start").alias("hour_start"), "messages", "bad_payloads", "valid_vins", "missing_year")
    )


#: Seconds without an ad from a state that make a silence when exceeded.
MAX_SILENCE = 60


def busy_stretches(ads: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """Per state the stretches in which no two ads are more than ``max_silence`` seconds apart: ``since`` and ``until``.

    On a stream this is one session per stretch; a late ad widens a session or joins two.
    """
    session = F.session_window("timestamp", f"{max_silence} seconds")
    return ads.groupBy(session.alias("session"), "state").agg(F.min("timestamp").alias("since"), F.max("timestamp").alias("until")).drop("session")


def feed_gaps(stretches: DataFrame, max_silence: int = MAX_SILENCE) -> DataFrame:
    """The silences between a state's busy stretches, and after its last one if the rest of the feed goes on.

    An open silence has no ``silent_until`` and lasts up to the newest ad of
    the whole feed. NULL and blank states are states of their own.
    """
    newest = stretches.agg(F.max("until").alias("newest"))
    next_one = F.lead("since").over(Window.partitionBy("state").orderBy("since"))
    seconds = F.unix_micros(F.coalesce("silent_until", "newest")) - F.unix_micros("silent_from")
    gaps = stretches.select("state", F.col("until").alias("silent_from"), next_one.alias("silent_until")).join(F.broadcast(newest))
    return gaps.withColumn("seconds", seconds / 1e6).filter(F.col("seconds") > max_silence).select(
        "state", "silent_from", "silent_until", "seconds")


#: The fields that ads are counted by, in every combination.
CUBE_FIELDS = ("state", "manufacturer", "condition")


def ad_cube(ads: DataFrame) -> DataFrame:
    """Ads and their prices per hour of record time, for every subset of ``CUBE_FIELDS`` and each combination of values.

    ``by_<field>`` tells whether a field belongs to the subset, since NULL is
    also a value of its own. Ads are first counted by all fields at once; the
    subtotals add up those counts.
    """
    priced = (F.col("price") > 0) & (F.col("price") < 500_000)
    cells = ads.groupBy(F.window("timestamp", "1 hour").alias("w"), *CUBE_FIELDS).agg(
        F.count(F.lit(1)).alias("ads"), F.count_if(priced).alias("priced_ads"),
        F.coalesce(F.sum(F.when(priced, F.col("price").cast("double"))), F.lit(0.0)).alias("price_sum"))
    subsets = F.array(*(F.struct(*(F.lit(bool(n >> k & 1)).alias(f"by_{f}") for k, f in enumerate(CUBE_FIELDS))) for n in range(8)))
    rows = cells.select(F.col("w.start").alias("hour"), *CUBE_FIELDS, "ads", "priced_ads", "price_sum", F.inline(subsets))
    return ad_cube_totals(rows.select(
        "hour", *(F.col(f"by_{f}") for f in CUBE_FIELDS), *(F.when(F.col(f"by_{f}"), F.col(f)).alias(f) for f in CUBE_FIELDS),
        "ads", "priced_ads", "price_sum"))


def ad_cube_totals(parts: DataFrame) -> DataFrame:
    """One row per hour, subset and combination of values, from counts of parts of the feed."""
    return parts.groupBy("hour", *(f"by_{f}" for f in CUBE_FIELDS), *CUBE_FIELDS).agg(
        *(F.sum(c).alias(c) for c in ("ads", "priced_ads", "price_sum")))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the feed statistics over the raw message tables.

def _us(body: str) -> str:
    return f"WITH ads AS ({DECODE_US_ADS_SQL}) {body}"


def _merged(body: str) -> str:
    return f"WITH merged AS ({MERGE_FEEDS_SQL}) {body}"


def _vin_ok(vin: str) -> str:
    return sql_vin_is_valid(vin)


RUNNING_MILEAGE_BY_YEAR_SQL = _us(
    "SELECT year, CAST(round(avg(odometer)) AS DOUBLE) AS avg_mileage FROM ads WHERE year IS NOT NULL "
    "GROUP BY year ORDER BY year DESC"
)
AVG_MILEAGE_STREAM_SQL = RUNNING_MILEAGE_BY_YEAR_SQL.replace("AS avg_mileage", "AS \"AvgMileage\"")

CONDITION_LEADERBOARD_SQL = _us(
    "SELECT manufacturer, count(*) AS cars FROM ads WHERE condition = 'excellent' GROUP BY manufacturer "
    "ORDER BY cars DESC, manufacturer"
)
EXCELLENT_CONDITION_STREAM_SQL = CONDITION_LEADERBOARD_SQL.replace("AS cars", "AS \"NumOfCars\"").replace(
    "ORDER BY cars", "ORDER BY \"NumOfCars\"")

_SQL_WINDOWS = (
    "counts AS (SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, state, count(*) AS ads FROM ("
    "SELECT time_bucket(INTERVAL 30 SECOND, timestamp) AS window_start, state FROM ads UNION ALL "
    "SELECT time_bucket(INTERVAL 30 SECOND, timestamp) - INTERVAL 30 SECOND, state FROM ads) GROUP BY 1, 2, 3) "
)

STATE_WINDOW_COUNTS_SQL = _us(", " + _SQL_WINDOWS + "SELECT * FROM counts")

BUSIEST_STATE_WINDOWS_SQL = _us(
    ", " + _SQL_WINDOWS + "SELECT * FROM (SELECT * FROM counts ORDER BY ads DESC, window_start, state NULLS FIRST "
    "LIMIT 10) ORDER BY window_start, state NULLS FIRST"
)
ADS_PER_STATE_STREAM_SQL = BUSIEST_STATE_WINDOWS_SQL.replace("SELECT * FROM (SELECT * FROM counts", (
    "SELECT window_start, window_end, state, ads AS \"NumOfAds\" FROM (SELECT * FROM counts"))
ADS_PER_STATE_SNAPSHOTS_SQL = BUSIEST_STATE_WINDOWS_SQL

TOP_STATES_PER_WINDOW_SQL = _us(
    ", " + _SQL_WINDOWS + "SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY "
    "ads DESC, state NULLS FIRST) AS INTEGER) AS rank FROM counts) WHERE rank <= 10"
)

VIN_VALIDITY_BY_STATE_SQL = _us(
    f"SELECT state, count(*) AS ads, CAST(sum(CAST({_vin_ok('vin')} AS BIGINT)) AS BIGINT) AS valid_vins, "
    f"sum(CAST({_vin_ok('vin')} AS BIGINT)) / count(*) AS valid_share FROM ads GROUP BY state"
)

REPEATED_VINS_IN_FEED_SQL = _us(
    f"SELECT upper(vin) AS vin, count(DISTINCT id) AS ads, count(DISTINCT state) AS states FROM ads "
    f"WHERE {_vin_ok('vin')} GROUP BY upper(vin) HAVING count(DISTINCT id) >= 2"
)

VIN_CHECK_STREAM_SQL = _us(f"SELECT vin AS \"VIN\", {_vin_ok('vin')} AS is_vin_valid FROM ads")

COMBINED_MILEAGE_BY_YEAR_SQL = _merged(
    "SELECT year, CAST(round(avg(odometer)) AS DOUBLE) AS avg_mileage FROM merged WHERE year IS NOT NULL "
    "GROUP BY year ORDER BY year DESC"
)
COMBINED_MILEAGE_STREAM_SQL = COMBINED_MILEAGE_BY_YEAR_SQL.replace("AS avg_mileage", "AS \"AvgMileage\"")

MILEAGE_BY_YEAR_AND_MARKET_SQL = _merged(
    "SELECT market, year, count(*) AS ads, CAST(round(avg(odometer)) AS DOUBLE) AS avg_mileage FROM merged "
    "WHERE year IS NOT NULL GROUP BY market, year ORDER BY year DESC, market"
)

FEED_QUALITY_BY_HOUR_SQL = _us(
    "SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*) AS messages, "
    "count(*) FILTER (WHERE bad) AS bad_payloads, "
    f"count(*) FILTER (WHERE {_vin_ok('vin')}) AS valid_vins, "
    "count(*) FILTER (WHERE year IS NULL OR year = '') AS missing_year FROM ads GROUP BY 1"
).replace(f"WITH ads AS ({DECODE_US_ADS_SQL})", f"WITH ads AS ({DECODE_US_ADS_WITH_BAD_SQL})")

FEED_GAPS_SQL = f"""
WITH a AS (SELECT DISTINCT state, timestamp AS t FROM ({DECODE_US_ADS_SQL})),
     g AS (SELECT state, t, lead(t) OVER (PARTITION BY state ORDER BY t) AS n, (SELECT max(t) FROM a) AS newest FROM a)
SELECT state, t AS silent_from, n AS silent_until, (epoch_us(coalesce(n, newest)) - epoch_us(t)) / 1e6 AS seconds
FROM g WHERE epoch_us(coalesce(n, newest)) - epoch_us(t) > {MAX_SILENCE * 1_000_000}
"""

_PRICED = "FILTER (WHERE price > 0 AND price < 500000)"
AD_CUBE_SQL = _us(
    "SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour, grouping(state) = 0 AS by_state, "
    "grouping(manufacturer) = 0 AS by_manufacturer, grouping(condition) = 0 AS by_condition, state, manufacturer, condition, "
    f"count(*) AS ads, count(*) {_PRICED} AS priced_ads, CAST(coalesce(sum(price) {_PRICED}, 0) AS DOUBLE) AS price_sum "
    "FROM ads GROUP BY time_bucket(INTERVAL 1 HOUR, timestamp), CUBE (state, manufacturer, condition)"
)
