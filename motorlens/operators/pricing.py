"""Price curves by model year and what is derived from them: one model's
history, depreciation phases, an exponential depreciation fit, price
quantiles, and the parameterised dashboard query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.functions.parsing import round_half_up
from motorlens.operators.cleaning import CLEAN_LISTINGS_SQL

CURVE_COLUMNS = ["model", "brand", "model_year", "min_price", "max_price", "avg_price", "cars", "price_diff"]


def _priced_rows(listings: DataFrame, max_price: float, before_year: int) -> DataFrame:
    return listings.filter(
        (F.col("ask_price") > 0) & (F.col("ask_price") < max_price) & (F.col("model_year") < before_year)
    )


def _curve_groups(listings: DataFrame, max_price: float, before_year: int) -> DataFrame:
    return (
        _priced_rows(listings, max_price, before_year)
        .groupBy("model", "brand", "model_year")
        .agg(
            F.min("ask_price").alias("min_price"),
            F.max("ask_price").alias("max_price"),
            round_half_up(F.avg("ask_price")).alias("avg_price"),
            F.count(F.lit(1)).alias("cars"),
        )
    )


def price_curve(listings: DataFrame, max_price: float = 500000, before_year: int = 2021,
                as_written: bool = False, ordered: bool = True) -> DataFrame:
    """Per (model, brand, model year): price extremes, rounded mean and count,
    and the step to the next newer year of the same series
    (``as_written`` gives ``price_curve_as_written``).

    With ``ordered`` off the global newest-first sort is skipped; use that for
    a curve that feeds another analysis, which re-sorts or aggregates anyway.

    Listings are not de-duplicated. The window is partitioned by series, so
    it reuses the aggregation's shuffle and never collects all groups in one
    task. A decline is negative; the newest year of a series gets NULL.
    """
    if as_written:
        return price_curve_as_written(listings, max_price, before_year)
    series = Window.partitionBy("model", "brand").orderBy("model_year")
    curve = (
        _curve_groups(listings, max_price, before_year)
        .withColumn("price_diff", F.col("avg_price") - F.lead("avg_price").over(series))
        .select(*CURVE_COLUMNS)
    )
    return curve.orderBy(F.col("model_year").desc(), "model", "brand") if ordered else curve


def _following_series(firsts: DataFrame) -> DataFrame:
    """Each series with ``_next_series``, the ``_first`` of the series after it in
    (model, brand) order, NULLs first.

    Series are ordered inside groups of models with the same first two
    characters, which are contiguous in the overall order. Only one row per
    group is ordered globally, to hand a group's last series the first one
    of the next group.
    """
    in_order = [F.col("model").asc_nulls_first(), F.col("brand").asc_nulls_first()]
    grouped = firsts.withColumn("_group", F.substring("model", 1, 2))
    heads = grouped.groupBy("_group").agg(F.min_by("_first", F.struct("model", "brand")).alias("_head"))
    next_heads = heads.select(
        F.col("_group").alias("_of"), F.lead("_head").over(Window.orderBy(F.col("_group").asc_nulls_first())).alias("_next_head"))
    within = F.lead("_first").over(Window.partitionBy("_group").orderBy(*in_order))
    return (
        grouped.withColumn("_next_in_group", within)
        .join(next_heads, F.col("_group").eqNullSafe(F.col("_of")))
        .select("model", "brand", F.coalesce("_next_in_group", "_next_head").alias("_next_series"))
    )


def price_curve_as_written(listings: DataFrame, max_price: float = 500000, before_year: int = 2021) -> DataFrame:
    """Literal variant: the step runs over one global order of all groups.

    Groups are ordered by model, brand and model year (NULLs first) and each is
    compared with the next group in that order, whatever its series. Inside a
    series that is the next year, found by a window partitioned by series;
    only the newest year of a series needs the next series, found over one
    row per series (its oldest year's price).
    """
    series_keys = ["model", "brand"]
    groups = _curve_groups(listings, max_price, before_year)
    within = groups.withColumn(
        "_next", F.lead("avg_price").over(Window.partitionBy(*series_keys).orderBy("model_year")))
    following = _following_series(groups.groupBy(*series_keys).agg(F.min_by("avg_price", "model_year").alias("_first")))
    joined = within.alias("g").join(
        following.alias("s"),
        F.col("g.model").eqNullSafe(F.col("s.model")) & F.col("g.brand").eqNullSafe(F.col("s.brand")),
    )
    step = F.col("g.avg_price") - F.coalesce(F.col("g._next"), F.col("s._next_series"))
    return (
        joined.select(*[F.col(f"g.{c}").alias(c) for c in CURVE_COLUMNS if c != "price_diff"], step.alias("price_diff"))
        .orderBy(F.col("model_year").desc())
    )


def _age_rank():
    return (F.row_number().over(Window.partitionBy("model", "brand").orderBy(F.col("model_year").desc())) - 1).cast("int")


def model_price_history(curve: DataFrame, model: str = "Corolla") -> DataFrame:
    """One model's curve, newest first, ranked by age within each brand series."""
    return (
        curve.filter(F.col("model") == F.lit(model))
        .withColumn("age_rank", _age_rank())
        .orderBy(F.col("model_year").desc(), "brand")
    )


def depreciation_phases(curve: DataFrame, model: str | None = None, split: int = 5) -> DataFrame:
    """Rounded mean price step over age ranks 1 to ``split - 1`` and over ranks
    ``split`` and up, per series. An empty phase is NULL.

    The ranking window and the aggregation share the series partitioning.
    """
    rows = curve if model is None else curve.filter(F.col("model") == F.lit(model))
    ranked = rows.select("model", "brand", "price_diff", _age_rank().alias("age_rank"))
    early = F.when(F.col("age_rank").between(1, split - 1), F.col("price_diff"))
    late = F.when(F.col("age_rank") >= split, F.col("price_diff"))
    return ranked.groupBy("model", "brand").agg(
        round_half_up(F.avg(early)).alias("early_avg_diff"),
        round_half_up(F.avg(late)).alias("late_avg_diff"),
    )


# Dashboard query over a price curve. The model is a bound parameter, never
# pasted into the text, so quotes or SQL in it match literally.
PRICE_DASHBOARD_QUERY = """
SELECT DISTINCT brand, model, model_year, avg_price, price_diff, cars
FROM {curve}
WHERE model = :model
ORDER BY model_year DESC
"""


def price_dashboard(spark: SparkSession, curve: DataFrame, model: str) -> DataFrame:
    """The price curve of a model chosen at query time, newest year first."""
    return spark.sql(PRICE_DASHBOARD_QUERY, args={"model": model}, curve=curve)


def depreciation_rate_fit(curve: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares fit of ``ln(avg_price) = a + slope * model_year`` per series.

    ``annual_decline = 1 - exp(-slope)`` is the share of value lost per year
    of age. Series with fewer than ``min_years`` points are left out. The fit
    is a single grouped aggregation (``regr_slope``), merged map-side.
    """
    points = curve.filter(F.col("avg_price") >= 1).select(
        "model", "brand", F.col("model_year").cast("double").alias("x"), F.log(F.col("avg_price")).alias("y")
    )
    return (
        points.groupBy("model", "brand")
        .agg(F.count(F.lit(1)).alias("years"), F.regr_slope("y", "x").alias("slope"))
        .filter(F.col("years") >= min_years)
        .withColumn("annual_decline", F.lit(1.0) - F.exp(-F.col("slope")))
    )


def approx_price_quantiles_by_model(
    listings: DataFrame, max_price: float = 500000, before_year: int = 2021, accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate median and 90th percentile asking price per
    model and brand, over the rows the price curve keeps.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    large group is summarised map-side rather than sorted in one task.
    """
    return (
        _priced_rows(listings, max_price, before_year)
        .groupBy("model", "brand")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.percentile_approx("ask_price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("model", "brand", "cars", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the price analyses over the raw tables, used by the tests.

_SQL_GROUPS = (
    f"WITH listings AS ({CLEAN_LISTINGS_SQL}), groups AS (SELECT model, brand, model_year, "
    "min(ask_price) AS min_price, max(ask_price) AS max_price, CAST(round(avg(ask_price)) AS DOUBLE) AS avg_price, "
    "count(*) AS cars FROM listings WHERE ask_price > 0 AND ask_price < 500000 AND model_year < 2021 "
    "GROUP BY model, brand, model_year), "
    "curve AS (SELECT model, brand, model_year, min_price, max_price, avg_price, cars, "
    "avg_price - lead(avg_price) OVER (PARTITION BY model, brand ORDER BY model_year) AS price_diff FROM groups) "
)

PRICE_CURVE_SQL = _SQL_GROUPS + "SELECT * FROM curve ORDER BY model_year DESC, model, brand"

PRICE_CURVE_AS_WRITTEN_SQL = _SQL_GROUPS + (
    "SELECT model, brand, model_year, min_price, max_price, avg_price, cars, avg_price - lead(avg_price) OVER "
    "(ORDER BY model ASC NULLS FIRST, brand ASC NULLS FIRST, model_year ASC NULLS FIRST) AS price_diff "
    "FROM groups ORDER BY model_year DESC"
)

_SQL_RANKED = (
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY model, brand ORDER BY model_year DESC) - 1 AS INTEGER) "
    "AS age_rank FROM curve) "
)

MODEL_PRICE_HISTORY_SQL = _SQL_GROUPS + ", " + _SQL_RANKED + (
    "SELECT * FROM ranked WHERE model = 'Corolla' ORDER BY model_year DESC, brand"
)

DEPRECIATION_PHASES_SQL = _SQL_GROUPS + ", " + _SQL_RANKED + (
    "SELECT model, brand, CAST(round(avg(price_diff) FILTER (WHERE age_rank BETWEEN 1 AND 4)) AS DOUBLE) "
    "AS early_avg_diff, CAST(round(avg(price_diff) FILTER (WHERE age_rank >= 5)) AS DOUBLE) AS late_avg_diff "
    "FROM ranked GROUP BY model, brand"
)

PRICE_DASHBOARD_SQL = _SQL_GROUPS + (
    "SELECT DISTINCT brand, model, model_year, avg_price, price_diff, cars FROM curve WHERE model = 'Corolla' "
    "ORDER BY model_year DESC"
)

DEPRECIATION_RATE_FIT_SQL = _SQL_GROUPS + (
    "SELECT model, brand, count(*) AS years, regr_slope(ln(avg_price), CAST(model_year AS DOUBLE)) AS slope, "
    "1 - exp(-regr_slope(ln(avg_price), CAST(model_year AS DOUBLE))) AS annual_decline "
    "FROM curve WHERE avg_price >= 1 GROUP BY model, brand HAVING count(*) >= 3"
)
