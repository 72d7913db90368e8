"""Learned estimates over listings: a fair asking price and the expected time
on market. Both are Spark ML pipelines whose texts are hashed to a fixed
width, so no vocabulary is gathered, and every ad gets an estimate whether or
not it can be learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.session import ensure_checkpoint_dir

#: Width that brand and model texts are hashed to.
PRICE_WIDTH, STAY_WIDTH = 2048, 64


def _holdout(vin: str, share: float) -> Column:
    """True for about ``share`` of the vehicles, so that all ads of one vehicle fall on one side."""
    return F.pmod(F.xxhash64(vin), F.lit(1000)) < F.lit(int(share * 1000))


def _known(numbers: dict[str, Column]) -> list[Column]:
    """Each number with 0 for a missing one, and a flag that tells them apart."""
    return [c for name, value in numbers.items() for c in (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(f"{name}_value"), value.isNotNull().cast("double").alias(f"{name}_known"))]


def _pipeline(numbers: dict[str, Column], texts: list[str], width: int, learner: Transformer) -> Pipeline:
    inputs = [f"{name}_{part}" for name in numbers for part in ("value", "known")]
    return Pipeline(stages=[
        FeatureHasher(inputCols=texts, outputCol="texts", numFeatures=width),
        VectorAssembler(inputCols=[*inputs, "texts"], outputCol="features"),
        learner,
    ])


def price_model(ads: DataFrame, max_price: float = 500000, holdout_share: float = 0.2, reg_param: float = 0.001) -> DataFrame:
    """A fair asking price for every ad, learned from brand, model, model year, mileage and the new flag.

    The logarithm of the price is fitted, so errors are relative. Learned from
    are ads with a believable price (above 0 and below ``max_price``), but
    not those of the held-out vehicles (``split`` is ``test``). Input is
    ``distinct_ads`` output.
    """
    ensure_checkpoint_dir(ads.sparkSession)
    numbers = {"year": (F.col("model_year").cast("double") - 2015) / 5, "miles": F.log1p(F.greatest("mileage", F.lit(0.0))) / 10,
               "new": F.col("is_new").cast("double")}
    texts = [F.concat_ws("=", F.lit(c), F.coalesce(c, F.lit("(missing)"))).alias(f"{c}_text") for c in ("brand", "model")]
    rows = ads.select("vin", "first_seen", "brand", "model", "model_year", "mileage", "is_new", "ask_price", *_known(numbers), *texts,
                      F.when((F.col("ask_price") > 0) & (F.col("ask_price") < max_price), F.log("ask_price")).alias("label"),
                      F.when(_holdout("vin", holdout_share), "test").otherwise("train").alias("split")).checkpoint()
    learner = LinearRegression(labelCol="label", regParam=reg_param, elasticNetParam=0.0, solver="normal")  # one pass over the rows
    model = _pipeline(numbers, ["brand_text", "model_text"], PRICE_WIDTH, learner).fit(rows.filter("split = 'train' and label is not null"))
    return model.transform(rows).select(
        "vin", "first_seen", "brand", "model", "model_year", "mileage", "is_new", "ask_price",
        F.round(F.exp("prediction"), 2).alias("fair_price"), "split")


def _stay_rows(ads: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    price = F.when(F.col("ask_price") > 0, F.log("ask_price"))
    discount = F.when((F.col("msrp") > 0) & (F.col("ask_price") > 0), F.lit(1.0) - F.try_divide("ask_price", "msrp"))
    numbers = {"price": price, "discount": F.greatest(discount, F.lit(-2.0)), "year": F.col("model_year"),
               "miles": F.col("mileage"), "age": F.year("first_seen") - F.col("model_year").cast("double")}
    brand = F.coalesce(F.lower(F.trim("brand")), F.lit("(missing)")).alias("brand_text")
    days = F.datediff("last_seen", "first_seen")
    return ads.select("vin", "first_seen", days.alias("days"), F.log1p(F.greatest(days, F.lit(0)).cast("double")).alias("label"),
                      *_known(numbers), brand), numbers


def fit_time_to_sell(ads: DataFrame, before: str = "2020-01-01") -> PipelineModel:
    """Learn the stay of ads first seen before a day whose last day is known; save it with ``model.write()``."""
    rows, numbers = _stay_rows(ads)
    learner = GBTRegressor(labelCol="label", maxDepth=5, maxIter=30, stepSize=0.2, seed=3)
    ensure_checkpoint_dir(ads.sparkSession)
    known = rows.filter((F.col("first_seen") < F.lit(before).cast("date")) & F.col("days").isNotNull()).checkpoint()
    return _pipeline(numbers, ["brand_text"], STAY_WIDTH, learner).fit(known)


def predict_time_to_sell(model: PipelineModel, ads: DataFrame) -> DataFrame:
    """Expected days on market for every ad, those still on offer and those without a price included.

    ``days`` is the stay as far as it is known. Input is ``distinct_ads`` output.
    """
    rows, _ = _stay_rows(ads)
    return model.transform(rows).select(
        "vin", "first_seen", "days", F.greatest(F.lit(0.0), F.expm1("prediction")).alias("predicted_days"))
