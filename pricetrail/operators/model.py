"""A fair-price model learned from current listings.

Log price is fitted with a ridge linear model by the normal equations: make,
make-and-model and website hashed into 2,048 features, model year and log
mileage, with indicators for unknown year (0) and unknown mileage (0). The
features, and so what reaches the driver, are as many for any number of makes
and models, and the same inputs give the same predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["_make", "_make_model", "_website"]
HASHED_FEATURES = 2048


def _features(rows: DataFrame) -> DataFrame:
    year_known = F.col("year").isNotNull() & (F.col("year") > 0)
    mileage_known = F.col("mileage").isNotNull() & (F.col("mileage") > 0)
    return rows.select(
        "*",
        F.coalesce(F.col("make"), F.lit("")).alias("_make"),
        F.concat_ws("\u0001", F.coalesce(F.col("make"), F.lit("")),
                    F.coalesce(F.col("model"), F.lit(""))).alias("_make_model"),
        F.coalesce(F.col("website"), F.lit("")).alias("_website"),
        F.when(year_known, F.col("year") - F.lit(2000)).otherwise(F.lit(0)).cast("double").alias("_age"),
        F.when(year_known, F.lit(0.0)).otherwise(F.lit(1.0)).alias("_no_year"),
        F.when(mileage_known, F.log1p(F.col("mileage"))).otherwise(F.lit(0.0)).alias("_lmiles"),
        F.when(mileage_known, F.lit(0.0)).otherwise(F.lit(1.0)).alias("_no_miles"))


def _pipeline(reg: float) -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="_hashed", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(
        inputCols=["_hashed", "_age", "_no_year", "_lmiles", "_no_miles"], outputCol="_x")
    lr = LinearRegression(featuresCol="_x", labelCol="_lp", predictionCol="_lp_hat",
                          solver="normal", regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, assembler, lr])


def fair_prices(current: DataFrame, holdout: Column | None = None,
                reg: float = 0.01) -> DataFrame:
    """Predicted price of every listing with a price above zero.

    ``holdout`` marks rows kept out of training (for evaluation).
    Columns: id, predicted_price.
    """
    priced = _features(current.where(F.col("price") > 0)).withColumn(
        "_lp", F.log(F.col("price")))
    train = priced if holdout is None else priced.where(~holdout)
    fitted = _pipeline(reg).fit(train)
    return fitted.transform(priced).select(
        "id", F.exp(F.col("_lp_hat")).alias("predicted_price"))


def learned_deals(current: DataFrame, predictions: DataFrame,
                  discount: float = 0.2) -> DataFrame:
    """Listings priced at least ``discount`` below their predicted price.

    Columns: id, url, make, model, year, price, predicted_price,
    discount_percent.
    """
    joined = current.where(F.col("price") > 0).join(predictions, "id", "inner")
    return (joined.where(F.col("price") <= F.lit(1 - discount) * F.col("predicted_price"))
            .select("id", "url", "make", "model", "year", "price", "predicted_price",
                    ((F.col("predicted_price") - F.col("price")) / F.col("predicted_price")
                     * F.lit(100)).alias("discount_percent")))
