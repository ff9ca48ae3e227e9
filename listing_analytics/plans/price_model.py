"""Nightly prices learned from the snapshots, to suggest prices for new listings.

The model is a linear regression of the logarithm of the price, solved in one
pass over the rows whatever their number.  It sees the place, the room type, the
minimum stay and the reviews; missing and unseen values have a level of their own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import is_finite, parse_price

LEVELS = ["neighbourhood", "room_type", "stay"]


def features(listings: DataFrame) -> DataFrame:
    """The listings with the columns that the model reads."""
    nights = F.col("minimum_nights")
    stay = F.when(nights < 7, nights.cast("string")).when(nights < 28, "weeks").when(nights >= 28, "months")

    def known(level: Column) -> Column:
        return F.when(level != "", level).otherwise("unknown")

    return listings.withColumns(
        {
            "neighbourhood": known(F.col("neighbourhood")),
            "room_type": known(F.col("room_type")),
            "stay": known(stay),
            "reviews": F.log1p(F.greatest(F.coalesce("number_of_reviews", F.lit(0)), F.lit(0)).cast("double")),
        }
    )


def fit(listings: DataFrame) -> PipelineModel:
    """Learns from all rows with a price above 0."""
    price = parse_price("price")
    rows = features(listings.where(is_finite(price) & (price > 0)).withColumn("log_price", F.ln(price)))
    if rows.isEmpty():
        raise ValueError("no listing has a price above 0; nothing to learn from")
    indexes, vectors = [f"{c}_index" for c in LEVELS], [f"{c}_vector" for c in LEVELS]
    stages = [
        StringIndexer(inputCols=LEVELS, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, "reviews"], outputCol="features"),
        LinearRegression(labelCol="log_price", predictionCol="log_suggested", solver="normal", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(rows.select(*LEVELS, "reviews", "log_price"))


def suggest(records: DataFrame, model: PipelineModel) -> DataFrame:
    """``file_name, record_no, price, suggested_price`` of CSV export records.

    ``price`` is the record's own, which the suggestion does not look at."""
    scored = model.transform(features(records.withColumn("price", parse_price("price"))))
    return scored.select("file_name", "record_no", "price", F.exp("log_suggested").alias("suggested_price"))
