"""Typical prices at any level, from small stored summaries.

A summary holds the number of prices of one month, neighbourhood and room type and a
quantile sketch of them.  Sketches can be merged, so each batch of snapshots adds its
own summaries, and every coarser level is answered from these without going through
the snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import is_finite, parse_price
from listing_analytics.functions.dates import utc_month

LEVELS = ["month", "neighbourhood", "room_type"]
#: Size of a sketch; at 1000, ranks are right to about 0.3% of the prices, also after merging.
SKETCH_SIZE = 1000


def add_batch(listings: DataFrame, path: str) -> None:
    """Adds the summaries of a batch of snapshot rows to those at ``path``."""
    prices = listings.select(
        utc_month("scraped_at").alias("month"), "neighbourhood", "room_type", parse_price("price").alias("price")
    ).where(is_finite("price"))
    summaries = prices.groupBy(*LEVELS).agg(
        F.count("*").alias("priced"), F.kll_sketch_agg_float("price", SKETCH_SIZE).alias("sketch")
    )
    summaries.write.mode("append").parquet(path)


def prices_by_level(spark: SparkSession, path: str) -> DataFrame:
    """``month, neighbourhood, room_type, priced, p50, p90`` of all eight levels, from stored summaries.

    A column is NULL where a row stands for all its values.
    """
    merged = spark.read.parquet(path).cube(*LEVELS).agg(
        F.sum("priced").alias("priced"), F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"), F.grouping_id().alias("level")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_float("sketch", F.lit(share)).cast("float")
    # Without any summary there is still a row for the whole table.
    return merged.where("priced > 0").select(*LEVELS, "priced", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
