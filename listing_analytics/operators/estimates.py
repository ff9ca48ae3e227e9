"""Estimates with stated error bounds, for quick looks at large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary of ``percentile_approx``; both merge partial
sketches per task, so memory per group stays fixed however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import text
from listing_analytics.functions.arrays import explode_present
from listing_analytics.functions.cleaning import is_finite, parse_price
from listing_analytics.functions.dates import MICROS_PER_DAY, utc_month
from listing_analytics.operators.ranking import top_k
from listing_analytics.operators.snapshots import MONTH_SQL, PRICE_SQL

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% bound sits five standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct_locations(listings: DataFrame) -> DataFrame:
    """``estimate``: distinct non-empty host locations (exact text)."""
    located = listings.where(F.length("host_location") > 0)
    return located.agg(F.approx_count_distinct("host_location", DISTINCT_RSD).alias("estimate"))


def approx_distinct_hosts(listings: DataFrame) -> DataFrame:
    """``neighbourhood, rows, est_hosts``: exact rows, estimated distinct hosts."""
    return listings.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("host_id", DISTINCT_RSD).alias("est_hosts"),
    )


def approx_price_quantiles(listings: DataFrame) -> DataFrame:
    """``neighbourhood, priced, p50, p90`` of the parsed nightly prices."""
    priced = listings.select("neighbourhood", parse_price("price").alias("p"))
    q = F.percentile_approx("p", [0.5, 0.9], QUANTILE_ACCURACY)
    return priced.groupBy("neighbourhood").agg(F.count("p").alias("priced"), q.alias("q")).select(
        "neighbourhood", "priced", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90")
    )


def approx_top_unigrams(listings: DataFrame, k: int = 15) -> DataFrame:
    """``unigram, est_count``: the ``k`` most frequent split-mode title words.

    Word counts are aggregated per task before the shuffle, which already
    bounds the shuffled data by the vocabulary of each task; the counts are
    therefore exact, which is within any count-error bound.
    """
    words = explode_present(listings, text.split_tokens("name"), "unigram")
    counts = words.groupBy("unigram").agg(F.count(F.lit(1)).alias("est_count"))
    return top_k(counts, k, [F.desc("est_count"), F.asc("unigram")])


def minimum_nights_by_room_type(listings: DataFrame, long_stay: int = 28) -> DataFrame:
    """``neighbourhood, room_type, rows, known, p50_nights, p90_nights,
    long_stay_share``: how long a stay each kind of listing asks for.

    ``known`` counts rows with a minimum stay; the quantiles (approximate,
    rank error 1/accuracy) and the share of stays of ``long_stay`` nights or
    more are over those rows, NULL when none is known.
    """
    nights = F.col("minimum_nights")
    q = F.percentile_approx(nights, [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = listings.groupBy("neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(nights).alias("known"),
        q.alias("q"),
        F.count(F.when(nights >= long_stay, 1)).alias("long"),
    )
    return grouped.select(
        "neighbourhood", "room_type", "rows", "known",
        F.col("q")[0].alias("p50_nights"), F.col("q")[1].alias("p90_nights"),
        F.try_divide(F.col("long"), F.col("known").cast("double")).alias("long_stay_share"),
    )


def title_terms_by_price_band(listings: DataFrame, k: int = 10) -> DataFrame:
    """``band, rank, unigram, count``: the ``k`` most frequent split-mode title
    words in each price quartile (band 1 cheapest, 4 dearest).

    The three cut points are approximate quantiles of all parsed prices, one
    small aggregate whose three numbers reach the driver; rows without a price
    are left out.  Per band, a partial group limit keeps the shuffle small.
    """
    priced = listings.select(parse_price("price").alias("p"), text.split_tokens("name").alias("tokens")).where(
        F.col("p").isNotNull()
    )
    cuts = priced.agg(F.percentile_approx("p", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("c")).first()["c"]
    if cuts is None:
        return listings.sparkSession.createDataFrame([], "band int, rank int, unigram string, count bigint")
    band = F.when(F.col("p") <= cuts[0], 1).when(F.col("p") <= cuts[1], 2).when(F.col("p") <= cuts[2], 3).otherwise(4)
    words = explode_present(priced.select(band.alias("band"), "tokens"), F.col("tokens"), "unigram", "band")
    counts = words.groupBy("band", "unigram").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("band").orderBy(F.desc("count"), F.asc("unigram"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("band").cast("int"), F.col("rank").cast("int"), "unigram", "count")


def booked_nights_by_neighbourhood(listings: DataFrame, review_rate: float = 0.5, stay: int = 3) -> DataFrame:
    """``neighbourhood, month, listings, nights, income``: bookings estimated from growing review counts.

    Each scrape of a listing counts once, in its latest correction.  A share
    ``review_rate`` of guests leaves a review, and each stays ``stay`` nights or the
    minimum, if longer; nights can't outnumber the days since the scrape before.
    """
    scrapes = listings.groupBy("listing_id", "scraped_at").agg(
        F.max(F.struct("ingested_at", "number_of_reviews", "minimum_nights", "price", "neighbourhood")).alias("state")
    )
    in_order = Window.partitionBy("listing_id").orderBy("scraped_at")
    followed = scrapes.select(
        "*", F.lag("scraped_at").over(in_order).alias("since"), F.lag("state.number_of_reviews").over(in_order).alias("reviews")
    ).where(F.col("since").isNotNull())
    new_reviews = F.greatest(F.col("state.number_of_reviews") - F.col("reviews"), F.lit(0))
    days = (F.unix_micros("scraped_at") - F.unix_micros("since")) / F.lit(float(MICROS_PER_DAY))
    nights = F.least(new_reviews / F.lit(review_rate) * F.greatest(F.lit(stay), F.col("state.minimum_nights")), days)
    price = parse_price("state.price")
    estimated = followed.select(
        "listing_id", "state.neighbourhood", utc_month("scraped_at").alias("month"), nights.alias("nights"),
        F.when(is_finite(price), price.cast("double")).otherwise(0.0).alias("price"),
    )
    # A listing can be scraped twice in a month, so its months are put together first.
    by_listing = estimated.groupBy("neighbourhood", "month", "listing_id").agg(
        F.sum("nights").alias("nights"), F.sum(F.col("nights") * F.col("price")).alias("income")
    )
    return by_listing.groupBy("neighbourhood", "month").agg(
        F.count("*").alias("listings"), F.sum("nights").alias("nights"), F.sum("income").alias("income")
    )


BOOKED_NIGHTS_BY_NEIGHBOURHOOD_SQL = (
    "WITH s AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY ingested_at DESC, "
    "number_of_reviews DESC, minimum_nights DESC NULLS LAST, price DESC NULLS LAST, neighbourhood DESC) = 1), "
    "f AS (SELECT *, lag(scraped_at) OVER w AS since, lag(number_of_reviews) OVER w AS reviews FROM s "
    "WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)), "
    "n AS (SELECT listing_id, neighbourhood, " + MONTH_SQL.format(x="scraped_at") + " AS month, "
    "least(greatest(number_of_reviews - reviews, 0) / 0.5 * greatest(3, coalesce(minimum_nights, 3)), "
    "(epoch_us(scraped_at) - epoch_us(since)) / 86400000000.0) AS nights, " + PRICE_SQL.format(x="price") + " AS price "
    "FROM f WHERE since IS NOT NULL) "
    "SELECT neighbourhood, month, count(DISTINCT listing_id) AS listings, sum(nights) AS nights, "
    "sum(nights * CASE WHEN isfinite(price) THEN CAST(price AS DOUBLE) ELSE 0 END) AS income FROM n GROUP BY ALL"
)
