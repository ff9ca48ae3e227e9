"""The history of each listing as periods of unchanged title, host and room type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.dates import utc_month
from listing_analytics.operators.snapshots import MONTH_SQL

HISTORY_SCHEMA = (
    "listing_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, scrapes BIGINT, name STRING, host_id BIGINT, room_type STRING"
)


def listing_history(listings: DataFrame) -> DataFrame:
    """One row per period in which a listing kept its name, host and room type.

    A listing was as the row says from ``valid_from`` until before ``valid_to``
    (NULL: still so); ``scrapes`` counts the scrapes that saw it so.  Each scrape
    counts once, in its latest correction, and late rows take their place by
    ``scraped_at``.  Repeats and corrections are reduced before the shuffle.
    """
    scrapes = listings.groupBy("listing_id", "scraped_at").agg(
        F.max(F.struct("ingested_at", "name", "room_type", "host_id")).alias("row")
    )
    listing = Window.partitionBy("listing_id")
    in_order = listing.orderBy("scraped_at")
    state = F.struct("row.name", "row.host_id", "row.room_type")
    placed = scrapes.select("listing_id", "scraped_at", state.alias("state")).select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.count("*").over(listing).alias("places"),
        F.lag("state").over(in_order).eqNullSafe(F.col("state")).alias("unchanged"),
    )
    next_place = F.coalesce(F.lead("place").over(in_order), F.col("places") + 1)
    return placed.where(~F.col("unchanged")).select(
        "listing_id",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(in_order).alias("valid_to"),
        (next_place - F.col("place")).alias("scrapes"),
        "state.name",
        "state.host_id",
        "state.room_type",
    )


# Reference SQL (DuckDB dialect) over listings.
LISTING_HISTORY_SQL = (
    "WITH s AS (SELECT listing_id, scraped_at, name, host_id, room_type FROM listings QUALIFY row_number() OVER "
    "(PARTITION BY listing_id, scraped_at ORDER BY ingested_at DESC, name DESC NULLS LAST, room_type DESC NULLS LAST, "
    "host_id DESC NULLS LAST) = 1), "
    "c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(host_id) OVER w "
    "IS NOT DISTINCT FROM host_id AND lag(room_type) OVER w IS NOT DISTINCT FROM room_type THEN 0 ELSE 1 END AS starts "
    "FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)), "
    "g AS (SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS period FROM c), "
    "p AS (SELECT listing_id, period, min(scraped_at) AS valid_from, count(*) AS scrapes, any_value(name) AS name, "
    "any_value(host_id) AS host_id, any_value(room_type) AS room_type FROM g GROUP BY listing_id, period) "
    "SELECT listing_id, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to, scrapes, "
    "name, host_id, room_type FROM p"
)


def listing_lifetimes(listings: DataFrame) -> DataFrame:
    """``year, age, at_risk, ended, surviving``: how long listings stay, by the year they appeared.

    Age counts the months from a listing's first to its last.  Those seen in the latest
    month may go on, so they count as at risk up to their age, but not as ended; those
    of the first month may be older and are left out.  ``surviving`` is the
    Kaplan-Meier share still present after that age.
    """
    number = lambda month: F.year(month) * 12 + F.month(month)
    lives = listings.groupBy("listing_id").agg(
        number(utc_month(F.min("scraped_at"))).alias("first"), number(utc_month(F.max("scraped_at"))).alias("last")
    )
    counts = lives.groupBy("first", "last").agg(F.count("*").alias("n"))  # one row for each pair of months
    whole = Window.partitionBy()
    counts = counts.withColumns({"start": F.min("first").over(whole), "end": F.max("last").over(whole)})
    by_age = counts.where("first > start").groupBy(
        F.floor((F.col("first") - 1) / 12).cast("int").alias("year"), (F.col("last") - F.col("first")).alias("age")
    ).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("last") < F.col("end"), F.col("n")).otherwise(0)).alias("ended"))
    ages = by_age.groupBy("year").agg(F.explode(F.sequence(F.lit(0), F.max("age"))).alias("age"))
    filled = ages.join(by_age, ["year", "age"], "left").fillna(0, ["n", "ended"])
    year = Window.partitionBy("year")
    at_risk = filled.withColumn("at_risk", F.sum("n").over(year.orderBy(F.desc("age"))))
    surviving = F.product(1 - F.col("ended") / F.col("at_risk")).over(year.orderBy("age"))
    return at_risk.select("year", "age", "at_risk", "ended", surviving.alias("surviving"))


LISTING_LIFETIMES_SQL = (
    "WITH m AS (SELECT listing_id, min(" + MONTH_SQL.format(x="scraped_at") + ") AS a, max(" + MONTH_SQL.format(x="scraped_at")
    + ") AS b FROM listings GROUP BY listing_id), "
    "l AS (SELECT CAST(year(a) AS INT) AS year, CAST(date_diff('month', a, b) AS INT) AS age, b < (SELECT max(b) FROM m) AS ended "
    "FROM m WHERE a > (SELECT min(a) FROM m)), "
    "y AS (SELECT year, CAST(unnest(range(max(age) + 1)) AS INT) AS age FROM l GROUP BY year), "
    "r AS (SELECT y.year, y.age, count(*) AS at_risk, CAST(count(*) FILTER (l.ended AND l.age = y.age) AS BIGINT) AS ended "
    "FROM y JOIN l ON l.year = y.year AND l.age >= y.age GROUP BY y.year, y.age) "
    "SELECT year, age, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY year ORDER BY age) AS surviving FROM r"
)
