"""An archive of every scraped row, stored by scrape month.

A batch only adds files: its rows that the archive lacks go to the months they
were scraped in.  What is there is never rewritten, and loading a batch again,
whole or after a stop half way, adds just what is missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.dates import utc_month
from listing_analytics.sources.tables import LISTING_COLUMNS, LISTINGS_SCHEMA

ARCHIVE_SCHEMA = f"month date, {LISTINGS_SCHEMA}"
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived rows with their ``month``; a filter on it reads those months only.

    An archive that does not exist yet is created without rows."""
    empty = spark.createDataFrame([], ARCHIVE_SCHEMA)
    empty.write.mode("ignore").partitionBy("month").parquet(path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("month", *LISTING_COLUMNS)


def rows_to_compare(archive: DataFrame, rows: DataFrame) -> DataFrame:
    """The archived rows that can equal one of ``rows``: of their months, and ingested no earlier
    than the first and no later than the last of them."""
    at = F.unix_micros("ingested_at")
    found = rows.agg(F.collect_set("month").alias("months"), F.min(at).alias("first"), F.max(at).alias("last")).first()
    first, last = (F.timestamp_micros(F.lit(found[end]).cast("long")) for end in ("first", "last"))
    return archive.where(F.col("month").isNull() | F.col("month").isin(found["months"])).where(
        F.col("ingested_at").isNull() | F.col("ingested_at").between(first, last)
    )


def add_batch(batch: DataFrame, path: str) -> None:
    """Adds the rows of a batch that the archive at ``path`` does not hold yet.

    Rows are compared over all their columns (NULL equals NULL).

    Spark's default timestamps in Parquet have no lowest and highest value in the files.
    The archive's have, so a later batch skips what was ingested at other times unread.
    """
    spark = batch.sparkSession
    rows = batch.select(utc_month("scraped_at").alias("month"), *LISTING_COLUMNS)
    missing = rows.subtract(rows_to_compare(read_archive(spark, path), rows))
    before = spark.conf.get(TIMESTAMP_TYPE_CONF)
    spark.conf.set(TIMESTAMP_TYPE_CONF, "TIMESTAMP_MICROS")
    try:
        missing.write.mode("append").partitionBy("month").parquet(path)
    finally:
        spark.conf.set(TIMESTAMP_TYPE_CONF, before)


def add_batches(spark: SparkSession, path: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Adds batches in turn; returns ``month_summary`` of the archive."""
    for batch in batches:
        add_batch(batch, path)
    return month_summary(read_archive(spark, path))


def month_summary(archive: DataFrame) -> DataFrame:
    """``month, rows, listings, last_ingested_at`` of each archived month."""
    return archive.groupBy("month").agg(
        F.count("*").alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
