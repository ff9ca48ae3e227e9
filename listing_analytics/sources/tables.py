"""Readers for the three listing tables stored as Parquet.

* ``listings``: one row per listing per monthly scrape (snapshots).
* ``listing_lines``: raw lines of the tab-separated exports.
* ``csv_files``: whole CSV export files, one row per file.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_COLUMNS = [
    "listing_id", "scraped_at", "name", "host_id", "host_since", "host_location",
    "neighbourhood", "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "ingested_at",
]
LISTINGS_SCHEMA = (
    "listing_id bigint, scraped_at timestamp, name string, host_id bigint, host_since string, "
    "host_location string, neighbourhood string, latitude string, longitude string, room_type string, "
    "price string, minimum_nights int, number_of_reviews int, ingested_at timestamp"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings").select(*LISTING_COLUMNS)


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_lines").select("line_id", "file_name", "line")


def csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_files").select("file_name", "body")
