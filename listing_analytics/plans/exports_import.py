"""One typed listing table from tab-separated and CSV export files.

Bad values become NULL and drop no record; lines that are no full record are
set aside with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import parse_coordinate, parse_date, parse_price
from listing_analytics.plans.quarantine import quarantine_bad_lines
from listing_analytics.session import write_mode
from listing_analytics.sources import csv, tsv

IMPORT_SCHEMA = (
    "source STRING, file_name STRING, record_no BIGINT, listing_id BIGINT, name STRING, host_id BIGINT, host_since DATE, "
    "host_location STRING, neighbourhood STRING, latitude DOUBLE, longitude DOUBLE, room_type STRING, price FLOAT"
)


def typed_records(records: DataFrame, source: str) -> DataFrame:
    """The imported columns of records whose fields are all text or typed already."""

    def text(name: str):
        return F.nullif(F.col(name), F.lit("")).alias(name)

    return records.select(
        F.lit(source).alias("source"),
        "file_name",
        F.col("record_no").cast("bigint").alias("record_no"),
        csv.parse_integer("id", "bigint").alias("listing_id"),
        text("name"),
        csv.parse_integer("host_id", "bigint").alias("host_id"),
        parse_date("host_since").alias("host_since"),
        text("host_location"),
        text("neighbourhood"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
        text("room_type"),
        parse_price("price").alias("price"),
    )


def import_exports(lines: DataFrame, files: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Writes the records of export lines and CSV files to ``out_dir/listings``
    and bad lines to ``out_dir/quarantine``; returns the records.

    ``record_no`` is a line's ``line_id`` or the number of a record in its CSV
    file.  Tab-separated exports have no coordinates.
    """
    spark = lines.sparkSession
    quarantine_bad_lines(lines, f"{out_dir}/quarantine", f"{out_dir}/lines", replace)
    no_coordinate = F.lit(None).cast("string")
    from_lines = spark.read.parquet(f"{out_dir}/lines").withColumnRenamed("line_id", "record_no")
    from_lines = from_lines.withColumns({"latitude": no_coordinate, "longitude": no_coordinate})
    records = typed_records(from_lines, "tsv").unionByName(typed_records(csv.ingest_listing_csv(files), "csv"))
    records.write.mode(write_mode(replace)).parquet(f"{out_dir}/listings")
    return spark.read.parquet(f"{out_dir}/listings")


def stage_export_folders(spark: SparkSession, out_dir: str, tsv_path: str | None = None, csv_path: str | None = None) -> str:
    """Stores folders of export files as the tables ``listing_lines`` and
    ``csv_files``, on which the jobs run; returns ``out_dir``, the folder to give them."""
    if tsv_path:
        tsv.read_export_lines(spark, tsv_path).write.parquet(f"{out_dir}/listing_lines.parquet")
    if csv_path:
        csv.read_csv_files(spark, csv_path).write.parquet(f"{out_dir}/csv_files.parquet")
    return out_dir
