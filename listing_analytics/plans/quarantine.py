"""Quarantine jobs: split input into good rows and rows set aside with a reason.

Bad input never fails a job.  The tagged input is persisted once and
written twice (quarantine and clean tables), so the source is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from listing_analytics.functions import tsv
from listing_analytics.functions.arrays import explode_present
from listing_analytics.operators.snapshots import failed_checks
from listing_analytics.session import write_mode
from listing_analytics.sources.tables import LISTING_COLUMNS

EXPORT_FIELD_NAMES = ["name", "id", "host_id", "neighbourhood", "host_since", "host_location", "room_type", "price"]


def line_reasons(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, reason, fields``; reason is NULL for a good line.

    One trailing carriage return is dropped first.  The first reason that
    applies wins: empty, header, too_few_fields (< 8), too_many_fields (> 8).
    """
    body = F.regexp_replace("line", "\r\\z", "")
    fields = tsv.split_fields(body)
    n = F.size(fields)
    reason = (
        F.when(body == "", F.lit("empty"))
        .when(tsv.is_header(tsv.field(fields, 0)), F.lit("header"))
        .when(n < tsv.EXPORT_FIELDS, F.lit("too_few_fields"))
        .when(n > tsv.EXPORT_FIELDS, F.lit("too_many_fields"))
    )
    return lines.select("line_id", "file_name", reason.alias("reason"), fields.alias("fields"))


def quarantine_bad_lines(lines: DataFrame, quarantine_path: str, clean_path: str, replace: bool = False) -> DataFrame:
    """Writes bad lines with their reason and good lines split into named
    fields; returns the quarantined rows.  Existing folders are replaced only
    when ``replace`` is set."""
    spark = lines.sparkSession
    tagged = line_reasons(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason").write.mode(
            write_mode(replace)
        ).parquet(quarantine_path)
        good = tagged.where(F.col("reason").isNull())
        good.select(
            "line_id", "file_name", *[F.col("fields")[i].alias(c) for i, c in enumerate(EXPORT_FIELD_NAMES)]
        ).write.mode(write_mode(replace)).parquet(clean_path)
    finally:
        tagged.unpersist()
    return spark.read.parquet(quarantine_path)


def quarantine_listing_rows(listings: DataFrame, quarantine_path: str, clean_path: str, replace: bool = False) -> DataFrame:
    """Writes failing snapshot rows with their checks (one row per failed
    check) and passes rows with no failed check on unchanged; returns
    ``listing_id, scraped_at, ingested_at, failed_check`` of the quarantine."""
    spark = listings.sparkSession
    tagged = listings.select(*LISTING_COLUMNS, failed_checks(listings).alias("checks")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        explode_present(tagged, F.col("checks"), "failed_check", *LISTING_COLUMNS).write.mode(
            write_mode(replace)
        ).parquet(quarantine_path)
        tagged.where(F.size("checks") == 0).select(*LISTING_COLUMNS).write.mode(write_mode(replace)).parquet(clean_path)
    finally:
        tagged.unpersist()
    return spark.read.parquet(quarantine_path).select("listing_id", "scraped_at", "ingested_at", "failed_check")


# Reference SQL (DuckDB dialect) for the quarantined export lines.
QUARANTINE_BAD_LINES_SQL = (
    "SELECT line_id, file_name, reason FROM (SELECT line_id, file_name, CASE WHEN body = '' THEN 'empty' "
    "WHEN split_part(body, chr(9), 1) = 'name' THEN 'header' "
    "WHEN len(string_split(body, chr(9))) < 8 THEN 'too_few_fields' "
    "WHEN len(string_split(body, chr(9))) > 8 THEN 'too_many_fields' END AS reason "
    "FROM (SELECT line_id, file_name, regexp_replace(line, '\\r$', '') AS body FROM listing_lines)) "
    "WHERE reason IS NOT NULL"
)
