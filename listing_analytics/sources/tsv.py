"""Tab-separated export lines: reading and positional splitting.

Lines are read with the text source, never the CSV reader: with default CSV
quoting one unmatched leading quote would swallow the rest of the line, and
the CSV reader turns an empty first field into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions import tsv


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of tab-separated export files on any Hadoop file system.

    Returns ``line_id, file_name, line``.  ``line_id`` increases with the line
    order inside each file (it is unique, not dense); Windows line ends keep
    their carriage return, as a line reader sees it.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def ingest_listing_tsv(lines: DataFrame) -> DataFrame:
    """Positional fields f0..f7 of every line; never fails, never filters.

    ``n_fields`` counts all fields, empty ones included; positions a line
    lacks are NULL and fields after the eighth are not returned.
    """
    fields = tsv.split_fields("line")
    return lines.select(
        "line_id",
        "file_name",
        F.size(fields).cast("int").alias("n_fields"),
        *[tsv.field(fields, i).alias(f"f{i}") for i in range(tsv.EXPORT_FIELDS)],
    )


# Reference SQL (DuckDB dialect) over listing_lines.
INGEST_LISTING_TSV_SQL = (
    "SELECT line_id, file_name, CAST(len(fs) AS INTEGER) AS n_fields, "
    + ", ".join(f"fs[{i + 1}] AS f{i}" for i in range(tsv.EXPORT_FIELDS))
    + " FROM (SELECT line_id, file_name, string_split(line, chr(9)) AS fs FROM listing_lines)"
)
