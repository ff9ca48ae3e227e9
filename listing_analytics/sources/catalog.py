"""Catalog tables over published files.

Tables are declared with an explicit LOCATION, so the data lives in the
shared output folder (not a machine-local warehouse) and dropping or
re-declaring a table never deletes data.  Works with Spark's built-in catalog;
no Hive metastore is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Options of the tab-delimited summary tables: one tab between fields, no
# quoting or escaping, \N for NULL, spaces kept.
DELIMITED_OPTIONS = {
    "sep": "\t",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "lineSep": "\n",
}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_parquet_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """(Re)declare ``name`` over existing Parquet, columns picked by name."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({schema}) USING parquet LOCATION {_sql_string(location)}")


def create_delimited_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """Declare a typed, tab-delimited text table stored at ``location``."""
    opts = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in DELIMITED_OPTIONS.items())
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({schema}) USING csv OPTIONS ({opts}) LOCATION {_sql_string(location)}"
    )


def register_text_table(spark: SparkSession, name: str, location: str) -> None:
    """(Re)declare ``name`` over a folder of text files, one ``value`` a line."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} (value STRING) USING text LOCATION {_sql_string(location)}")


def preview_table(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look."""
    return spark.table(name).limit(n)
