"""Current listings stored by place, so that a map search reads few files.

Rows are laid out along a curve that visits the squares of a grid so that near ones
mostly follow each other.  A file then covers a small part of the map, and an index of
the part that each file covers tells which files a search needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.curves import curve_position
from listing_analytics.operators.places import last_places

#: The grid has 2 to this power squares along each side of the world.
GRID_BITS = 24
ROWS_PER_FILE = 1_000_000
#: So many files at least, so that a search passes over most of a small table too.
LEAST_FILES = 64


def write_map(listings: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes each listing's last place, price and room type to the new folder ``path``."""
    spark = listings.sparkSession
    placed = last_places(listings).select("listing_id", "lat", "lng", "room_type", "price")
    placed.write.parquet(f"{path}/unordered")
    placed = spark.read.parquet(f"{path}/unordered")
    files = max(LEAST_FILES, -(-placed.count() // rows_per_file))
    position = curve_position([(F.col("lng") + 180) / 360, (F.col("lat") + 90) / 180], GRID_BITS)
    ordered = placed.withColumn("position", position).repartitionByRange(files, "position").sortWithinPartitions("position")
    ordered.drop("position").write.parquet(f"{path}/listings")
    covered = spark.read.parquet(f"{path}/listings").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lng").alias("west"), F.max("lng").alias("east")
    )
    covered.write.parquet(f"{path}/index")


def files_in_box(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> list[str]:
    """The files that can hold a listing in the box."""
    index = spark.read.parquet(f"{path}/index")
    found = index.where((F.col("north") >= south) & (F.col("south") <= north) & (F.col("east") >= west) & (F.col("west") <= east))
    return sorted(row["file"] for row in found.select("file").collect())


def listings_in_box(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """``listing_id, lat, lng, room_type, price`` of the stored listings in the box, edges included."""
    schema = "listing_id bigint, lat double, lng double, room_type string, price float"
    files = files_in_box(spark, path, south, north, west, east)
    stored = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return stored.where(F.col("lat").between(south, north) & F.col("lng").between(west, east))
