"""Hand-made inputs for coordinates, CSV records, plans and reopened tables."""

from __future__ import annotations

import csv as python_csv
import io

import pytest
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import parse_coordinate
from listing_analytics.operators import export_lines
from listing_analytics.plans import snapshot_merge, summary_tables
from listing_analytics.sources import csv, tables


@pytest.mark.parametrize("text, value", [
    ("\t51.5", 51.5), ("51.5\r\n", 51.5), ("\u00a0-0.1\u2003", -0.1), (" 7 ", 7.0), ("5 1", None), ("\t", None),
])
def test_coordinates_lose_any_white_space_at_the_ends(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_coordinate("t")).first()[0] == value


# Made-up records: an empty first field, a bare quote, a quoted line break and another column order.
BODY = (
    'name,id,host_id,host_since,host_location,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews\n'
    ',12,3,2020-01-01,"A, B",North,51.5,-0.1,Private room,"$1,250.00",2,0\n'
    'Flat 6" wide,13,3,2020-01-01,C,North,51.5,-0.1,Private room,$85.00,2,0\n'
    '"Two\nlines and ""quotes""",14,3,,C,North,51.5,-0.1,Private room,$85.00,2,7\n'
)


def test_csv_records_match_the_csv_module(spark):
    files = spark.createDataFrame([("a.csv", BODY)], "file_name string, body string")
    got = [r.asDict() for r in csv.ingest_listing_csv(files).orderBy("record_no").collect()]
    expected = list(python_csv.DictReader(io.StringIO(BODY)))
    assert len(got) == len(expected) == 3
    for ours, theirs in zip(got, expected):
        assert {c: "" if ours[c] is None else str(ours[c]) for c in csv.EXPORT_COLUMNS} == theirs


def test_line_filter_has_no_exchange(spark, sf0001):
    plan = export_lines.drop_header_rows(tables.listing_lines(spark, sf0001))._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_reopened_table_keeps_every_row(spark, scratch_dir):
    rows = spark.range(1000).select(
        F.col("id").alias("listing_id"), F.timestamp_seconds("id").alias("scraped_at"), F.timestamp_seconds("id").alias("ingested_at"),
        F.lit("n").alias("name"), F.col("id").alias("host_id"), F.lit("$1").alias("price"), F.lit(1).alias("number_of_reviews"),
    )
    target = f"{scratch_dir}/state"
    snapshot_merge.merge_batches(spark, target, [(1, rows)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for table in spark.catalog.listTables():
        if table.name.startswith("versioned_"):
            spark.sql(f"DROP TABLE {table.name}")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        merged = snapshot_merge.merge_batches(spark, target, [(2, rows.where("listing_id < 10"))])
        assert merged.groupBy("listing_id").count().count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_pair_export_spreads_the_hot_location(spark, sf001, scratch_dir):
    summary_tables.export_key_value_files(tables.listing_lines(spark, sf001), scratch_dir + "/out")
    lines = spark.read.text(f"{scratch_dir}/out/hostsincelocationpair").withColumn("file", F.col("_metadata.file_name"))
    sizes = [r["count"] for r in lines.groupBy("file").count().collect()]
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)
    keys = [r["value"].split("\t")[0] for r in lines.orderBy("file").select("value").collect()]
    assert len(keys) == sum(sizes)
