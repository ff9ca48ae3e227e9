"""Round trips: export files written to disk read back as the tables hold them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.operators import text_counts
from listing_analytics.sources import csv as csv_source
from listing_analytics.sources import tables, tsv


def test_tsv_files_round_trip(spark, sf0001, scratch_dir):
    lines = tables.listing_lines(spark, sf0001).orderBy("line_id").collect()
    files = {}
    for r in lines:
        files.setdefault(os.path.basename(r["file_name"]), []).append(r["line"])
    for name, body in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write("\n".join(body) + "\n")
    read = tsv.read_export_lines(spark, scratch_dir)
    assert sorted(r["line"] for r in read.collect()) == sorted(r["line"] for r in lines)
    # Counting from files gives what counting from the table gives.
    from_files = text_counts.bigram_counts_split(read)
    from_table = text_counts.bigram_counts_split(tables.listing_lines(spark, sf0001))
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0


def test_csv_files_round_trip(spark, sf0001, scratch_dir):
    bodies = tables.csv_files(spark, sf0001).collect()
    for i, r in enumerate(bodies):
        with open(os.path.join(scratch_dir, f"export_{i:03d}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(r["body"])
    from_files = csv_source.ingest_listing_csv(csv_source.read_csv_files(spark, scratch_dir)).drop("file_name")
    from_table = csv_source.ingest_listing_csv(tables.csv_files(spark, sf0001)).drop("file_name")
    assert from_files.count() == from_table.count()
    assert from_files.exceptAll(from_table).count() == 0
    assert from_files.where(F.col("name").contains("\n")).count() == from_table.where(F.col("name").contains("\n")).count()


def test_spark_csv_reader_agrees_with_body_parser(spark, sf0001, scratch_dir):
    bodies = tables.csv_files(spark, sf0001).collect()
    for i, r in enumerate(bodies):
        with open(os.path.join(scratch_dir, f"export_{i:03d}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(r["body"])
    read = csv_source.read_listing_csv(spark, scratch_dir).drop("file_name")
    parsed = csv_source.ingest_listing_csv(tables.csv_files(spark, sf0001)).drop("file_name", "record_no")
    assert read.count() == parsed.count()
    assert read.exceptAll(parsed).count() == 0


def test_segmentation_runs_on_csv_exports(spark, sf0001, scratch_dir):
    from listing_analytics.plans import geo_segments

    for i, r in enumerate(tables.csv_files(spark, sf0001).collect()):
        with open(os.path.join(scratch_dir, f"export_{i:03d}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(r["body"])
    records = csv_source.read_listing_csv(spark, scratch_dir)
    published = geo_segments.run(records, f"{scratch_dir}/segments", k=3)
    result = spark.read.parquet(published.file(geo_segments.RESULT))
    assert result.columns == ["price", "lat", "lng", "prediction"]
    assert result.count() == records.where(
        F.col("latitude").try_cast("double").isNotNull() & F.col("longitude").try_cast("double").isNotNull()
        & ~F.isnan(F.col("latitude").try_cast("double")) & ~F.isnan(F.col("longitude").try_cast("double"))
    ).count()


ODD_CSV = {  # made-up files as other tools write them
    "carriage_return": 'id,name,price\n1,Old\rtown flat,$5.00\r\n2,b,$6.00\n',
    "index_column": ',id,name,price\n0,1,a,$5.00\n1,2,b,$6.00\n',
    "trailing_comma": 'id,name,price,\n1,a,$5.00,\n2,b,$6.00,\n',
    "repeated_name": 'id,name,price,name\n1,a,$5.00,x\n2,b,$6.00,y\n',
    "text_after_quote": 'id,name,price\n1,"Cosy, ""old""" flat,$5.00\n2,b,$6.00\n',
}


@pytest.mark.parametrize("kind", ODD_CSV)
def test_odd_csv_files_keep_their_columns(spark, kind):
    files = spark.createDataFrame([(kind, ODD_CSV[kind])], "file_name string, body string")
    rows = csv_source.ingest_listing_csv(files).orderBy("record_no").collect()
    first = {"carriage_return": "Old\rtown flat", "text_after_quote": 'Cosy, "old" flat'}.get(kind, "a")
    assert [(r["id"], r["name"], r["price"]) for r in rows] == [(1, first, "$5.00"), (2, "b", "$6.00")]


def test_segmentation_of_files_written_with_an_index(spark, scratch_dir):
    import pandas as pd

    frame = pd.DataFrame(
        {"id": range(40), "latitude": [45 + i % 4 for i in range(40)], "longitude": [i % 4 * 2 for i in range(40)], "price": "$10.00"}
    )
    files = spark.createDataFrame([("a.csv", frame.to_csv())], "file_name string, body string")
    files.write.parquet(f"{scratch_dir}/csv_files.parquet")
    found = jobs.segment_csv_exports(spark, scratch_dir, max_k=6, fallback_k=4).collect()
    assert sum(r["points"] for r in found) == 40 and {r["avg_price"] for r in found} == {10.0}
