"""Price comparisons, listing histories, imports and archives: hand-made rows and reference SQL."""

from __future__ import annotations

import csv as plain_csv
import datetime as dt
import glob
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from listing_analytics import jobs
from listing_analytics.__main__ import main
from listing_analytics.operators import estimates, history, snapshots, text_counts
from listing_analytics.plans import exports_import, snapshot_archive
from listing_analytics.sources import tables

SQL = [
    (jobs.host_location_vs_neighbourhood, snapshots.HOST_LOCATION_VS_NEIGHBOURHOOD_SQL),
    (jobs.title_collocations, text_counts.TITLE_COLLOCATIONS_SQL),
    (jobs.listing_history, history.LISTING_HISTORY_SQL),
    (jobs.listing_lifetimes, history.LISTING_LIFETIMES_SQL),
    (jobs.booked_nights_by_neighbourhood, estimates.BOOKED_NIGHTS_BY_NEIGHBOURHOOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", SQL, ids=[job.__name__ for job, _ in SQL])
def test_matches_sql(spark, data_root, job, sql, folder):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def snapshot_rows(spark, *rows):
    """Made-up snapshot rows: (listing_id, scraped month, name, price, latitude); the rest is the same for all."""
    full = [
        (i, dt.datetime(2023, month, 2), name, 7, None, "Caldmoor", "Old Town", lat, "0.0", "Private room", price, 2, 0,
         dt.datetime(2023, month, 3))
        for i, month, name, price, lat in rows
    ]
    return spark.createDataFrame(full, tables.LISTINGS_SCHEMA)


def test_index_reads_the_listings_once(spark, sf0001):
    plan = jobs.price_index_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_returning_title_starts_a_new_period(spark):
    rows = snapshot_rows(spark, *[(1, m, name, "$1", "1") for m, name in enumerate([None, None, "b", None], start=1)])
    got = history.listing_history(rows.union(rows)).orderBy("valid_from").select("name", "scrapes", F.month("valid_to"))
    assert [tuple(r) for r in got.collect()] == [(None, 2, 3), ("b", 1, 4), (None, 1, None)]


def test_lift_of_word_pairs(spark):
    # Made-up titles: a b three times, a c and d b once.
    lines = [(i, "f", title) for i, title in enumerate(["a b", "A-b", "a b", "a c", "d b"])]
    got = text_counts.title_collocations(spark.createDataFrame(lines, "line_id bigint, file_name string, line string"))
    pair = got.where("bigram = 'a b'").first()
    assert (pair["count"], pair["expected"], pair["lift"]) == (3, pytest.approx(3.2), pytest.approx(0.9375))


def test_archive_holds_every_row_once_however_it_is_cut(spark, sf0001, scratch_dir):
    rows = tables.listings(spark, sf0001)
    middle = rows.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    early, late = rows.where(F.col("ingested_at") <= middle), rows.where(F.col("ingested_at") > middle)
    path = f"{scratch_dir}/archive"
    snapshot_archive.add_batch(early, path)
    files = set(snapshot_archive.read_archive(spark, path).inputFiles())
    # Loading a batch again, alone or with others, adds only what is missing.
    summary = snapshot_archive.add_batches(spark, path, [early, late.limit(50), late, rows])
    archived = snapshot_archive.read_archive(spark, path)
    assert files <= set(archived.inputFiles())
    expected = snapshots.dedupe_exact_rows(rows)
    assert archived.count() == expected.count() == summary.agg(F.sum("rows")).first()[0]
    assert expected.exceptAll(archived.drop("month")).isEmpty()
    assert archived.where(F.col("month") != F.trunc(F.to_date("scraped_at"), "month")).isEmpty()


def test_later_batches_are_not_compared_with_what_was_ingested_before(spark, sf0001, scratch_dir):
    rows = tables.listings(spark, sf0001)
    middle = rows.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    snapshot_archive.add_batch(rows.where(F.col("ingested_at") <= middle), f"{scratch_dir}/archive")
    archive = snapshot_archive.read_archive(spark, f"{scratch_dir}/archive")
    dated = rows.withColumn("month", F.trunc(F.to_date("scraped_at"), "month"))
    assert snapshot_archive.rows_to_compare(archive, dated.where(F.col("ingested_at") > middle)).isEmpty()
    assert snapshot_archive.rows_to_compare(archive, dated).count() == archive.count()


def test_archive_files_tell_when_their_rows_were_ingested(spark, scratch_dir):
    setting = spark.conf.get(snapshot_archive.TIMESTAMP_TYPE_CONF)
    rows = snapshot_rows(spark, (1, 1, "a", "$1", "1"), (2, 1, None, None, None), (2, 1, None, None, None))
    rows = rows.union(rows.limit(1).withColumn("ingested_at", F.lit(None).cast("timestamp")))
    snapshot_archive.add_batches(spark, f"{scratch_dir}/archive", [rows.where("ingested_at IS NOT NULL"), rows])
    assert snapshot_archive.read_archive(spark, f"{scratch_dir}/archive").count() == 3
    assert spark.conf.get(snapshot_archive.TIMESTAMP_TYPE_CONF) == setting
    ends = set()
    for file in glob.glob(f"{scratch_dir}/archive/month=*/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        found = columns["ingested_at"]
        ends.add((found.min, found.max) if found and found.has_min_max else found and found.null_count)
    day = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)
    assert (day, day) in ends and ends <= {(day, day), 1}


def test_import_keeps_every_record(spark, sf0001):
    got = jobs.import_export_files(spark, sf0001)
    bad = jobs.quarantine_bad_lines(spark, sf0001).count()
    records = jobs.ingest_listing_csv(spark, sf0001).count()
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts == {"tsv": tables.listing_lines(spark, sf0001).count() - bad, "csv": records}
    assert spark.table("imported_listings").count() == got.count()


def test_import_types_values(spark, scratch_dir):
    # Made-up export records with good and bad values.
    line = "\t".join([" Flat ", "12", "x", "", "2020-01-02", "Caldmoor", "Private room", "$1,200.00\r"])
    lines = spark.createDataFrame([(5, "t", line), (6, "t", "frag")], "line_id bigint, file_name string, line string")
    out = io.StringIO()
    plain_csv.writer(out).writerows([["id", "name", "latitude", "price"], ["7", 'Flat 6"', " 1.5", "free"]])
    files = spark.createDataFrame([("c", out.getvalue())], "file_name string, body string")
    tsv_row, csv_row = exports_import.import_exports(lines, files, f"{scratch_dir}/out").orderBy(F.desc("source")).collect()
    assert tuple(tsv_row)[2:] == (
        5, 12, " Flat ", None, dt.date(2020, 1, 2), "Caldmoor", None, None, None, "Private room", 1200.0
    )
    assert tuple(csv_row)[2:] == (1, 7, 'Flat 6"', None, None, None, None, 1.5, None, None, None)
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").first()["reason"] == "too_few_fields"


def test_segments_of_csv_exports(spark, sf0001):
    clusters = jobs.segment_csv_exports(spark, sf0001, max_k=6, fallback_k=3).orderBy("prediction").collect()
    assert [c["prediction"] for c in clusters] == list(range(len(clusters)))
    assert sum(c["points"] for c in clusters) == spark.table("csv_cluster_points").count() > 0
    with pytest.raises(ValueError, match="at least 2"):
        jobs.segment_csv_exports(spark, sf0001, min_k=1)


def test_suggested_prices_beat_the_median(spark, sf001):
    got = jobs.suggest_prices(spark, sf001)
    assert got.count() == jobs.ingest_listing_csv(spark, sf001).count()
    assert got.where("suggested_price IS NULL OR NOT suggested_price > 0 OR suggested_price = double('inf')").isEmpty()
    median = jobs.normalize_prices(spark, sf001).join(tables.listings(spark, sf001), "price").where(
        "price_value > 0").select(F.median("price_value")).first()[0]
    errors = got.where("price > 0").select(
        F.avg(F.abs(F.ln("suggested_price") - F.ln("price"))), F.avg(F.abs(F.ln(F.lit(median)) - F.ln("price")))
    ).first()
    assert errors[0] <= 0.9 * errors[1], errors


def test_command_line_runs_on_export_files(spark, scratch_dir):
    # Made-up export lines.
    lines = ["\t".join(["Sunny flat", "1", "2", "Old Town", "2020-01-01", "Caldmoor", "Private room", "$5"])] * 3
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch_dir}/tsv")
    assert main(["build_summary_tables", "--tsv", f"{scratch_dir}/tsv", "--out", f"{scratch_dir}/counts"]) == 0
    assert {r["row_count"] for r in spark.read.parquet(f"{scratch_dir}/counts").collect()} == {1, 2, 3}
