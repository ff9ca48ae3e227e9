"""CSV parsing, published tables, exports, reports and quarantines."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.operators import export_lines, snapshots, text_counts
from listing_analytics.plans import quarantine, reports, summary_tables
from listing_analytics.sources import csv as csv_source
from listing_analytics.sources import tables

CSV_HEADER = "id,name,host_id,host_since,host_location,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews"
# A made-up export: quoted comma, quoted line break, doubled quotes, CRLF ends,
# an empty field, a non-integer id and a byte-order mark.
CSV_BODY = (
    "\ufeff" + CSV_HEADER + "\r\n"
    '1,"Flat, Soho",7,2012-01-01,"London, UK",Soho,51.51,-0.13,Entire home/apt,"$1,250.00",2,3\r\n'
    '2,"Top\r\nfloor",7,,London,Soho,51.52,-0.12,Private room,$85.00,,4\r\n'
    '3x,"The ""Nest"", Bow",8, 2013-02-02 ,Bow,Bow,51.53,-0.02,Private room,$60.00,1,5'
)


def brute_force_records(body: str):
    rows = list(csv.reader(io.StringIO(body.lstrip("\ufeff"), newline="")))
    return [tuple(v if v != "" else None for v in r) for r in rows[1:] if r]


def test_csv_records_match_python_csv(spark):
    files = spark.createDataFrame([("a.csv", CSV_BODY)], "file_name string, body string")
    got = csv_source.ingest_listing_csv(files).orderBy("record_no").collect()
    expected = brute_force_records(CSV_BODY)
    assert [r["record_no"] for r in got] == [1, 2, 3]
    for row, exp in zip(got, expected):
        text_cols = [row[c] for c in csv_source.EXPORT_COLUMNS]
        for i, c in enumerate(csv_source.EXPORT_COLUMNS):
            if c in csv_source.INTEGER_COLUMNS:
                assert text_cols[i] == (int(exp[i]) if exp[i] and exp[i].isdigit() else None)
            else:
                assert text_cols[i] == exp[i]
    assert got[1]["name"] == "Top\r\nfloor"
    assert got[2]["id"] is None and got[2]["host_since"] == " 2013-02-02 "


def test_csv_table_matches_python_csv(spark, sf001):
    got = {(r["file_name"], r["record_no"]): r for r in jobs.ingest_listing_csv(spark, sf001).collect()}
    n = 0
    for f in tables.csv_files(spark, sf001).collect():
        for i, exp in enumerate(brute_force_records(f["body"]), 1):
            row = got[(f["file_name"], i)]
            assert row["name"] == exp[1] and row["price"] == exp[9] and row["latitude"] == exp[6]
            n += 1
    assert n == len(got)


def test_line_mode_cuts_quoted_line_breaks(spark):
    files = spark.createDataFrame([("a.csv", CSV_BODY)], "file_name string, body string")
    assert csv_source.ingest_listing_csv_line_mode(files).count() == 4


def test_summary_tables_equal_operators(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_summary_tables(spark, sf0001).collect()}
    lines = tables.listing_lines(spark, sf0001)
    assert spark.table("unigram").exceptAll(text_counts.unigram_counts(lines)).count() == 0
    assert spark.table("bigram").exceptAll(text_counts.bigram_counts_split(lines)).count() == 0
    assert spark.table("host_location").exceptAll(export_lines.location_counts(lines)).count() == 0
    typed = export_lines.type_dates(export_lines.location_since_pairs(lines)).drop("line_id")
    assert spark.table("host_loc_since").exceptAll(typed).count() == 0
    assert counts["host_location"] == export_lines.distinct_locations(lines).first()[0]
    assert counts["host_loc_since"] == export_lines.location_since_pairs(lines).count()
    again = {r["table_name"]: r["row_count"] for r in jobs.build_summary_tables(spark, sf0001).collect()}
    assert again == counts


def test_exports_sorted_and_loaded_twice(spark, sf0001, scratch_dir):
    lines = tables.listing_lines(spark, sf0001)
    out = f"{scratch_dir}/exports"
    exported = summary_tables.export_key_value_files(lines, out)
    for folder in summary_tables.EXPORT_FOLDERS:
        keys = [r["value"].split("\t", 1)[0] for r in spark.read.option("lineSep", "\n").text(f"{out}/{folder}").collect()]
        assert keys == sorted(keys, key=lambda s: [ord(ch) for ch in s])
    assert exported.where(F.col("folder") == "unigram").count() == text_counts.unigram_counts(lines).count()
    try:
        summary_tables.export_key_value_files(lines, out)
        raise AssertionError("writing into an existing folder must fail")
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)
    once = {r["table_name"]: r["row_count"] for r in summary_tables.load(spark, out, f"{scratch_dir}/t").collect()}
    for folder in summary_tables.EXPORT_FOLDERS:
        table = summary_tables.TABLE_OF_FOLDER[folder]
        summary_tables.load_into_table(spark, f"{out}/{folder}", table, f"{scratch_dir}/t/{table}",
                                       date_value=(table == "host_loc_since"))
        assert spark.table(table).count() == 2 * once[table]
    assert spark.read.text(f"{out}/unigram").count() > 0


def test_ranked_report(spark, sf0001, scratch_dir):
    src = tables.listings(spark, sf0001)
    out = f"{scratch_dir}/report"
    lines = reports.bigram_text_report(src, out).orderBy("rank").collect()
    counts = text_counts.bigram_counts_strip(src)
    assert len(lines) == counts.count()
    assert [r["rank"] for r in lines] == list(range(1, len(lines) + 1))
    expected = counts.orderBy(F.desc("count"), F.asc("bigram")).collect()
    assert [r["line"] for r in lines] == [f"('{e['bigram']}', {e['count']})" for e in expected]
    parts = spark.read.text(out).withColumn("f", F.col("_metadata.file_name")).collect()
    by_file = {}
    for r in parts:
        by_file.setdefault(r["f"], []).append(r["value"])
    # Rows of each part file keep their order; part files in name order give the ranking.
    written = [v for f in sorted(by_file) for v in by_file[f]]
    assert written == [r["line"] for r in lines]
    assert sum(int(v.rsplit(", ", 1)[1][:-1]) for v in written) == counts.agg(F.sum("count")).first()[0]


def test_line_quarantine(spark, sf0001, scratch_dir):
    lines = tables.listing_lines(spark, sf0001)
    bad = quarantine.quarantine_bad_lines(lines, f"{scratch_dir}/q", f"{scratch_dir}/c")
    good = spark.read.parquet(f"{scratch_dir}/c")
    assert bad.count() + good.count() == lines.count()
    firsts = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    assert firsts.join(bad.where(F.col("reason") == "header"), ["file_name", "line_id"]).count() == firsts.count()


def test_row_quarantine(spark, sf0001, scratch_dir):
    src = tables.listings(spark, sf0001)
    bad = quarantine.quarantine_listing_rows(src, f"{scratch_dir}/q", f"{scratch_dir}/c")
    clean = spark.read.parquet(f"{scratch_dir}/c")
    failing = src.where(F.size(snapshots.failed_checks(src)) > 0)
    # Clean rows pass on unchanged, and clean plus failing rows are all rows.
    assert clean.exceptAll(src).count() == 0
    assert clean.count() + failing.count() == src.count()
    assert bad.count() == snapshots.validate_listing_rows(src).count()
