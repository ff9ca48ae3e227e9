"""Export-line filters and host summaries: hand-made lines and reference SQL."""

from __future__ import annotations

import datetime

import pytest

from conftest import assert_matches_sql
from listing_analytics import jobs
from listing_analytics.operators import export_lines as ops
from listing_analytics.sources.tsv import ingest_listing_tsv

# Made-up seven-field export lines: name, three unused fields, host_since,
# host_location, one more; plus malformed lines as a broken export would hold.
HOST_ROWS = [
    ("name", "host_since", "host_location"),
    ("Cosy flat", "2012-03-01", "London, UK"),
    ("Cosy flat in Soho", "2010-07-15", "London, UK"),
    ('"Big room', "2015-01-20", "london, uk"),
    ("Studio", "", "Paris, France"),
    ("Loft", "2011-05-05", ""),
    ("name", "2009-01-01", "Rome, Italy"),
    ("Cosy flat", "2012-03-01", "London, UK"),
    ("Boat", "not-a-date", "Leeds"),
    ("", "2013-09-09", "Paris, France"),
]
MALFORMED = ["", "frag", "a\tb\tc", "a\tx\tx\tx\t2012-03-01\t", "\t\t"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "f.tsv", "\t".join([n, "x", "x", "x", s, loc, "x"])) for i, (n, s, loc) in enumerate(HOST_ROWS)]
    rows += [(100 + i, "f.tsv", line) for i, line in enumerate(MALFORMED)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


def test_location_counts(lines):
    got = {r["location"]: r["count"] for r in ops.location_counts(lines).collect()}
    assert got == {"London, UK": 3, "Paris, France": 2, "Leeds": 1, "london, uk": 1}
    assert ops.distinct_locations(lines).first()[0] == 4


def test_pairs_and_dates(lines):
    assert ops.location_since_pairs(lines).count() == 6
    got = [tuple(r) for r in ops.oldest_locations(lines).collect()]
    assert got == [
        ("Leeds", None),
        ("London, UK", datetime.date(2010, 7, 15)),
        ("Paris, France", datetime.date(2013, 9, 9)),
        ("london, uk", datetime.date(2015, 1, 20)),
    ]


def test_malformed_lines_never_fail(lines):
    short = {r["line_id"]: r["n_fields"] for r in ops.drop_short_rows(lines).collect()}
    assert 100 not in short and 101 not in short and 104 not in short
    assert short[102] == 3 and short[103] == 5
    tsv = {r["line_id"]: r for r in ingest_listing_tsv(lines).collect()}
    assert tsv[100]["n_fields"] == 1 and tsv[104]["n_fields"] == 3 and tsv[104]["f2"] == ""
    assert tsv[102]["f5"] is None


def test_normalized_locations(spark):
    rows = [(i, "f", "\t".join(["t", "x", "x", "x", "2012-01-01", loc])) for i, loc in
            enumerate(["Caldmoor, Vessland", "caldmoor ,vessland ", "CALDMOOR,\u00a0 Vessland", "  ", "Leeds"])]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    got = {r["location_key"]: (r["count"], r["spellings"]) for r in ops.location_counts_normalized(df).collect()}
    assert got == {"caldmoor, vessland": (3, 3), "leeds": (1, 1)}


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (jobs.drop_header_rows, ops.DROP_HEADER_ROWS_SQL, False),
        (jobs.drop_short_rows, ops.DROP_SHORT_ROWS_SQL, False),
        (jobs.require_non_empty, ops.REQUIRE_NON_EMPTY_SQL, False),
        (jobs.location_since_pairs, ops.LOCATION_SINCE_PAIRS_SQL, False),
        (jobs.type_dates, ops.TYPE_DATES_SQL, False),
        (jobs.location_counts, ops.LOCATION_COUNTS_SQL, False),
        (jobs.distinct_locations, ops.DISTINCT_LOCATIONS_SQL, False),
        (jobs.top_locations, ops.TOP_LOCATIONS_SQL, True),
        (jobs.earliest_since_by_location, ops.EARLIEST_SINCE_BY_LOCATION_SQL, False),
        (jobs.oldest_locations, ops.OLDEST_LOCATIONS_SQL, True),
        (jobs.location_counts_normalized, ops.LOCATION_COUNTS_NORMALIZED_SQL, False),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered=ordered)


def test_title_counts_of_host_lines(lines):
    from listing_analytics.operators import text_counts

    words = {r["unigram"]: r["count"] for r in text_counts.unigram_counts(lines).collect()}
    for w in ("big", "boat", "in", "loft", "room", "soho", "studio"):
        assert words.pop(w) == 1
    assert words.pop("cosy") == 3 and words.pop("flat") == 3
    # The malformed lines contribute their first fields as titles.
    assert set(words) <= {"frag", "a"}
    pairs = {r["bigram"]: r["count"] for r in text_counts.bigram_counts_split(lines).collect()}
    assert pairs == {"cosy flat": 3, "big room": 1, "flat in": 1, "in soho": 1}
