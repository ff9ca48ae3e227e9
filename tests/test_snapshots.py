"""Snapshot operators: hand-made rows, laws and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from listing_analytics import jobs
from listing_analytics.functions.cleaning import parse_coordinate, parse_date, parse_price
from listing_analytics.operators import snapshots as ops
from listing_analytics.sources import tables

# Made-up price, coordinate and date texts in the shapes the exports use.
PRICES = [
    ("$85.00", 85.0), ("$1,250.00", 1250.0), ("£99.99", 99.98999786376953), ("$.50", 0.5),
    ("-$5.00", 5.0), ("1.234,56", 1.2345600128173828), ("1e3", 13.0), ("2 nights $30", 230.0),
    ("1.2.3", None), ("85.00.00", None), ("free", None), ("", None), (None, None),
]
COORDS = [
    ("51.5", 51.5), (" -0.13 ", -0.13), ("0", 0.0), ("1e2", 100.0), ("N/A", None), ("", None),
    ("45,01", None), ("1d", None), ("0x10", None),
]
DATES = [("2015-03-07", dt.date(2015, 3, 7)), ("2015-3-7", None), ("2015", None), ("03/07/2015", None),
         ("2015-03-07 ", None), ("2015-02-30", None), ("not-a-date", None)]


def test_price_rule(spark):
    df = spark.createDataFrame([(p,) for p, _ in PRICES], "price string")
    got = [r[0] for r in df.select(parse_price("price")).collect()]
    assert got == [v for _, v in PRICES]


def test_coordinate_rule(spark):
    df = spark.createDataFrame([(c,) for c, _ in COORDS] + [("NaN",)], "c string")
    got = [r[0] for r in df.select(parse_coordinate("c")).collect()]
    assert got[:-1] == [v for _, v in COORDS]
    assert got[-1] != got[-1]


def test_strict_dates(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "d string")
    assert [r[0] for r in df.select(parse_date("d")).collect()] == [v for _, v in DATES]


def test_latest_state_laws(spark, data_root):
    src = tables.listings(spark, f"{data_root}/odd")
    latest = ops.latest_listing_state(src)
    assert latest.count() == src.select("listing_id").distinct().count()
    # The winner is never older than any row of its listing.
    newer = src.join(latest.select("listing_id", F.col("scraped_at").alias("w_s"), F.col("ingested_at").alias("w_i")), "listing_id")
    assert newer.where((F.col("scraped_at") > F.col("w_s")) | ((F.col("scraped_at") == F.col("w_s")) & (F.col("ingested_at") > F.col("w_i")))).count() == 0
    # Row order does not matter.
    shuffled = ops.latest_listing_state(src.repartition(7, "name"))
    assert latest.exceptAll(shuffled).count() == 0


def test_dedupe_laws(spark, data_root):
    src = tables.listings(spark, f"{data_root}/odd")
    out = ops.dedupe_exact_rows(src)
    assert out.count() == out.distinct().count()
    # Set operations compare NULL-safely: every input row equals an output row.
    assert src.distinct().exceptAll(out).count() == 0
    assert out.exceptAll(src.distinct()).count() == 0


def test_sample_bounds(spark, sf001):
    n = tables.listings(spark, sf001).count()
    p = 0.01
    k = jobs.sample_listings(spark, sf001).count()
    assert abs(k - n * p) <= 5 * (n * p * (1 - p)) ** 0.5


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.normalize_prices, ops.NORMALIZE_PRICES_SQL),
        (jobs.cast_coordinates, ops.CAST_COORDINATES_SQL),
        (jobs.project_listing_points, ops.PROJECT_LISTING_POINTS_SQL),
        (jobs.validate_listing_rows, ops.VALIDATE_LISTING_ROWS_SQL),
        (jobs.dedupe_exact_rows, ops.DEDUPE_EXACT_ROWS_SQL),
        (jobs.latest_listing_state, ops.LATEST_LISTING_STATE_SQL),
        (jobs.snapshot_row_counts, ops.SNAPSHOT_ROW_COUNTS_SQL),
        (jobs.price_summary_by_neighbourhood, ops.PRICE_SUMMARY_BY_NEIGHBOURHOOD_SQL),
        (jobs.hosts_joined_by_year, ops.HOSTS_JOINED_BY_YEAR_SQL),
        (jobs.distinct_hosts_per_location, ops.DISTINCT_HOSTS_PER_LOCATION_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.host_portfolio_sizes, ops.HOST_PORTFOLIO_SIZES_SQL),
        (jobs.price_change_by_listing, ops.PRICE_CHANGE_BY_LISTING_SQL),
        (jobs.review_growth_by_month, ops.REVIEW_GROWTH_BY_MONTH_SQL),
        (jobs.listing_churn_by_month, ops.LISTING_CHURN_BY_MONTH_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_supply_views_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
