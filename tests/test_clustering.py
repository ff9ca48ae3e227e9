"""Clustering: hand-made points, elbow curves and laws of the published run."""

from __future__ import annotations

import math
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listing_analytics import jobs
from listing_analytics.functions.cleaning import parse_coordinate, parse_price
from listing_analytics.operators import clustering
from listing_analytics.plans import geo_segments
from listing_analytics.sources import tables

# Three tight groups of made-up London-like points and one row without a latitude.
POINTS = [
    ("51.50", "-0.10", "$100.00", 1), ("51.52", "-0.10", "$200.00", 1),
    ("51.40", "-0.40", "$50.00", 0), ("51.40", "-0.42", "$70.00", 0),
    ("51.60", "0.20", "$1,000.00", 2), ("51.62", "0.20", "$1,500.00", 2),
    (None, "0.00", "$9.00", None),
]

CURVES = [
    ([100, 40, 20, 15, 12, 10], 4),
    ([100, 20, 15, 12, 10], 3),
    ([50, 40, 30, 20, 10], None),
    ([7, 7, 7, 7], None),
    ([9, 1], None),
    ([5], None),
]


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(i, lat, lng, price) for i, (lat, lng, price, _) in enumerate(POINTS)]
    return spark.createDataFrame(rows, "listing_id bigint, latitude string, longitude string, price string")


@pytest.mark.parametrize("costs, elbow", CURVES)
def test_select_k(spark, costs, elbow):
    df = spark.createDataFrame([(i + 2, float(c)) for i, c in enumerate(costs)], "k int, cost double")
    assert clustering.select_k(df).first()["elbow_k"] == elbow


def test_planted_clusters(listings):
    points = clustering.listing_points(listings, carry=["listing_id"])
    fit = clustering.fit(clustering.coordinates(points), 3)
    assert [tuple(round(v, 2) for v in c) for c in fit.centroids] == [(51.4, -0.41), (51.51, -0.1), (51.61, 0.2)]
    assert fit.cost == pytest.approx(0.0006, abs=1e-6)
    labelled = {r["listing_id"]: r["prediction"] for r in clustering.label_points(points, fit.centroids).collect()}
    assert labelled == {i: p[3] for i, p in enumerate(POINTS) if p[3] is not None}
    prices = {r["prediction"]: r["avg_price"] for r in clustering.cluster_avg_price(
        clustering.label_points(points, fit.centroids)).collect()}
    assert prices == pytest.approx({0: 60.0, 1: 150.0, 2: 1250.0})


def test_ties_go_to_lower_id(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lng double")
    assert clustering.label_points(df, [(-1.0, 0.0), (1.0, 0.0)]).first()["prediction"] == 0


def test_rejects_k_below_two(listings):
    with pytest.raises(ValueError):
        clustering.fit(clustering.coordinates(clustering.listing_points(listings)), 1)


def test_published_run_laws(spark, sf0001):
    src = tables.listings(spark, sf0001)
    valid = clustering.listing_points(src).count()
    curve = jobs.kmeans_cost_curve(spark, sf0001).orderBy("k").collect()
    assert [r["k"] for r in curve] == list(range(2, 31))
    assert all(r["cost"] >= 0 for r in curve)
    elbow = jobs.select_k(spark, sf0001).first()["elbow_k"]
    sizes = jobs.cluster_sizes(spark, sf0001).collect()
    assert sum(r["count"] for r in sizes) == valid
    assert sorted(r["prediction"] for r in sizes) == list(range(elbow))
    result = spark.table(geo_segments.POINTS_TABLE)
    assert result.count() == valid
    # The k-th cost equals the sum of squares to the saved centroids.
    out = geo_segments.find_published(src, jobs._geo_dir(spark, sf0001))
    model = geo_segments.centroids(spark, out)
    sq = clustering.nearest_centroid(model)[1] ** 2
    recomputed = clustering.listing_points(src).agg(F.sum(sq)).first()[0]
    cost = next(r["cost"] for r in curve if r["k"] == elbow)
    assert recomputed == pytest.approx(cost, rel=1e-6)
    # No point is strictly nearer another centroid than its own.
    for r in result.select("lat", "lng", "prediction").distinct().collect():
        squares = [(r["lat"] - lat) ** 2 + (r["lng"] - lng) ** 2 for lat, lng in model]
        assert squares[r["prediction"]] <= min(squares) * (1 + 1e-12)
    ordered = [r["prediction"] for r in jobs.cluster_prices_ordered(spark, sf0001).collect()]
    assert ordered == sorted(ordered)


def test_profile_and_room_types_agree(spark, sf0001):
    sizes = {r["prediction"]: r["count"] for r in jobs.cluster_sizes(spark, sf0001).collect()}
    profile = jobs.cluster_profile(spark, sf0001).collect()
    assert {r["prediction"]: r["points"] for r in profile} == sizes
    for r in profile:
        assert r["listings"] <= r["points"]
    rooms = jobs.cluster_room_type_prices(spark, sf0001).groupBy("prediction").agg(F.sum("points").alias("n"))
    assert {r["prediction"]: r["n"] for r in rooms.collect()} == sizes


def test_fixed_k_and_scoring(spark, sf0001):
    seg = jobs.geo_segments_fixed_k(spark, sf0001)
    assert seg.count() <= 5
    scored = jobs.assign_new_listings(spark, sf0001)
    records = jobs.ingest_listing_csv(spark, sf0001).count()
    assert scored.count() == records
    assert scored.where(F.col("prediction").isNull() != F.col("distance").isNull()).count() == 0


def test_neighbourhood_mix_shares(spark, sf0001):
    mix = jobs.neighbourhood_cluster_mix(spark, sf0001)
    sums = mix.groupBy("neighbourhood").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    sizes = {r["prediction"]: r["count"] for r in jobs.cluster_sizes(spark, sf0001).collect()}
    per_cluster = {r[0]: r[1] for r in mix.groupBy("prediction").agg(F.sum("points")).collect()}
    assert per_cluster == sizes


def test_cluster_drift_sums_to_sizes(spark, sf0001):
    drift = jobs.cluster_drift_by_month(spark, sf0001)
    sizes = {r["prediction"]: r["count"] for r in jobs.cluster_sizes(spark, sf0001).collect()}
    per_cluster = {r[0]: r[1] for r in drift.groupBy("prediction").agg(F.sum("points")).collect()}
    assert per_cluster == sizes


def test_fewer_distinct_points_than_k(spark, scratch_dir):
    from listing_analytics.plans import geo_segments

    # Made-up rows: three distinct places, one repeated, fitted with k = 5.
    rows = [(1, "45.0", "-12.0", "$10.00"), (2, "45.0", "-12.0", "$20.00"), (3, "45.5", "-12.5", "$30.00"),
            (4, "46.0", "-13.0", None)]
    listings = spark.createDataFrame(rows, "listing_id bigint, latitude string, longitude string, price string")
    published = geo_segments.run(listings, f"{scratch_dir}/few", k=5)
    result = spark.read.parquet(published.file(geo_segments.RESULT))
    model = geo_segments.centroids(spark, published)
    assert 1 <= len(model) <= 3
    assert result.count() == 4
    assert {r["prediction"] for r in result.collect()} <= set(range(len(model)))


@pytest.mark.parametrize("k", range(2, 12))
def test_as_many_centroids_as_k_on_unevenly_spread_places(spark, k):
    # Made-up places: eight close together and two far away.
    places = [(0.001 * i, 0.0) for i in range(8)] * 20 + [(10.0, 10.0), (10.0, 20.0)]
    fit = clustering.fit(clustering.coordinates(spark.createDataFrame(places, "lat double, lng double")), k)
    assert len(set(fit.centroids)) == min(k, 10)
    assert fit.cost == pytest.approx(sum(min((a - c) ** 2 + (b - d) ** 2 for c, d in fit.centroids) for a, b in places))


def test_empty_input_is_a_clear_error(spark, scratch_dir):
    from listing_analytics.plans import geo_segments

    listings = spark.createDataFrame([(1, "N/A", "", "$1.00")], "listing_id bigint, latitude string, longitude string, price string")
    with pytest.raises(ValueError, match="nothing to cluster"):
        geo_segments.run(listings, f"{scratch_dir}/none", k=3)


def test_points_are_filtered_on_parsed_numbers(spark, sf0001):
    points = clustering.listing_points(tables.listings(spark, sf0001), carry=["listing_id"])
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("regexp_replace" in line for line in filters)


def test_starting_places_are_drawn_by_distance_and_rows():
    # Made-up places: on a known one, near one, far away, and far away with many rows.
    places = pa.RecordBatch.from_pydict(
        {"lat": [0.0, 0.1, 3.0, 3.0], "lng": [0.0, 0.0, 4.0, 4.0], "rows": [9, 1, 1, 10], "chance": [0.1, 0.5, 0.5, 0.5]}
    )
    drawn = list(clustering.draw_places(np.array([(0.0, 0.0), (9.0, 9.0)]), 100.0)([places, places.slice(0, 0)]))
    assert [batch.to_pydict() for batch in drawn] == [{"lat": [3.0], "lng": [4.0]}, {"lat": [], "lng": []}]


def test_price_by_distance_bands(spark):
    # Made-up points around two centres.
    df = spark.createDataFrame(
        [(0.0, 0.0, 10.0), (0.0, 0.015, 20.0), (1.0, 1.0, 30.0), (1.0, 1.005, None)], "lat double, lng double, price float"
    )
    got = {(r["prediction"], r["band"]): (r["points"], r["avg_price"])
           for r in clustering.price_by_distance_to_centre(df, [(0.0, 0.0), (1.0, 1.0)]).collect()}
    assert got == {(0, 0): (1, 10.0), (0, 1): (1, 20.0), (1, 0): (2, 30.0)}


def test_price_by_distance_covers_all_points(spark, sf0001):
    out = jobs.price_by_distance_to_centre(spark, sf0001)
    sizes = {r["prediction"]: r["count"] for r in jobs.cluster_sizes(spark, sf0001).collect()}
    assert {r[0]: r[1] for r in out.groupBy("prediction").agg(F.sum("points")).collect()} == sizes


def test_costs_and_centroids_of_a_sweep(spark, sf0001):
    points = clustering.listing_points(tables.listings(spark, sf0001))
    located = clustering.materialize(clustering.coordinates(points))
    places = points.select("lat", "lng").distinct().count()
    rows = [(r["lat"], r["lng"]) for r in points.collect()]
    for fit in clustering.fit_range(located, range(6, 11)):
        assert len(fit.centroids) == min(fit.k, places)
        squares = sum(min((a - c) ** 2 + (b - d) ** 2 for c, d in fit.centroids) for a, b in rows)
        assert fit.cost == pytest.approx(squares, rel=1e-6)


def test_runs_of_near_places_are_assigned_together(spark, scratch_dir):
    draw = np.random.default_rng(3)
    places = np.concatenate([draw.normal(middle, 0.05, (20000, 2)) for middle in ((51.5, -0.1), (51.4, 0.3), (51.9, 0.1))])
    rows = [(float(lat), float(lng), int(n)) for (lat, lng), n in zip(places, draw.integers(1, 9, len(places)))]
    located = clustering.materialize(spark.createDataFrame(rows, "lat double, lng double, rows long"))
    model = np.array([(51.5, -0.1), (51.45, 0.3), (51.9, 0.1), (51.3, 0.2)])

    weights = np.array([n for *_, n in rows], dtype=float)
    squares = ((places[:, None] - model) ** 2).sum(axis=2)
    nearest = squares.argmin(axis=1)
    found = clustering.assign(located, {4: model})[4]
    assert found.rows.tolist() == np.bincount(nearest, weights, 4).tolist()
    assert found.means[:, 0] == pytest.approx(np.bincount(nearest, weights * places[:, 0], 4) / found.rows)
    assert found.cost == pytest.approx((weights * squares.min(axis=1)).sum())
    assert found.furthest == pytest.approx((squares.min(axis=1).max(), *places[squares.min(axis=1).argmax()]))

    stored = located.toPandas()
    runs = clustering.Runs(*(stored[name].to_numpy() for name in ("lat", "lng", "rows")))
    assert runs.nearest(model, 0.0)[1].mean() < 0.5  # the others aren't compared place by place


def test_dense_places_take_few_more_distances(monkeypatch):
    distances = []

    def counted(places, model, squares=clustering.squared_distances):
        distances[-1] += len(places) * len(model)
        return squares(places, model)

    monkeypatch.setattr(clustering, "squared_distances", counted)
    model = np.array([(0.2, 0.3), (0.7, 0.2), (0.5, 0.8)])
    for side in (256, 1024):  # a square of places, cut into ever smaller squares
        bits = np.arange(side * side)[:, None] >> np.arange(0, 20, 2)
        lat, lng = ((((bits >> i) & 1) << np.arange(10)).sum(axis=1) / side for i in (0, 1))
        distances.append(0)
        sums = np.zeros((3, 4))
        clustering.Runs(lat, lng, np.ones(side * side, dtype=np.int64)).add(model, sums, (-1.0, 0.0, 0.0))
        assert sums[:, 0].sum() == side * side
    assert distances[1] < 6 * distances[0]  # for 16 times the places


def test_prices_read_alike_with_and_without_patterns(spark):
    texts = {  # made up
        "$49.00": 49.0, "$1,250.50": 1250.5, "75": 75.0, "$.5": 0.5, "5.": 5.0, "-$7": 7.0, "9,5 \u20ac": 95.0, "1e2": 12.0, "$1E2": 12.0,
        "0x1p3": 13.0, "3d": 3.0, "4 f": 4.0, "1 2": 12.0, "1/2": 12.0, "1+2": 12.0, "1.2.3": None, "$": None, ".": None, "": None,
        "free": None, "NaN": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts


def test_places_are_found_without_the_prices(spark, sf0001):
    rows = clustering.coordinates(clustering.located_rows(tables.listings(spark, sf0001)))
    assert "price" not in rows._jdf.queryExecution().executedPlan().toString()
    points = clustering.coordinates(clustering.listing_points(tables.listings(spark, sf0001)))
    assert sorted(rows.collect()) == sorted(points.collect())


def test_published_tables_follow_rows_changed_in_place(spark, scratch_dir):
    # Made-up rows; the second write puts other rows under the same path.
    schema = ", ".join(f"{c} string" for c in tables.LISTING_COLUMNS)
    for copies in (1, 3):
        rows = [tuple({"latitude": str(50 + i % 4), "longitude": str(i % 4 * 2)}.get(c, "1") for c in tables.LISTING_COLUMNS)
                for i in range(40 * copies)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/listings.parquet")
        published = geo_segments.find_published(tables.listings(spark, scratch_dir), f"{scratch_dir}/runs")
        assert published is None
        published = geo_segments.run(tables.listings(spark, scratch_dir), f"{scratch_dir}/runs/run-{copies}", k=2)
        assert geo_segments.find_published(tables.listings(spark, scratch_dir), f"{scratch_dir}/runs") == published
        assert spark.read.parquet(published.file(geo_segments.RESULT)).count() == 40 * copies


def test_plain_coordinates_are_read_without_patterns(spark):
    texts = {  # made up
        "1.5": 1.5, "-.5": -0.5, "+5.": 5.0, "1e2": 100.0, " 7 ": 7.0, "\u00a08": 8.0, "-inf": -math.inf, "1,5": None, "1/2": None,
        "0x1p3": None, "0X1P3": None, "1d": None, "2f": None, ".": None, "-": None, "": None, "1 2": None, "1.2.3": None, "N/A": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_coordinate("t").alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts

    numbers = spark.range(3_000_000).select(F.format_string("%.5f", F.col("id") / 1e5).alias("t")).localCheckpoint()

    def seconds(value):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            numbers.select(value.alias("v")).write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(parse_coordinate("t")) < seconds(F.regexp_replace("t", r"^\s+|\s+\z", ""))
