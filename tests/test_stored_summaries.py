"""Frequent word sets, price sketches, the map table and similar listings against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from listing_analytics.functions.cleaning import parse_price
from listing_analytics.operators import places, similar
from listing_analytics.plans import listing_map, price_sketches
from listing_analytics.sources import tables


def test_sketched_prices_are_near_the_exact_ranks(spark, sf001, scratch_dir):
    listings = tables.listings(spark, sf001)
    for part in (0, 1, 2):  # three batches, each added without the ones before
        price_sketches.add_batch(listings.where(F.pmod("listing_id", F.lit(3)) == part), f"{scratch_dir}/sketches")
    rows = listings.select(
        F.date_format("scraped_at", "yyyy-MM-01").alias("month"), "neighbourhood", "room_type", parse_price("price").alias("price")
    ).where("price IS NOT NULL AND price < double('inf')").collect()
    groups = {}
    for row in rows:
        key = row["month"], row["neighbourhood"], row["room_type"]
        for level in (c for n in range(4) for c in combinations(range(3), n)):
            groups.setdefault(tuple(v if i in level else None for i, v in enumerate(key)), []).append(row["price"])
    found = price_sketches.prices_by_level(spark, f"{scratch_dir}/sketches").collect()
    assert len(found) == len(groups)
    for r in found:
        prices = sorted(groups[r["month"] and str(r["month"]), r["neighbourhood"], r["room_type"]])
        assert r["priced"] == len(prices)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(share * len(prices))
            ranks = [i for i, p in enumerate(prices, 1) if p == value]
            assert min(abs(i - rank) for i in ranks) <= 0.02 * len(prices)


def test_map_search_reads_few_files(spark, data_root, scratch_dir):
    listings = tables.listings(spark, f"{data_root}/sf0.1")
    listing_map.write_map(listings, f"{scratch_dir}/map")
    world = listing_map.listings_in_box(spark, f"{scratch_dir}/map", -90, 90, -180, 180)
    stored = places.last_places(listings).select(world.columns)
    assert world.exceptAll(stored).isEmpty() and stored.exceptAll(world).isEmpty()
    box = 45.03, 45.04, -12.50, -12.49
    found = listing_map.listings_in_box(spark, f"{scratch_dir}/map", *box)
    inside = F.col("lat").between(*box[:2]) & F.col("lng").between(*box[2:])
    assert sorted(found.collect()) == sorted(stored.where(inside).collect())
    assert found.count() > 0
    files = len(listing_map.files_in_box(spark, f"{scratch_dir}/map", *box))
    assert files <= 0.1 * len(listing_map.files_in_box(spark, f"{scratch_dir}/map", -90, 90, -180, 180))


def check_matches(found, points: dict) -> None:
    """``points``: room type and place of each listing."""
    matches = {}
    for r in sorted(found, key=lambda r: (r["listing_id"], r["rank"])):
        matches.setdefault(r["listing_id"], []).append((r["rank"], r["similar_id"], r["distance"]))
    right = total = 0
    for i, (kind, place) in points.items():
        distances = sorted(math.dist(place, p) for j, (k, p) in points.items() if k == kind and j != i)[:5]
        got = matches.get(i, [])
        assert [rank for rank, _, _ in got] == list(range(1, len(distances) + 1))
        assert len({j for _, j, _ in got} - {i}) == len(got) and [d for *_, d in got] == sorted(d for *_, d in got)
        assert all(d == pytest.approx(math.dist(place, points[j][1]), abs=1e-9) and points[j][0] == kind for _, j, d in got)
        right += sum(d <= distances[-1] + 1e-12 for *_, d in got)
        total += len(got)
    assert right >= 0.9 * total, right / total


def test_similar_listings_are_mostly_the_nearest(spark, sf001):
    source = tables.listings(spark, sf001)
    points = {
        r["listing_id"]: (r["room_type"], (r["lat"], r["lng"], math.log(r["price"]) / 10))
        for r in places.last_places(source).where("price > 0 AND price < double('inf')").collect()
    }
    check_matches(similar.similar_listings(source).collect(), points)


def test_similar_listings_of_small_room_types(spark):
    draw, now = random.Random(3), dt.datetime(2024, 1, 1)  # made-up listings
    kinds = ["a"] * 1 + ["b"] * 3 + ["c"] * 7 + ["d"] * 60
    rows = [(i, now, now, "$%d" % draw.randint(1, 99), str(draw.random()), str(draw.random()), k) for i, k in enumerate(kinds)]
    columns = "listing_id long, scraped_at timestamp, ingested_at timestamp, price string, latitude string, longitude string, room_type string"
    points = {r[0]: (r[6], (float(r[4]), float(r[5]), math.log(float(r[3][1:])) / 10)) for r in rows}
    check_matches(similar.similar_listings(spark.createDataFrame(rows, columns)).collect(), points)
