"""Dense areas, relisted homes and outlines against plain versions over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from listing_analytics import jobs
from listing_analytics.operators import places
from listing_analytics.sources import tables

FOLDERS = ["sf0.001", "odd"]


def key(*values):
    """Sorts missing values first."""
    return tuple((v is not None, v) if v is not None else (False, 0) for v in values)


def number(text):
    text = (text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def located(row):
    lat, lng = number(row["latitude"]), number(row["longitude"])
    if lat is None or lng is None or not (-90 <= lat <= 90 and -180 <= lng <= 180):
        return None
    return math.floor(lng * 100000 + 0.5), math.floor(lat * 100000 + 0.5)


def last_rows(rows, *columns):
    last = {}
    for row in rows:
        rank = key(row["scraped_at"], row["ingested_at"], *[row[c] for c in columns])
        if row["listing_id"] not in last or rank > last[row["listing_id"]][0]:
            last[row["listing_id"]] = rank, row
    return {i: row for i, (_, row) in last.items()}


def plain_areas(points: dict, radius: int, least: int) -> dict:
    near = {i: [j for j, q in points.items() if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= radius**2] for i, p in points.items()}
    core = {i for i in points if len(near[i]) >= least}
    area = {}
    for i in sorted(core):
        todo = [i] if i not in area else []
        while todo:
            j = todo.pop()
            if j not in area:
                area[j] = i
                todo += [n for n in near[j] if n in core]
    square = lambda i, j: (points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2
    for i in points.keys() - core:
        nearest = min(((square(i, j), j) for j in near[i] if j in core), default=None)
        area[i] = area[nearest[1]] if nearest else None
    return {i: (i in core, area[i]) for i in points}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("radius, least", [(200, 5), (31, 2), (900, 12)])
def test_areas_equal_a_plain_clustering(spark, data_root, folder, radius, least):
    source = tables.listings(spark, f"{data_root}/{folder}")
    last = last_rows(source.collect(), "price", "latitude", "longitude", "room_type")
    ids = sorted(i for i, row in last.items() if located(row))[:1500]
    points = {i: located(last[i]) for i in ids}
    found = places.dense_listing_areas(source.where(source["listing_id"].isin(ids)), radius, least).collect()
    assert len(found) == len(points)
    assert {r["listing_id"]: (r["core"], r["area"]) for r in found} == plain_areas(points, radius, least)


def plain_relistings(rows) -> dict:
    """Every listing compared with every other of its room type."""
    seen, by_type, found = {}, {}, {}
    for row in rows:
        first, last = seen.get(row["listing_id"], (row["scraped_at"], row["scraped_at"]))
        seen[row["listing_id"]] = min(first, row["scraped_at"]), max(last, row["scraped_at"])
    for i, row in last_rows(rows, "name", "latitude", "longitude", "room_type").items():
        name = re.sub(r"[!-/:-@\[-`{-~]", " ", row["name"] or "")
        words = set(re.sub("[^a-zA-Z0-9 ]", "", name).lower().split())
        if words and located(row):
            by_type.setdefault(row["room_type"], []).append((i, *seen[i], *located(row), words))
    for homes in by_type.values():
        for i, first, _, x, y, words in homes:
            former = [
                (len(words & w) / len(words | w), last, -j) for j, _, last, a, b, w in homes
                if last < first and (x - a) ** 2 + (y - b) ** 2 <= 300**2 and len(words & w) >= 0.6 * len(words | w)
            ]
            if former:
                found[i] = -max(former)[2], max(former)[0]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_relisted_homes_of_tables(spark, data_root, folder):
    expected = plain_relistings(tables.listings(spark, f"{data_root}/{folder}").collect())
    found = jobs.relisted_homes(spark, f"{data_root}/{folder}").collect()
    assert sorted((r["listing_id"], (r["former_id"], r["similarity"])) for r in found) == sorted(expected.items())


def test_relisted_homes_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    rows = []
    for i in range(600):  # made-up homes: few places and words, so that many resemble each other
        title = " ".join(draw.choices(["Sunny", "flat", "near", "the", "sea", "old", "loft", "quiet!"], k=draw.randint(0, 6)))
        place = f"{45 + draw.randrange(12) / 1000}", f"{-12 - draw.randrange(12) / 1000}"
        for _ in range(draw.randint(1, 2)):
            time = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(25))
            rows.append((i, time, time, title or None, *place, draw.choice(["Private room", "Hotel room"])))
    columns = "listing_id long, scraped_at timestamp, ingested_at timestamp, name string, latitude string, longitude string, room_type string"
    homes = spark.createDataFrame(rows, columns)
    expected = plain_relistings(homes.collect())
    found = places.relisted_homes(homes).collect()
    assert sorted((r["listing_id"], (r["former_id"], r["similarity"])) for r in found) == sorted(expected.items())
    assert len(expected) > 50


def test_relisting_of_many_equal_titles(spark):
    # Made-up homes at one place with one title, each listed after the one before it ended.
    rows = [(i, f"2024-01-{1 + i:02d}", "Sea view flat", "45.0", "-12.0", "Private room") for i in range(28)]
    homes = spark.createDataFrame(rows, "listing_id long, day string, name string, latitude string, longitude string, room_type string")
    homes = homes.selectExpr("*", "timestamp(day) AS scraped_at", "timestamp(day) AS ingested_at")
    assert {r["listing_id"]: r["former_id"] for r in places.relisted_homes(homes).collect()} == {i: i - 1 for i in range(1, 28)}


def made_up_homes(spark, *rows):
    """Made-up homes: (listing_id, day of January, name, latitude, room_type)."""
    full = [(i, time := day and dt.datetime(2024, 1, day), time, name, lat, "-12.0", kind) for i, day, name, lat, kind in rows]
    return spark.createDataFrame(
        full, "listing_id long, scraped_at timestamp, ingested_at timestamp, name string, latitude string, longitude string, room_type string"
    )


def test_relisting_of_odd_rows(spark):
    homes = made_up_homes(
        spark, (1, 1, "Sea flat", "45.0", None), (2, 2, "Sea flat", "45.0", None), (3, 1, None, "45.0", "Shared room"),
        (4, 2, None, "45.0", "Shared room"), (5, 1, "Sea flat", "N/A", "Shared room"), (6, 2, "!", "45.0", "Shared room"),
        (7, 3, "sea FLAT", "45.003", "Shared room"), (8, 4, "Flat, sea", "45.0", "Shared room"), (8, 4, "Flat, sea", "45.0", "Shared room"),
        (9, 5, "Sea flat", "44.99699", "Shared room"), (10, None, "Old loft", "45.0", "Shared room"), (11, 3, "Old loft", "45.0", "Shared room"),
    )
    found = {r["listing_id"]: (r["former_id"], r["similarity"]) for r in places.relisted_homes(homes).collect()}
    assert found == {8: (7, 1.0), 11: (10, 1.0)}
    assert places.relisted_homes(homes.limit(0)).isEmpty()


def test_relisting_shuffles_the_compared_homes_once(spark):
    homes = made_up_homes(spark, (1, 1, "Sea flat", "45.0", "Shared room"), (2, 2, "Old sea flat", "45.0", "Shared room"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = places.relisted_homes(homes)
        assert [tuple(r) for r in found.collect()] == [(2, 1, 2 / 3)]
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "- Exchange hashpartitioning(room_type" in line]
    assert len(shuffles) == 1 and "word" in shuffles[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_outlines_hold_every_point(spark, data_root, folder):
    points = {}
    for row in tables.listings(spark, f"{data_root}/{folder}").collect():
        if located(row) and number(row["latitude"]) != 0 and number(row["longitude"]) != 0:
            points.setdefault(row["neighbourhood"], set()).add(located(row))
    found = {}
    for r in jobs.neighbourhood_outlines(spark, f"{data_root}/{folder}").orderBy("neighbourhood", "corner").collect():
        found.setdefault(r["neighbourhood"], []).append((round(r["lng"] * 100000), round(r["lat"] * 100000)))
    assert found.keys() == points.keys()
    for name, corners in found.items():
        assert corners[0] == min(corners) and set(corners) <= points[name] and max(Counter(corners).values()) == 1
        turns = lambda a, b, p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        sides = list(zip(corners, corners[1:] + corners[:1]))
        if len(corners) > 2:
            assert all(turns(a, b, p) >= 0 for a, b in sides for p in points[name])
            assert all(turns(a, b, c) > 0 for (a, b), (_, c) in zip(sides, sides[1:] + sides[:1]))


def test_outlines_of_lines_and_single_places():
    assert places.hull([(1, 1)] * 3) == [(1, 1)]
    assert places.hull([(3, 3), (1, 1), (2, 2)]) == [(1, 1), (3, 3)]
    assert places.hull([(0, 0), (2, 0), (2, 2), (0, 2), (1, 1), (1, 0)]) == [(0, 0), (2, 0), (2, 2), (0, 2)]
