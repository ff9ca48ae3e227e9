"""Listings on the map: dense areas, relisted homes and outlines.

Places are whole numbers, x from longitude and y from latitude, in steps of
0.00001 degrees.  Listings at one place are handled together, and only places in
the same or a neighbouring cell of a grid are compared, so the work follows the
number of places, not that of listing pairs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import parse_coordinate, parse_price
from listing_analytics.functions.text import split_tokens
from listing_analytics.operators.components import connected_components
from listing_analytics.operators.snapshots import valid_coordinates
from listing_analytics.session import cut_lineage

STEPS_PER_DEGREE = 100_000
RADIUS = 200
MIN_LISTINGS = 5
#: A home that comes back is at most so far from where it was, and its title shares this much.
MOVED_AT_MOST = 300
SAME_TITLE = 0.6


def step(degrees: Column | str) -> Column:
    value = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(value * F.lit(float(STEPS_PER_DEGREE)) + F.lit(0.5)).cast("long")


def squared_distance(a: str, b: str) -> Column:
    return (F.col(f"{a}.x") - F.col(f"{b}.x")) ** 2 + (F.col(f"{a}.y") - F.col(f"{b}.y")) ** 2


def last_places(listings: DataFrame) -> DataFrame:
    """``listing_id, price, lat, lng, room_type, x, y`` of each listing's last row, where it has usable coordinates."""
    last = listings.groupBy("listing_id").agg(
        F.max(F.struct("scraped_at", "ingested_at", "price", "latitude", "longitude", "room_type")).alias("last")
    )
    located = last.select(
        "listing_id", parse_price("last.price").alias("price"), parse_coordinate("last.latitude").alias("lat"),
        parse_coordinate("last.longitude").alias("lng"), "last.room_type",
    ).where(valid_coordinates(F.col("lat"), F.col("lng")))
    return located.withColumns({"x": step("lng"), "y": step("lat")})


def _around(offsets: list[tuple[int, int]]) -> Column:
    """Cells at ``offsets`` from the cell of a row."""
    return F.explode(F.array(*[
        F.struct((F.col("column") + dx).alias("column"), (F.col("row") + dy).alias("row")) for dx, dy in offsets
    ])).alias("cell")


def _cells(axis: str, distance: int) -> Column:
    """Cells on an axis from a place to ``distance`` beyond it: places no further apart have one in common."""
    cell = lambda place: F.floor(place / (2 * distance))
    return F.explode(F.sequence(cell(F.col(axis)), cell(F.col(axis) + distance)))


def _bordering(core: DataFrame, radius: int, offsets: list[tuple[int, int]]) -> DataFrame:
    """``node, other``: pairs of cells with core places near each other.

    Of the places in a cell only the outermost can be nearest to a cell beside it:
    one for each row of places, or for each column towards the cell above.
    """
    edges = None
    for sideways in (True, False):
        some = [(dx, dy) for dx, dy in offsets if (dx > 0 if sideways else dx == 0 and dy > 0)]
        line, reach = ("y", "x") if sideways else ("x", "y")
        by_line = core.groupBy("column", "row", line)
        here = by_line.agg(F.max(reach).alias(reach)).select(
            F.struct("column", "row").alias("node"), F.struct("x", "y").alias("here"), _around(some)
        )
        there = by_line.agg(F.min(reach).alias(reach)).select(
            F.struct("column", "row").alias("cell"), F.struct("x", "y").alias("there")
        )
        near = here.join(there, "cell").where(squared_distance("here", "there") <= radius**2)
        found = near.select("node", F.col("cell").alias("other")).distinct()
        edges = found if edges is None else edges.union(found)
    return edges


def dense_listing_areas(listings: DataFrame, radius: int = RADIUS, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """``listing_id, lat, lng, core, area, price``: areas of any shape where listings lie close together.

    A listing is core if at least ``min_listings``, itself included, are within
    ``radius`` steps.  Core listings near each other form an area, through chains of
    any length, named by its lowest core ``listing_id``; another listing joins the area
    of its nearest core listing within the radius (ties: the lowest id).

    The cells of the grid are so small that all in one are near each other: those with
    enough listings are core as a whole, and whole cells are linked to areas.
    """
    located = cut_lineage(last_places(listings))
    side = max(1, int(radius / 2**0.5))
    reach = range(-(radius // side + 1), radius // side + 2)
    gap = lambda cells: max(0, (abs(cells) - 1) * side + 1) if cells else 0
    offsets = [(dx, dy) for dx in reach for dy in reach if gap(dx) ** 2 + gap(dy) ** 2 <= radius**2]
    places = located.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("listing_id").alias("first_id"))
    places = places.withColumns({"column": F.floor(F.col("x") / side), "row": F.floor(F.col("y") / side)})
    cells = places.groupBy("column", "row").agg((F.sum("n") >= min_listings).alias("full"))
    places = cut_lineage(places.join(cells, ["column", "row"]))

    of_cell = F.struct("column", "row").alias("cell")
    sparse = places.where("NOT full").select(F.struct("x", "y").alias("here"), _around(offsets))
    others = places.select(of_cell, F.struct("x", "y").alias("there"), "n")
    counted = sparse.join(others, "cell").where(squared_distance("here", "there") <= radius**2)
    core_here = counted.groupBy("here").agg((F.sum("n") >= min_listings).alias("core")).select("here.*", "core")
    judged = cut_lineage(places.join(core_here, ["x", "y"], "left").withColumn("core", F.col("full") | F.coalesce("core", F.lit(False))))

    core = judged.where("core")
    linked = connected_components(_bordering(core, radius, offsets)).select("node.*", F.col("component").alias("linked"))
    named = core.join(linked, ["column", "row"], "left").withColumn("linked", F.coalesce("linked", F.struct("column", "row")))
    areas = named.groupBy("linked").agg(F.min("first_id").alias("area"))
    core = cut_lineage(named.join(areas, "linked").select("x", "y", "column", "row", "first_id", "area"))

    edge = judged.where("NOT core").select(F.struct("x", "y").alias("here"), _around(offsets)).join(
        core.select(of_cell, F.struct("x", "y").alias("there"), "first_id", "area"), "cell"
    )
    edge = edge.withColumn("square", squared_distance("here", "there")).where(F.col("square") <= radius**2)
    joined = edge.groupBy("here").agg(F.min_by("area", F.struct("square", "first_id")).alias("area"))
    area_of = core.select("x", "y", F.lit(True).alias("core"), "area").union(joined.select("here.x", "here.y", F.lit(False), "area"))
    return located.join(area_of, ["x", "y"], "left").select(
        "listing_id", "lat", "lng", F.coalesce("core", F.lit(False)).alias("core"), "area", "price"
    )


def relisted_homes(listings: DataFrame, distance: int = MOVED_AT_MOST, least: float = SAME_TITLE) -> DataFrame:
    """``listing_id, former_id, similarity``: homes that came back under a new listing id.

    The former listing was last seen before the new one first was, has the same room
    type, lies within ``distance`` steps, and shares at least ``least`` of the title
    words in either.  The most similar counts, then the one seen last, then the lowest id.

    Listings alike in all this are one group.  Two titles that share enough words share
    one of the rarest of each, so groups meet on place and rare word; then a pair of
    groups puts its listings in order of time instead of comparing each with each.
    """
    seen = listings.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.max(F.struct("scraped_at", "ingested_at", "name", "latitude", "longitude", "room_type")).alias("last"),
    )
    lat, lng = parse_coordinate("last.latitude"), parse_coordinate("last.longitude")
    homes = seen.select(
        "listing_id", "first_seen", "last_seen", "last.room_type", step(lng).alias("x"), step(lat).alias("y"),
        F.array_sort(F.array_distinct(split_tokens("last.name"))).alias("words"), valid_coordinates(lat, lng).alias("located"),
    )
    homes = homes.where(F.col("located") & (F.size("words") > 0) & F.col("room_type").isNotNull())
    homes = homes.withColumn("home", F.monotonically_increasing_id())
    # A group has the number of its first home, and that home's row stands for the group.
    alike = Window.partitionBy("room_type", "x", "y", "words")
    homes = cut_lineage(homes.withColumns({"group": F.min("home").over(alike), "members": F.count("*").over(alike)}))
    groups = homes.where(F.col("home") == F.col("group")).select("group", "members", "room_type", "x", "y", "words")

    words = groups.select("group", F.explode("words").alias("word"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", "word")))
    rare = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word").groupBy("group").agg(by_rarity.alias("rare"))
    size = F.size("words")
    rarest = F.slice("rare", F.lit(1), (size - F.ceil(size * F.lit(least) - 1e-9) + 1).cast("int"))
    place = ["group", "room_type", "x", "y", "words"]
    keyed = groups.join(rare, "group").select(*place, F.explode(rarest).alias("key")).where("key.n > 1")
    keyed = keyed.select(*place, "key.word", _cells("x", distance).alias("column")).withColumn("row", _cells("y", distance))

    shared = F.size(F.array_intersect("a.words", "b.words"))
    similarity = shared / (F.size("a.words") + F.size("b.words") - shared)
    # Both sides are the same rows, so one shuffle serves both, and two groups are compared in one order only.
    near = (
        keyed.alias("a").join(keyed.alias("b"), ["room_type", "word", "column", "row"])
        .where((F.col("a.group") < F.col("b.group")) & (squared_distance("a", "b") <= distance**2))
        .select(F.col("a.group").alias("one"), F.col("b.group").alias("other"), similarity.alias("similarity"))
        .where(F.col("similarity") >= least)
        .distinct()
    )
    pair = lambda old, new, similarity: F.struct(F.col(old).alias("old"), F.col(new).alias("new"), similarity.alias("similarity"))
    both_ways = F.array(*[pair(old, new, F.col("similarity")) for old, new in (("one", "other"), ("other", "one"))])
    within = groups.where("members > 1").select(pair("group", "group", F.lit(1.0)).alias("pair"))
    pairs = near.select(F.explode(both_ways).alias("pair")).union(within).select("pair.*")
    members = homes.select("group", "listing_id", "first_seen", "last_seen")
    # On equal times a new listing comes first, as the former one has to be earlier,
    # and of former ones the lowest id comes last, where it is found.
    former = pairs.join(members, F.col("old") == F.col("group")).select(
        "old", "new", "similarity", F.col("last_seen").alias("time"), F.lit(1).alias("kind"), (-F.col("listing_id")).alias("order"),
        F.struct("last_seen", (-F.col("listing_id")).alias("minus_id")).alias("former"), F.lit(None).cast("long").alias("listing_id"),
    )
    later = pairs.join(members, F.col("new") == F.col("group")).select(
        "old", "new", "similarity", F.col("first_seen").alias("time"), F.lit(0).alias("kind"), F.col("listing_id").alias("order"),
        F.lit(None).cast(former.schema["former"].dataType).alias("former"), "listing_id",
    )
    in_time = Window.partitionBy("old", "new").orderBy("time", "kind", "order")
    met = former.union(later).withColumn("former", F.last("former", ignorenulls=True).over(in_time))
    best = met.where("listing_id IS NOT NULL AND former IS NOT NULL").groupBy("listing_id").agg(
        F.max(F.struct("similarity", "former")).alias("best")
    )
    return best.select("listing_id", (-F.col("best.former.minus_id")).alias("former_id"), "best.similarity")


def hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the smallest convex polygon around ``points``, counterclockwise from the lowest x, then y."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(ordered) -> list[tuple[int, int]]:
        corners: list[tuple[int, int]] = []
        for x, y in ordered:
            while len(corners) > 1:
                (ax, ay), (bx, by) = corners[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                corners.pop()
            corners.append((x, y))
        return corners[:-1]

    return chain(points) + chain(reversed(points))


def neighbourhood_outlines(listings: DataFrame) -> DataFrame:
    """``neighbourhood, corner, lat, lng``: the convex outline of each neighbourhood's listings.

    Rows at latitude and longitude 0 stand for missing values and don't count.  Outlines
    can be merged: strips of each neighbourhood get theirs first, from the lowest and
    highest place for each x, and the corners of the strips give the whole one.
    """
    lat, lng = parse_coordinate("latitude"), parse_coordinate("longitude")
    located = listings.select("neighbourhood", lat.alias("lat"), lng.alias("lng")).where(
        valid_coordinates(F.col("lat"), F.col("lng")) & (F.col("lat") != 0) & (F.col("lng") != 0)
    )
    ends = located.select("neighbourhood", step("lng").alias("x"), step("lat").alias("y")).groupBy("neighbourhood", "x").agg(
        F.min("y").alias("low"), F.max("y").alias("high")
    )
    points = ends.select("neighbourhood", "x", F.explode(F.array("low", "high")).alias("y"))

    def outline(rows: pa.Table) -> pa.Table:
        corners = hull(list(zip(rows["x"].to_pylist(), rows["y"].to_pylist())))
        return pa.table({
            "neighbourhood": pa.array([rows["neighbourhood"][0].as_py()] * len(corners), pa.string()),
            "corner": pa.array(range(1, len(corners) + 1), pa.int32()),
            "x": pa.array([x for x, _ in corners], pa.int64()), "y": pa.array([y for _, y in corners], pa.int64()),
        })

    schema = "neighbourhood string, corner int, x long, y long"
    strips = points.groupBy("neighbourhood", F.floor(F.col("x") / 1000).alias("strip")).applyInArrow(outline, schema)
    whole = strips.groupBy("neighbourhood").applyInArrow(outline, schema)
    return whole.select(
        "neighbourhood", "corner", (F.col("y") / STEPS_PER_DEGREE).alias("lat"), (F.col("x") / STEPS_PER_DEGREE).alias("lng")
    )
