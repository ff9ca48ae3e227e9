"""The listings most comparable to each one, by place and price.

A point's nearest neighbours mostly stand near it on a space-filling curve.  So the
listings are sorted along a few curves, each shifted against the others, and every
listing is measured against those just before and after it: a sort for each curve, and
no group whose members meet each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import is_finite
from listing_analytics.functions.curves import curve_position
from listing_analytics.operators.places import last_places
from listing_analytics.session import cut_lineage

MATCHES = 5
#: Shifts of the curves, as shares of the side of the grid.
SHIFTS = (0.0, 0.13, 0.29, 0.41)
#: Listings that each one is measured against, on either side along a curve.
REACH = 24
GRID_BITS = 20
#: A price 10% higher weighs about as much as this many tenths of a degree.
PRICE_WEIGHT = 0.1
PAIR = "listing_id long, similar_id long, distance double"


def nearest_on_curve(points: DataFrame, matches: int, reach: int) -> DataFrame:
    """The nearest of the ``reach`` rows before and after each row, in the order that ``points`` have."""

    def measure(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if tail is not None:
                table = pa.concat_tables([tail, table])
            known = 0 if tail is None else len(tail)
            tail = table.slice(max(0, len(table) - reach))
            ids = table["listing_id"].to_numpy()
            kinds = table["room_type"].combine_chunks().dictionary_encode()
            kinds = (kinds.chunk(0) if isinstance(kinds, pa.ChunkedArray) else kinds).indices.fill_null(-1).to_numpy()
            place = np.stack([table[c].to_numpy() for c in ("lat", "lng", "level")], axis=1)
            size = len(ids)
            squares = np.full((size, 2 * reach), np.inf)
            for apart in range(1, min(reach, size - 1) + 1):
                square = ((place[apart:] - place[:-apart]) ** 2).sum(axis=1)
                # Pairs within the rows carried over were measured with the batch before.
                square[(kinds[apart:] != kinds[:-apart]) | (np.arange(apart, size) < known)] = np.inf
                squares[:-apart, apart - 1] = square
                squares[apart:, reach + apart - 1] = square
            best = np.argpartition(squares, matches - 1, axis=1)[:, :matches]
            found = np.take_along_axis(squares, best, axis=1)
            row, column = np.nonzero(np.isfinite(found))
            steps = best[row, column]
            other = np.where(steps < reach, row + steps + 1, row - (steps - reach) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(ids[other]), pa.array(np.sqrt(found[row, column]))],
                names=["listing_id", "similar_id", "distance"],
            )

    return points.mapInArrow(measure, PAIR)


def similar_listings(listings: DataFrame, matches: int = MATCHES, reach: int = REACH) -> DataFrame:
    """``listing_id, rank, similar_id, distance``: the nearest other listings of the same room type.

    Distance is Euclidean over latitude, longitude and a tenth of the logarithm of the
    price, of listings whose last price is above 0.  Distances are exact; now and then
    a listing is named although one a little nearer exists.  There are always
    ``matches`` rows, or as many as the room type has other listings.
    """
    points = last_places(listings).where(is_finite("price") & (F.col("price") > 0)).select(
        "listing_id", "room_type", "lat", "lng", (F.ln(F.col("price").cast("double")) * PRICE_WEIGHT).alias("level")
    )
    points = cut_lineage(points)
    axes = ["lat", "lng", "level"]
    ends = points.agg(*[F.min(c).alias(f"{c}_min") for c in axes], *[F.max(c).alias(f"{c}_max") for c in axes]).first()
    widest = max([ends[f"{c}_max"] - ends[f"{c}_min"] for c in axes if ends[f"{c}_min"] is not None], default=0) or 1.0
    found = None
    for shift in SHIFTS:
        # The grid is twice as wide as the points, which leaves room for the shift.
        shares = [((F.col(c) - F.lit(ends[f"{c}_min"])) / widest + shift) / 2 for c in axes]
        order = ["room_type", "position", "listing_id"]
        ordered = points.withColumn("position", curve_position(shares, GRID_BITS)).repartitionByRange(*order)
        near = nearest_on_curve(ordered.sortWithinPartitions(*order), matches, reach)
        found = near if found is None else found.union(near)

    # A room type can have a few of its listings alone in a part of the sorted rows: the first
    # of each type stand by for them.
    first = points.withColumn("n", F.row_number().over(Window.partitionBy("room_type").orderBy("listing_id"))).where(
        F.col("n") <= matches + 1
    )
    short = points.join(found.groupBy("listing_id").agg(F.count_distinct("similar_id").alias("n")), "listing_id", "left").where(
        F.coalesce("n", F.lit(0)) < matches
    )
    square = sum((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in axes)
    spare = short.alias("a").join(first.alias("b"), F.expr("a.room_type = b.room_type AND a.listing_id != b.listing_id")).select(
        F.col("a.listing_id"), F.col("b.listing_id").alias("similar_id"), F.sqrt(square).alias("distance")
    )
    pairs = found.union(spare).groupBy("listing_id", "similar_id").agg(F.min("distance").alias("distance"))
    by_distance = Window.partitionBy("listing_id").orderBy("distance", "similar_id")
    ranked = pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= matches)
    return ranked.select("listing_id", F.col("rank").cast("int"), "similar_id", "distance")
