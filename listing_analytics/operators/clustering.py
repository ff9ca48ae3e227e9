"""Geographic clustering of listing points with k-means.

Points are snapshot rows whose latitude and longitude both read as finite
numbers; distance is Euclidean on raw degrees.  Rows at one place move together,
so fits run on the places, each weighing as much as it has rows: the means, costs
and starting points are those of the rows.  All k of a sweep are fitted side by
side, with one pass over the places per iteration; neighbouring places that all have
the same nearest centroid are assigned together.  A fit has k centroids
whenever there are k places: one left without points moves to the place that is
furthest from its own.

Cluster ids are renumbered from 0 by ascending centroid (lat, then lng), and
points are labelled with a built-in expression that picks the nearest
centroid, ties to the lower id, so labelling needs no join and no UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import is_finite, parse_coordinate, parse_price
from listing_analytics.functions.curves import curve_position
from listing_analytics.functions.dates import utc_month
from listing_analytics.operators.snapshots import PROJECT_LISTING_POINTS_SQL
from listing_analytics.session import ensure_checkpoint_dir

SEED = 1
MAX_ITER = 20
TOLERANCE = 1e-4
INIT_STEPS = 2
#: Places next to each other that are assigned together where that is exact, and such runs in turn.
RUN = 8
BATCHES_AT_A_TIME = 16
DEFAULT_K_RANGE = range(2, 31)


@dataclass(frozen=True)
class Fit:
    """One k-means fit: its k, its cost and its centroids in id order."""

    k: int
    cost: float
    centroids: list[tuple[float, float]] = field(default_factory=list)


def located_rows(listings: DataFrame, carry: Sequence[str] = (), *values: Column) -> DataFrame:
    """``values``, ``lat`` and ``lng`` (+ carried columns) of rows with finite coordinates.

    The point passes through ``inline_outer`` so that the filter sees numbers.  Put
    directly on the parsed columns, it would parse each text again for every test.
    Every value is computed, also one that is not used later.
    """
    lat, lng = parse_coordinate("latitude"), parse_coordinate("longitude")
    point = F.struct(*values, lat.alias("lat"), lng.alias("lng"))
    parsed = listings.select(*carry, F.array(point).alias("point"))
    return parsed.select(*carry, F.inline_outer("point")).where(is_finite("lat") & is_finite("lng"))


def listing_points(listings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``price, lat, lng`` (+ carried columns) of rows with finite coordinates."""
    return located_rows(listings, carry, parse_price("price").alias("price"))


def assemble_features(listings: DataFrame) -> DataFrame:
    """``listing_id, scraped_at, price, features`` with features = [lat, lng]."""
    points = listing_points(listings, carry=["listing_id", "scraped_at"])
    return points.select("listing_id", "scraped_at", "price", F.array("lat", "lng").alias("features"))


def unpack_vector(features: DataFrame) -> DataFrame:
    """``listing_id, scraped_at, lat, lng`` from the feature list."""
    return features.select(
        "listing_id", "scraped_at", F.col("features")[0].alias("lat"), F.col("features")[1].alias("lng")
    )


def coordinates(points: DataFrame) -> DataFrame:
    """``lat``, ``lng`` and ``rows`` of every place that has a point."""
    return points.groupBy("lat", "lng").agg(F.count("*").alias("rows"))


def materialize(located: DataFrame) -> DataFrame:
    """Writes the places once to the shared checkpoint folder, for all iterations of all fits.

    They are spread over all cores, as an iteration computes much on few bytes, and
    sorted so that near places stand together.
    """
    ensure_checkpoint_dir(located.sparkSession)
    position = curve_position([F.col("lat") / 180 + 0.5, F.col("lng") / 360 + 0.5], bits=24)
    spread = located.repartition(located.sparkSession.sparkContext.defaultParallelism)
    return spread.sortWithinPartitions(position).checkpoint(eager=True)


@dataclass(frozen=True)
class Assigned:
    """What the places nearest to each centroid add up to, and the place furthest from its centroid."""

    rows: np.ndarray
    means: np.ndarray
    cost: float
    furthest: tuple[float, float, float]  # squared distance, lat, lng


def squared_distances(places: np.ndarray, model: np.ndarray) -> np.ndarray:
    """From each place (a row) to each centroid (a column)."""
    squares, lng = places[:, :1] - model[:, 0], places[:, 1:] - model[:, 1]
    squares *= squares
    lng *= lng
    squares += lng
    return squares


@dataclass(frozen=True)
class Boxes:
    """Runs of neighbouring places: the box around each, its rows, their mean and their squared distance to it."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def joined(self) -> Boxes:
        """Every ``RUN`` of them as one."""
        starts = np.arange(0, len(self.total), RUN)
        total = np.add.reduceat(self.total, starts)
        mean = np.add.reduceat(self.mean * self.total[:, None], starts) / total[:, None]
        off = ((self.mean - np.repeat(mean, RUN, axis=0)[: len(self.mean)]) ** 2).sum(axis=1)
        spread = np.add.reduceat(self.spread + off * self.total, starts)
        return Boxes(np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts), total, mean, spread)


class Runs:
    """Places in runs of neighbours, those in longer runs and so on; the longest runs come first."""

    def __init__(self, lat: np.ndarray, lng: np.ndarray, rows: np.ndarray):
        self.places, self.rows = np.stack([lat, lng], axis=1), rows
        small = Boxes(self.places, self.places, rows.astype(float), self.places, np.zeros(len(rows))).joined()
        self.levels = [small]
        while len(self.levels[0].total) > RUN:
            self.levels.insert(0, self.levels[0].joined())

    def nearest(
        self, model: np.ndarray, furthest: float, level: int = -1, some: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """The centroid nearest to the middle of each run of a level, and whether its parts must be compared apart.

        They need not if the whole box around the run is nearer to that centroid than
        to any other, and none of them can be further from it than ``furthest`` or
        than a place of another run.
        """
        runs = self.levels[level]
        low, high = runs.low[some], runs.high[some]
        middle, half = (low + high) / 2, (high - low) / 2
        squares = squared_distances(middle, model)
        nearest = squares.argmin(axis=1)
        own = model[nearest]
        # Along the box, the difference of two squared distances changes by at most this much.
        apart = 2 * np.abs(model[:, None] - model)
        change = half[:, :1] * apart[nearest, :, 0] + half[:, 1:] * apart[nearest, :, 1]
        clear = squares - squares.min(axis=1, keepdims=True) > change + 1e-12
        whole = np.count_nonzero(clear, axis=1) == len(model) - 1
        most = ((np.abs(middle - own) + half) ** 2).sum(axis=1)
        least = ((runs.mean[some] - own) ** 2).sum(axis=1)
        furthest = max(furthest, least[whole].max(initial=0.0))
        return nearest, ~whole | (most * (1 + 1e-9) >= furthest)

    def add(self, model: np.ndarray, sums: np.ndarray, furthest: tuple[float, float, float]) -> tuple[float, float, float]:
        """Adds rows, rows * lat, rows * lng and cost of each centroid to ``sums``; returns the furthest place so far."""
        some = np.arange(len(self.levels[0].total))
        parts = [*(len(runs.total) for runs in self.levels[1:]), len(self.rows)]
        for level, runs in enumerate(self.levels):
            nearest, apart = self.nearest(model, furthest[0], level, some)
            together, nearest = some[~apart], nearest[~apart]
            total, mean = runs.total[together], runs.mean[together]
            cost = runs.spread[together] + total * ((mean - model[nearest]) ** 2).sum(axis=1)
            for column, values in enumerate((total, *(mean * total[:, None]).T, cost)):
                sums[:, column] += np.bincount(nearest, values, len(model))
            some = (some[apart][:, None] * RUN + np.arange(RUN)).ravel()
            some = some[some < parts[level]]
        if not len(some):
            return furthest
        places, rows = self.places[some], self.rows[some]
        lat, lng = places.T
        squares = squared_distances(places, model)
        nearest = squares.argmin(axis=1)
        square = squares[np.arange(len(lat)), nearest]
        for column, values in enumerate((rows, rows * lat, rows * lng, rows * square)):
            sums[:, column] += np.bincount(nearest, values, len(model))
        far = int(square.argmax())
        return max(furthest, (float(square[far]), float(lat[far]), float(lng[far])))


def assign(located: DataFrame, models: dict[int, np.ndarray]) -> dict[int, Assigned]:
    """Assigns every place to its nearest centroid in each of ``models``, in one pass.

    A task returns a row for each centroid and one for each model, so what is
    shuffled and collected does not grow with the places.
    """

    def add(batches):
        sums = {k: np.zeros((len(model), 4)) for k, model in models.items()}
        furthest = {k: (-1.0, 0.0, 0.0) for k in models}
        for group in batched(batches, BATCHES_AT_A_TIME):
            places = pa.Table.from_batches(group)
            if places.num_rows:
                runs = Runs(*(places[name].to_numpy() for name in ("lat", "lng", "rows")))
                for k, model in models.items():
                    furthest[k] = runs.add(model, sums[k], furthest[k])
        found = [(k, i, *map(float, row), None) for k, table in sums.items() for i, row in enumerate(table) if row[0]]
        found += [(k, -1, 0.0, 0.0, 0.0, 0.0, dict(zip(("square", "lat", "lng"), far))) for k, far in furthest.items() if far[0] >= 0]
        kinds = [pa.int32(), pa.int32(), *[pa.float64()] * 4, pa.struct([(name, pa.float64()) for name in ("square", "lat", "lng")])]
        names = ["k", "centroid", "rows", "lat", "lng", "cost", "furthest"]
        columns = list(zip(*found)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    partial = located.mapInArrow(
        add, "k int, centroid int, rows double, lat double, lng double, cost double, furthest struct<square double, lat double, lng double>"
    )
    sums = {k: np.zeros((len(model), 4)) for k, model in models.items()}
    furthest = {k: (0.0, 0.0, 0.0) for k in models}
    totals = [F.sum(c).alias(c) for c in ("rows", "lat", "lng", "cost")]
    for row in partial.groupBy("k", "centroid").agg(*totals, F.max("furthest").alias("furthest")).collect():
        if row["centroid"] < 0:
            furthest[row["k"]] = tuple(row["furthest"])
        else:
            sums[row["k"]][row["centroid"]] = row["rows"], row["lat"], row["lng"], row["cost"]
    return {
        k: Assigned(t[:, 0], t[:, 1:3] / np.maximum(t[:, :1], 1), float(t[:, 3].sum()), furthest[k]) for k, t in sums.items()
    }


def draw_places(found: np.ndarray, share: float):
    """A function of places that keeps those whose rows' squared distance to ``found`` is over ``chance * share``."""

    def draw(batches):
        for batch in batches:
            lat, lng, rows, chance = (batch[name].to_numpy() for name in ("lat", "lng", "rows", "chance"))
            squares = squared_distances(np.stack([lat, lng], axis=1), found).min(axis=1)
            yield batch.select(["lat", "lng"]).filter(pa.array(chance * share < squares * rows))

    return draw


def starting_candidates(located: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places drawn as k-means|| does, a few times ``k``, and how many rows are nearest to each.

    A place is drawn by a hash of its coordinates, so the draw does not depend on
    partitions.
    """

    def chance(step: int) -> Column:
        return (F.pmod(F.xxhash64("lat", "lng", F.lit(SEED + step)), F.lit(1 << 52)) + 1) / float(1 << 52)

    first = located.agg(F.min_by(F.struct("lat", "lng"), -F.log(chance(0)) / F.col("rows"))).first()[0]
    found = [(first["lat"], first["lng"])]
    for step in range(1, INIT_STEPS + 1):
        cost = assign(located, {0: np.array(found)})[0].cost
        drawn = located.select("lat", "lng", "rows", chance(step).alias("chance")).mapInArrow(
            draw_places(np.array(found), cost / (2 * k)), "lat double, lng double"
        )
        found += sorted((row["lat"], row["lng"]) for row in drawn.collect())
    candidates = np.array(found)
    return candidates, assign(located, {0: candidates})[0].rows


def starting_centroids(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """``k`` of the candidates, each drawn by its weight and squared distance to those before it, then
    moved to the middle of the candidates around it."""
    draw = np.random.default_rng(SEED)
    chosen = [candidates[draw.choice(len(candidates), p=weights / weights.sum())]]
    while len(chosen) < k:
        squares = ((candidates[:, None] - np.array(chosen)) ** 2).sum(axis=2).min(axis=1) * weights
        chosen.append(candidates[draw.choice(len(candidates), p=squares / squares.sum())] if squares.any() else chosen[0])
    centroids = np.array(chosen)
    for _ in range(MAX_ITER):
        nearest = ((candidates[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        held = np.bincount(nearest, weights, k)
        sums = np.stack([np.bincount(nearest, weights * column, k) for column in candidates.T], axis=1)
        centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids)
    return centroids


def fit(located: DataFrame, k: int) -> Fit:
    """Fit k-means at ``k``; the cost is that of the returned centroids."""
    return fit_range(located, [k])[0]


def fit_range(located: DataFrame, ks: Sequence[int] = DEFAULT_K_RANGE) -> list[Fit]:
    """Fit every k over the places of ``coordinates``.

    A fit ends when no centroid moves further than the tolerance, or after the
    most iterations allowed; it goes on while a centroid has no points.  With fewer
    than k places there is a centroid for each.
    """
    ks = list(ks)
    if min(ks, default=2) < 2:
        raise ValueError(f"k must be at least 2, got {min(ks)}")
    if located.limit(1).count() == 0:
        raise ValueError("no listing has finite coordinates; nothing to cluster")
    candidates, weights = starting_candidates(located, max(ks))
    moving = {k: starting_centroids(candidates, weights, k) for k in ks}
    settled: set[int] = set()
    fits: dict[int, Fit] = {}
    turn = 0
    while moving:
        for k, found in assign(located, moving).items():
            model, empty = moving[k], np.flatnonzero(found.rows == 0)
            if len(empty) and found.furthest[0] == 0:
                model, empty = model[found.rows > 0], empty[:0]
                settled.add(k)
            if not len(empty) and (k in settled or turn >= MAX_ITER):
                fits[k] = Fit(k, found.cost, sorted((float(lat), float(lng)) for lat, lng in model))
                del moving[k]
                continue
            means = np.where(found.rows[:, None] > 0, found.means, model)
            if len(empty):
                means[empty[0]] = found.furthest[1:]
            moving[k] = means
            if (((means - model) ** 2).sum(axis=1) <= TOLERANCE**2).all():
                settled.add(k)
            else:
                settled.discard(k)
        turn += 1
    return [fits[k] for k in ks]


def cost_table(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """``k, cost``: one row per fit (a table of at most a few dozen rows)."""
    return spark.createDataFrame([(f.k, f.cost) for f in fits], "k int, cost double")


def select_k(costs: DataFrame, sensitivity: float = 1.0) -> DataFrame:
    """``elbow_k``: the first knee of a decreasing, convex cost curve (Kneedle).

    k and cost are scaled to [0, 1] (x, y) and d = (1 - y) - x.  Local maxima
    and minima of d are marked with non-strict comparisons (an end point has
    one neighbour).  Walking from the first maximum, a maximum becomes the
    candidate with threshold d - sensitivity / (n - 1) and a minimum sets the
    threshold to 0; the first time the next point's d falls below the
    threshold, the candidate's k is the elbow.  NULL when never confirmed,
    for a flat curve and for fewer than three points.

    The curve has one row per fitted k, so the un-partitioned windows below
    run over a few dozen rows.
    """
    whole = Window.partitionBy()
    by_k = Window.orderBy("k")
    upto = by_k.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = costs.select(F.col("k").cast("int").alias("k"), F.col("cost").cast("double").alias("cost"))
    c = c.select(
        "k", "cost",
        F.count(F.lit(1)).over(whole).alias("n"),
        F.min("k").over(whole).alias("k_min"), F.max("k").over(whole).alias("k_max"),
        F.min("cost").over(whole).alias("c_min"), F.max("cost").over(whole).alias("c_max"),
    )
    x = F.try_divide(F.col("k") - F.col("k_min"), (F.col("k_max") - F.col("k_min")).cast("double"))
    y = F.try_divide(F.col("cost") - F.col("c_min"), F.col("c_max") - F.col("c_min"))
    c = c.select("k", "n", (F.lit(1.0) - y - x).alias("d"), F.row_number().over(by_k).alias("i"))
    prev_d, next_d = F.lag("d").over(by_k), F.lead("d").over(by_k)
    c = c.select(
        "k", "n", "d", "i", next_d.alias("next_d"),
        ((F.col("d") >= F.coalesce(prev_d, F.col("d"))) & (F.col("d") >= F.coalesce(next_d, F.col("d")))).alias("is_max"),
        ((F.col("d") <= F.coalesce(prev_d, F.col("d"))) & (F.col("d") <= F.coalesce(next_d, F.col("d")))).alias("is_min"),
    )
    event = F.col("is_max") | F.col("is_min")
    c = c.select(
        "*",
        F.min(F.when(F.col("is_max"), F.col("i"))).over(whole).alias("first_max"),
        F.last(F.when(event, F.col("is_min")), ignorenulls=True).over(upto).alias("after_min"),
        F.last(F.when(F.col("is_max"), F.col("k")), ignorenulls=True).over(upto).alias("cand_k"),
        F.last(F.when(F.col("is_max"), F.col("d")), ignorenulls=True).over(upto).alias("cand_d"),
    )
    threshold = F.when(F.col("after_min"), F.lit(0.0)).otherwise(
        F.col("cand_d") - F.lit(sensitivity) / (F.col("n") - 1)
    )
    confirmed = (
        (F.col("n") >= 3) & F.col("d").isNotNull() & (F.col("i") >= F.col("first_max"))
        & (F.col("i") < F.col("n")) & (F.col("next_d") < threshold)
    )
    return c.where(confirmed).agg(F.min_by("cand_k", "i").cast("int").alias("elbow_k"))


def nearest_centroid(centroids: Sequence[tuple[float, float]], lat: str = "lat", lng: str = "lng") -> tuple[Column, Column]:
    """(prediction, distance) columns for the nearest of ``centroids``.

    The squared distances to all centroids form an array; the first position
    of its minimum is the id, so a tie goes to the lower id.  k is small, so
    the expression stays small and runs in generated code.
    """
    if not centroids:
        raise ValueError("no centroids to assign to")
    sq = F.array(*[
        (F.col(lat) - F.lit(c_lat)) ** 2 + (F.col(lng) - F.lit(c_lng)) ** 2 for c_lat, c_lng in centroids
    ])
    best = F.array_min(sq)
    prediction = (F.array_position(sq, best) - 1).cast("int")
    return prediction, F.sqrt(best)


def label_points(points: DataFrame, centroids: Sequence[tuple[float, float]]) -> DataFrame:
    """Adds ``prediction`` (nearest centroid id) to each point."""
    prediction, _ = nearest_centroid(centroids)
    return points.withColumn("prediction", prediction)


def centroid_table(spark: SparkSession, centroids: Sequence[tuple[float, float]]) -> DataFrame:
    """``prediction, centroid_lat, centroid_lng``: the model as a small table."""
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(centroids)]
    return spark.createDataFrame(rows, "prediction int, centroid_lat double, centroid_lng double")


def read_centroids(centroids: DataFrame) -> list[tuple[float, float]]:
    """Centroids of a saved model, in id order; the table holds one row per cluster."""
    rows = centroids.orderBy("prediction").collect()
    if [r["prediction"] for r in rows] != list(range(len(rows))):
        raise ValueError("centroid ids must run from 0 without gaps")
    return [(r["centroid_lat"], r["centroid_lng"]) for r in rows]


def segment_summary(labelled: DataFrame) -> DataFrame:
    """``prediction, points, centroid_lat, centroid_lng, avg_price`` per cluster."""
    return labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("lat").alias("centroid_lat"),
        F.avg("lng").alias("centroid_lng"),
        F.avg("price").alias("avg_price"),
    )


def cluster_avg_price(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("prediction").agg(F.avg("price").alias("avg_price"))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Size, distinct listings, centre, price range and main neighbourhood per cluster.

    The main neighbourhood comes from a (cluster, neighbourhood) count reduced
    with ``max_by`` over (points, reversed name), so ties go to the lowest name
    without a window over all rows of a cluster.
    """
    base = labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("listing_id").alias("listings"),
        F.avg("lat").alias("centroid_lat"),
        F.avg("lng").alias("centroid_lng"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    per_nb = labelled.groupBy("prediction", "neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    top = per_nb.groupBy("prediction").agg(
        F.min_by("neighbourhood", F.struct(-F.col("n"), F.col("neighbourhood"))).alias("top_neighbourhood")
    )
    return base.join(top, "prediction", "left")


def cluster_room_type_prices(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("prediction", "room_type").agg(
        F.count(F.lit(1)).alias("points"), F.avg("price").alias("avg_price")
    )


# Reference SQL (DuckDB dialect) for the located points.
ASSEMBLE_FEATURES_SQL = (
    "SELECT listing_id, scraped_at, price, [lat, lng] AS features FROM (" + PROJECT_LISTING_POINTS_SQL + ") "
    "WHERE isfinite(lat) AND isfinite(lng)"
)

UNPACK_VECTOR_SQL = (
    "SELECT listing_id, scraped_at, lat, lng FROM (" + PROJECT_LISTING_POINTS_SQL + ") "
    "WHERE isfinite(lat) AND isfinite(lng)"
)


def neighbourhood_cluster_mix(labelled: DataFrame) -> DataFrame:
    """``neighbourhood, prediction, points, share``: how each neighbourhood's
    points split over the clusters.  The window runs over the small
    (neighbourhood, cluster) table, one partition per neighbourhood."""
    counts = labelled.groupBy("neighbourhood", "prediction").agg(F.count(F.lit(1)).alias("points"))
    per_nb = Window.partitionBy("neighbourhood")
    return counts.withColumn("share", F.col("points") / F.sum("points").over(per_nb))


def cluster_drift_by_month(labelled: DataFrame) -> DataFrame:
    """``month, prediction, points``: located rows per scrape month and cluster
    under one saved model, to see where supply grows."""
    return labelled.groupBy(utc_month("scraped_at").alias("month"), "prediction").agg(
        F.count(F.lit(1)).alias("points")
    )


def price_by_distance_to_centre(points: DataFrame, centroids: Sequence[tuple[float, float]], step: float = 0.01) -> DataFrame:
    """``prediction, band, points, avg_price``: mean price by distance band from
    the point's own centroid, band ``b`` covering ``[b * step, (b + 1) * step)``
    degrees, to see how price falls off away from each centre."""
    prediction, distance = nearest_centroid(centroids)
    banded = points.select(
        prediction.alias("prediction"), F.floor(distance / F.lit(step)).cast("int").alias("band"), "price"
    )
    return banded.groupBy("prediction", "band").agg(F.count(F.lit(1)).alias("points"), F.avg("price").alias("avg_price"))
