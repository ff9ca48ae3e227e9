"""Location segmentation job: choose k, cluster, publish, register.

The job reads listing snapshots, fits k-means for every k of a range, picks
k at the elbow of the cost curve, labels every point and publishes:

* ``result.parquet``: price float, lat double, lng double, prediction int,
  one row per located snapshot row;
* ``avg_price.parquet``: prediction int, avg_price double;
* ``cost_curve.parquet``: k int, cost double (the sweep's side output);
* ``centroids.parquet``: the fitted model (prediction, centroid_lat,
  centroid_lng), so new records can be scored without refitting;
* ``_source.parquet``: a digest of the rows the run read, k and the run folder;
  written last, it marks the run complete.

Each run writes its own folder; the newest complete run for the same input
is the published one and replaces earlier runs for readers and for SQL, where
it is seen as the tables ``localization_cluster`` and ``clusterized_avg_price``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import clustering
from listing_analytics.session import run_folder, write_mode
from listing_analytics.sources.catalog import register_parquet_table

RESULT, AVG_PRICE, COST_CURVE, CENTROIDS, SOURCE = (
    "result.parquet", "avg_price.parquet", "cost_curve.parquet", "centroids.parquet", "_source.parquet"
)
POINTS_TABLE, PRICES_TABLE = "localization_cluster", "clusterized_avg_price"


@dataclass(frozen=True)
class Published:
    """Folder of a completed segmentation run."""

    path: str

    def file(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"


def input_fingerprint(listings: DataFrame) -> str:
    """Digest of what the job uses of the rows, in any order: their number and
    two sums of hashes.  Rows that change under the same path change it."""
    used = ["latitude", "longitude", "price"]
    digest = listings.agg(
        F.count("*"),
        F.sum(F.xxhash64(*used).cast("decimal(38,0)")),
        F.sum(F.hash(*used).cast("bigint")),
    ).first()
    return "/".join(map(str, digest))


def run(
    listings: DataFrame,
    out_dir: str,
    k: int | None = None,
    k_range=clustering.DEFAULT_K_RANGE,
    fallback_k: int | None = None,
    replace: bool = False,
) -> Published:
    """Fit, choose k (unless given), label and publish into ``out_dir``.

    With ``k`` given the sweep is skipped.  When the curve has no elbow the
    job stops with a clear error unless ``fallback_k`` is given.  Writing into
    an existing folder fails unless ``replace`` is set.
    """
    spark = listings.sparkSession
    out = Published(out_dir)
    mode = write_mode(replace)
    fingerprint = input_fingerprint(listings)
    points = clustering.listing_points(listings)
    located = clustering.materialize(clustering.coordinates(clustering.located_rows(listings)))
    if located.limit(1).count() == 0:
        raise ValueError("no listing has finite coordinates; nothing to cluster")
    if k is None:
        fits = clustering.fit_range(located, k_range)
        costs = clustering.cost_table(spark, fits)
        costs.coalesce(1).write.mode(mode).parquet(out.file(COST_CURVE))
        elbow = clustering.select_k(spark.read.parquet(out.file(COST_CURVE))).first()["elbow_k"]
        if elbow is None:
            if fallback_k is None:
                raise ValueError("the cost curve has no elbow; pass fallback_k to choose k")
            chosen = clustering.fit(located, fallback_k)
        else:
            chosen = next(f for f in fits if f.k == elbow)
    else:
        chosen = clustering.fit(located, k)

    labelled = clustering.label_points(points, chosen.centroids)
    labelled.select(F.col("price").cast("float"), "lat", "lng", "prediction").write.mode(mode).parquet(
        out.file(RESULT)
    )
    result = spark.read.parquet(out.file(RESULT))
    clustering.cluster_avg_price(result).coalesce(1).write.mode(mode).parquet(out.file(AVG_PRICE))
    clustering.centroid_table(spark, chosen.centroids).coalesce(1).write.mode(mode).parquet(out.file(CENTROIDS))
    marker = spark.createDataFrame(
        [(fingerprint, chosen.k, out.path, time.time())], "fingerprint string, k int, run_dir string, written_at double"
    )
    marker.coalesce(1).write.mode(mode).parquet(out.file(SOURCE))
    return out


def find_published(listings: DataFrame, runs_dir: str) -> Published | None:
    """The newest complete run under ``runs_dir`` that read the same rows.

    Only the small completion markers are read (one row per run)."""
    spark = listings.sparkSession
    try:
        markers = spark.read.parquet(f"{runs_dir.rstrip('/')}/*/{SOURCE}")
    except AnalysisException:
        return None
    newest = markers.where(F.col("fingerprint") == input_fingerprint(listings)).orderBy(
        F.desc("written_at"), F.desc("run_dir")
    ).limit(1).collect()
    return Published(newest[0]["run_dir"]) if newest else None


def ensure_published(listings: DataFrame, runs_dir: str) -> Published:
    """Reuse the newest complete run for this input, or run the job once in a
    new folder under ``runs_dir``."""
    found = find_published(listings, runs_dir)
    if found is not None:
        return found
    return run(listings, run_folder(runs_dir))


def register_tables(spark: SparkSession, published: Published) -> None:
    """Expose the published Parquet as ``localization_cluster`` and
    ``clusterized_avg_price``; data stays in place and re-registering only
    replaces the definitions."""
    register_parquet_table(spark, POINTS_TABLE, "prediction INT, lat DOUBLE, lng DOUBLE", published.file(RESULT))
    register_parquet_table(spark, PRICES_TABLE, "prediction INT, avg_price DOUBLE", published.file(AVG_PRICE))


def summary(spark: SparkSession, published: Published) -> DataFrame:
    """One row per cluster: points, centre (mean of its points) and avg price."""
    return clustering.segment_summary(spark.read.parquet(published.file(RESULT)))


def centroids(spark: SparkSession, published: Published) -> list[tuple[float, float]]:
    """The saved model, loaded back from its table."""
    return clustering.read_centroids(spark.read.parquet(published.file(CENTROIDS)))


def score_records(records: DataFrame, model: list[tuple[float, float]], lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Adds ``prediction`` and ``distance`` to records; NULL for both unless
    both coordinates are finite.  Scoring never refits."""
    prediction, distance = clustering.nearest_centroid(model, lat, lng)
    ok = clustering.is_finite(F.col(lat)) & clustering.is_finite(F.col(lng))
    return records.withColumn("prediction", F.when(ok, prediction)).withColumn("distance", F.when(ok, distance))
