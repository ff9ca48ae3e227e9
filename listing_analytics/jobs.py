"""Ready-to-run jobs over a folder of listing tables.

Every function takes a session and ``tables_dir``, a folder holding
``listings.parquet``, ``listing_lines.parquet`` and ``csv_files.parquet``,
and returns a DataFrame.  Jobs that publish files or tables write them under
``session.output_dir``; everything else is lazy until the caller acts on the
result.  Each run of a writing job uses a new folder, so a rerun never
touches an earlier run's files; what readers and SQL see moves to the newest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import parse_coordinate
from listing_analytics.operators import (
    clustering, estimates, export_lines, history, places, prices, similar, snapshots, text_counts, title_sets,
)
from listing_analytics.plans import (
    exports_import, geo_segments, listing_map, price_model, price_sketches, quarantine, reports, summary_tables,
)
from listing_analytics.session import dataset_tag, new_run_dir, output_dir
from listing_analytics.sources import csv, tables, tsv
from listing_analytics.sources.catalog import preview_table as preview
from listing_analytics.sources.catalog import register_parquet_table, register_text_table


# --- words and word pairs in titles -------------------------------------------------

def tokenize_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-mode tokens of each export line's title."""
    return text_counts.tokenize_split_lines(tables.listing_lines(spark, tables_dir))


def tokenize_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip-mode tokens of each snapshot's name."""
    return text_counts.tokenize_strip_names(tables.listings(spark, tables_dir))


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every neighbouring split-mode token pair of each export line's title."""
    return text_counts.split_pairs_by_line(tables.listing_lines(spark, tables_dir))


def unigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over export line titles (the ``unigram`` table)."""
    return text_counts.unigram_counts(tables.listing_lines(spark, tables_dir))


def bigram_counts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-mode pair counts over export line titles (the ``bigram`` table)."""
    return text_counts.bigram_counts_split(tables.listing_lines(spark, tables_dir))


def bigram_counts_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip-mode pair counts over snapshot names (the text report's rule)."""
    return text_counts.bigram_counts_strip(tables.listings(spark, tables_dir))


def top_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most frequent title words of the export lines."""
    return text_counts.top_unigrams(tables.listing_lines(spark, tables_dir))


def top_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most frequent split-mode pairs of the export lines."""
    return text_counts.top_bigrams(tables.listing_lines(spark, tables_dir))


def ranked_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All strip-mode pairs of snapshot names, ranked by count."""
    return text_counts.ranked_bigrams(tables.listings(spark, tables_dir))


def bigram_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose split-mode and strip-mode counts differ over snapshot names."""
    return text_counts.bigram_mode_differences(tables.listings(spark, tables_dir))


def term_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word counts per scrape month."""
    return text_counts.term_counts_by_month(tables.listings(spark, tables_dir))


def top_terms_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words of each neighbourhood."""
    return text_counts.top_terms_by_neighbourhood(tables.listings(spark, tables_dir))


# --- export lines: filters and host summaries --------------------------------------

def ingest_listing_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional fields f0..f7 of every export line."""
    return tsv.ingest_listing_tsv(tables.listing_lines(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines without header lines."""
    return export_lines.drop_header_rows(tables.listing_lines(spark, tables_dir))


def drop_short_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines with at least two fields before empty trailing ones."""
    return export_lines.drop_short_rows(tables.listing_lines(spark, tables_dir))


def require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines whose sign-up date and host location fields are non-empty."""
    return export_lines.require_non_empty(tables.listing_lines(spark, tables_dir))


def location_since_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host location, sign-up text) per export line that has both."""
    return export_lines.location_since_pairs(tables.listing_lines(spark, tables_dir))


def type_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location pairs with the sign-up text typed as a date (``host_loc_since``)."""
    return export_lines.type_dates(export_lines.location_since_pairs(tables.listing_lines(spark, tables_dir)))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines per exact host location (``host_location`` table)."""
    return export_lines.location_counts(tables.listing_lines(spark, tables_dir))


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct host locations in the export lines."""
    return export_lines.distinct_locations(tables.listing_lines(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 host locations with the most export lines."""
    return export_lines.top_locations(tables.listing_lines(spark, tables_dir))


def earliest_since_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest valid sign-up date per host location."""
    return export_lines.earliest_since_by_location(tables.listing_lines(spark, tables_dir))


def oldest_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five host locations with the oldest sign-up date."""
    return export_lines.oldest_locations(tables.listing_lines(spark, tables_dir))


def location_counts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines per host location with case and spacing variants folded."""
    return export_lines.location_counts_normalized(tables.listing_lines(spark, tables_dir))


# --- listing snapshots ---------------------------------------------------------------

def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price text with its parsed value."""
    return snapshots.normalize_prices(tables.listings(spark, tables_dir))


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct coordinate text with its parsed value."""
    return snapshots.cast_coordinates(tables.listings(spark, tables_dir))


def project_listing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed price and coordinates of every snapshot row."""
    return snapshots.project_listing_points(tables.listings(spark, tables_dir))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows without exact repeats."""
    return snapshots.dedupe_exact_rows(tables.listings(spark, tables_dir))


def latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of each listing."""
    return snapshots.latest_listing_state(tables.listings(spark, tables_dir))


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, listings, new listings and late rows per scrape month."""
    return snapshots.snapshot_row_counts(tables.listings(spark, tables_dir))


def price_summary_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per neighbourhood and room type."""
    return snapshots.price_summary_by_neighbourhood(tables.listings(spark, tables_dir))


def hosts_joined_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts by sign-up year."""
    return snapshots.hosts_joined_by_year(tables.listings(spark, tables_dir))


def distinct_hosts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct listings and distinct hosts per host location."""
    return snapshots.distinct_hosts_per_location(tables.listings(spark, tables_dir))


def sample_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the snapshot rows."""
    return snapshots.sample_listings(tables.listings(spark, tables_dir))


# --- CSV exports -----------------------------------------------------------------------

def ingest_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the CSV export files, quoted multi-line fields honoured."""
    return csv.ingest_listing_csv(tables.csv_files(spark, tables_dir))


def ingest_listing_csv_line_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export files as a default reader sees them: one record per line."""
    return csv.ingest_listing_csv_line_mode(tables.csv_files(spark, tables_dir))


# --- location clustering -------------------------------------------------------------
# The steps of the segmentation compute from the listings each time.  Queries over
# its published tables read what was published for the same rows; when nothing is,
# they run the job once first.

def _geo_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder holding the segmentation runs for one tables folder."""
    return output_dir(spark, "geo_price_segments", dataset_tag(tables_dir))


def _published(spark: SparkSession, tables_dir: str) -> geo_segments.Published:
    return geo_segments.ensure_published(tables.listings(spark, tables_dir), _geo_dir(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The [lat, lng] feature of every snapshot row with finite coordinates."""
    return clustering.assemble_features(tables.listings(spark, tables_dir))


def unpack_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude recovered from each point's feature."""
    return clustering.unpack_vector(clustering.assemble_features(tables.listings(spark, tables_dir)))


def geo_price_segments(
    spark: SparkSession, tables_dir: str, min_k: int = 2, max_k: int = 30, fallback_k: int | None = None
) -> DataFrame:
    """Runs the segmentation job (k from ``min_k`` to ``max_k`` at the elbow, else
    ``fallback_k``), registers its two tables for SQL and summarises its clusters."""
    out = new_run_dir(spark, "geo_price_segments", dataset_tag(tables_dir))
    published = geo_segments.run(
        tables.listings(spark, tables_dir), out, k_range=range(min_k, max_k + 1), fallback_k=fallback_k
    )
    geo_segments.register_tables(spark, published)
    return geo_segments.summary(spark, published)


def geo_segments_fixed_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Runs the segmentation with a given k (no sweep) and summarises its clusters."""
    out = new_run_dir(spark, "geo_segments_fixed_k", dataset_tag(tables_dir), f"k{k}")
    published = geo_segments.run(tables.listings(spark, tables_dir), out, k=k)
    return geo_segments.summary(spark, published)


def kmeans_cost_curve(spark: SparkSession, tables_dir: str, min_k: int = 2, max_k: int = 30) -> DataFrame:
    """Within-cluster sum of squares of a fit for each k from ``min_k`` to ``max_k``."""
    points = clustering.located_rows(tables.listings(spark, tables_dir))
    located = clustering.materialize(clustering.coordinates(points))
    return clustering.cost_table(spark, clustering.fit_range(located, range(min_k, max_k + 1)))


def select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elbow of the cost curve."""
    return clustering.select_k(kmeans_cost_curve(spark, tables_dir))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located snapshot row with its cluster id, from a new run of the job."""
    out = new_run_dir(spark, "geo_price_segments", dataset_tag(tables_dir))
    published = geo_segments.run(tables.listings(spark, tables_dir), out)
    return spark.read.parquet(published.file(geo_segments.RESULT))


def cluster_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each cluster, recomputed from the labelled points."""
    return clustering.cluster_avg_price(assign_clusters(spark, tables_dir))


def _labelled_rows(spark: SparkSession, tables_dir: str, carry: list[str]) -> DataFrame:
    published = _published(spark, tables_dir)
    points = clustering.listing_points(tables.listings(spark, tables_dir), carry=carry)
    return clustering.label_points(points, geo_segments.centroids(spark, published))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, listings, centre, price range and main neighbourhood per cluster."""
    rows = _labelled_rows(spark, tables_dir, ["listing_id", "neighbourhood"])
    return clustering.cluster_profile(rows)


def cluster_room_type_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and mean price per cluster and room type."""
    return clustering.cluster_room_type_prices(_labelled_rows(spark, tables_dir, ["room_type"]))


def register_cluster_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers ``localization_cluster`` and ``clusterized_avg_price`` and
    returns their row counts."""
    geo_segments.register_tables(spark, _published(spark, tables_dir))
    counts = [
        spark.sql(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}")
        for t in (geo_segments.POINTS_TABLE, geo_segments.PRICES_TABLE)
    ]
    return counts[0].unionByName(counts[1])


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cluster id, by SQL over the published ``localization_cluster``."""
    geo_segments.register_tables(spark, _published(spark, tables_dir))
    return spark.sql(
        f"SELECT prediction, count(*) AS count FROM {geo_segments.POINTS_TABLE} GROUP BY prediction"
    )


def cluster_prices_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of the published ``clusterized_avg_price`` in cluster-id order."""
    geo_segments.register_tables(spark, _published(spark, tables_dir))
    return spark.sql(f"SELECT prediction, avg_price FROM {geo_segments.PRICES_TABLE} ORDER BY prediction")


def assign_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the CSV export records with the saved model of the snapshots."""
    model = geo_segments.centroids(spark, _published(spark, tables_dir))
    records = csv.ingest_listing_csv(tables.csv_files(spark, tables_dir)).select(
        "file_name", "record_no",
        parse_coordinate("latitude").alias("lat"), parse_coordinate("longitude").alias("lng"),
    )
    return geo_segments.score_records(records, model).select("file_name", "record_no", "prediction", "distance")


# --- published tables, files and reports ---------------------------------------------

def build_summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds unigram, bigram, host_location and host_loc_since in one job."""
    out = new_run_dir(spark, "summary_tables", dataset_tag(tables_dir))
    return summary_tables.build(tables.listing_lines(spark, tables_dir), out)


def export_key_value_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the four key-sorted key/value text folders into a new run folder."""
    out = new_run_dir(spark, "exports", dataset_tag(tables_dir))
    return summary_tables.export_key_value_files(tables.listing_lines(spark, tables_dir), out)


def load_summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the summaries, declares four fresh delimited tables and loads them.

    They stand in the database ``loaded_summaries``, beside the tables that
    ``build_summary_tables`` publishes."""
    exports = new_run_dir(spark, "exports", dataset_tag(tables_dir))
    summary_tables.export_key_value_files(tables.listing_lines(spark, tables_dir), exports)
    fresh = new_run_dir(spark, "loaded_tables", dataset_tag(tables_dir))
    spark.sql("CREATE DATABASE IF NOT EXISTS loaded_summaries")
    return summary_tables.load(spark, exports, fresh, database="loaded_summaries")


def preview_table(spark: SparkSession, tables_dir: str, table: str = "unigram") -> DataFrame:
    """Ten rows of a published table, published first unless it was from this folder."""
    if table in (geo_segments.POINTS_TABLE, geo_segments.PRICES_TABLE):
        geo_segments.register_tables(spark, _published(spark, tables_dir))
    elif table == "bigram_report":
        bigram_text_report(spark, tables_dir)
    elif table in summary_tables.TABLES and not _is_published_from(spark, tables_dir, table):
        build_summary_tables(spark, tables_dir)
    return preview(spark, table)


def _is_published_from(spark: SparkSession, tables_dir: str, table: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
    return location is not None and f"/summary_tables/{dataset_tag(tables_dir)}/" in location["data_type"]


def bigram_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ranked pair report and returns its numbered lines.

    The table ``bigram_report`` then shows the newest report in place of earlier ones."""
    out = new_run_dir(spark, "bigram_report", dataset_tag(tables_dir))
    lines = reports.bigram_text_report(tables.listings(spark, tables_dir), out)
    register_text_table(spark, "bigram_report", out)
    return lines


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets aside export lines that are not full eight-field records."""
    out = new_run_dir(spark, "line_quarantine", dataset_tag(tables_dir))
    return quarantine.quarantine_bad_lines(
        tables.listing_lines(spark, tables_dir), f"{out}/quarantine", f"{out}/clean"
    )


def validate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines snapshot rows failing a check; returns one row per failure."""
    out = new_run_dir(spark, "row_quarantine", dataset_tag(tables_dir))
    return quarantine.quarantine_listing_rows(tables.listings(spark, tables_dir), f"{out}/quarantine", f"{out}/clean")


# --- estimates and samples -------------------------------------------------------------

def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct host locations in the snapshots."""
    return estimates.approx_distinct_locations(tables.listings(spark, tables_dir))


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts per neighbourhood."""
    return estimates.approx_distinct_hosts(tables.listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile price per neighbourhood."""
    return estimates.approx_price_quantiles(tables.listings(spark, tables_dir))


def approx_top_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most frequent title words over all snapshots."""
    return estimates.approx_top_unigrams(tables.listings(spark, tables_dir))


# --- further views of supply -------------------------------------------------------------

def host_portfolio_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings, rows and share of all rows per host."""
    return snapshots.host_portfolio_sizes(tables.listings(spark, tables_dir))


def price_change_by_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last price of each listing and the change between them."""
    return snapshots.price_change_by_listing(tables.listings(spark, tables_dir))


def neighbourhood_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each neighbourhood's located rows in each geographic cluster."""
    return clustering.neighbourhood_cluster_mix(_labelled_rows(spark, tables_dir, ["neighbourhood"]))


def review_growth_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews gained per scrape month by listings scraped in consecutive months."""
    return snapshots.review_growth_by_month(tables.listings(spark, tables_dir))


def cluster_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows per scrape month in each geographic cluster of the saved model."""
    return clustering.cluster_drift_by_month(_labelled_rows(spark, tables_dir, ["scraped_at"]))


# --- everything at once -------------------------------------------------------------------

# The standard questions, answered by SQL over the published tables.
STANDARD_QUESTIONS_SQL = {
    "top_locations": "SELECT location, count FROM host_location ORDER BY count DESC, location LIMIT 15",
    "distinct_locations": "SELECT count(DISTINCT location) AS distinct_locations FROM host_location",
    "top_bigrams": "SELECT bigram, count FROM bigram ORDER BY count DESC, bigram LIMIT 15",
    "top_unigrams": "SELECT unigram, count FROM unigram ORDER BY count DESC, unigram LIMIT 15",
    "oldest_locations": (
        "SELECT host_location, min(host_since) AS min_host_since FROM host_loc_since GROUP BY host_location "
        "ORDER BY min_host_since ASC NULLS FIRST, host_location LIMIT 5"
    ),
    "cluster_sizes": "SELECT prediction, count(*) AS count FROM localization_cluster GROUP BY prediction",
    "cluster_prices_ordered": "SELECT prediction, avg_price FROM clusterized_avg_price ORDER BY prediction",
}


def publish_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the summary tables, the segmentation tables and the pair
    report, then returns ``table_name, row_count`` for each of them.  After it,
    every question in ``STANDARD_QUESTIONS_SQL`` is plain Spark SQL."""
    counts = [tuple(r) for r in build_summary_tables(spark, tables_dir).collect()]
    out = new_run_dir(spark, "geo_price_segments", dataset_tag(tables_dir))
    published = geo_segments.run(tables.listings(spark, tables_dir), out)
    geo_segments.register_tables(spark, published)
    for name in (geo_segments.POINTS_TABLE, geo_segments.PRICES_TABLE):
        counts.append((name, spark.table(name).count()))
    counts.append(("bigram_report", bigram_text_report(spark, tables_dir).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def minimum_nights_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum-stay quantiles and long-stay share per neighbourhood and room type."""
    return estimates.minimum_nights_by_room_type(tables.listings(spark, tables_dir))


def title_terms_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words in each price quartile."""
    return estimates.title_terms_by_price_band(tables.listings(spark, tables_dir))


def price_by_distance_to_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price by 0.01-degree distance band from each cluster's centre."""
    published = _published(spark, tables_dir)
    points = clustering.listing_points(tables.listings(spark, tables_dir))
    return clustering.price_by_distance_to_centre(points, geo_segments.centroids(spark, published))


def listing_churn_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings seen, returning and dropped per scrape month."""
    return snapshots.listing_churn_by_month(tables.listings(spark, tables_dir))


def host_location_vs_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each neighbourhood's rows whose host lives in the listings' own city."""
    return snapshots.host_location_vs_neighbourhood(tables.listings(spark, tables_dir))


def price_index_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like-for-like price index per neighbourhood and month."""
    return prices.price_index_by_month(tables.listings(spark, tables_dir))


def price_vs_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's last price beside the mean of similar listings around it."""
    return prices.price_vs_nearby(tables.listings(spark, tables_dir))


def title_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs of titles with how much more often than by chance they occur."""
    return text_counts.title_collocations(tables.listing_lines(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged title, host and room type, also as the table ``listing_history``."""
    out = new_run_dir(spark, "listing_history", dataset_tag(tables_dir))
    history.listing_history(tables.listings(spark, tables_dir)).write.parquet(out)
    register_parquet_table(spark, "listing_history", history.HISTORY_SCHEMA, out)
    return spark.read.parquet(out)


# --- export files ----------------------------------------------------------------------------

def import_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed table of all export records, also as the table ``imported_listings``."""
    out = new_run_dir(spark, "imported_listings", dataset_tag(tables_dir))
    records = exports_import.import_exports(
        tables.listing_lines(spark, tables_dir), tables.csv_files(spark, tables_dir), out
    )
    register_parquet_table(spark, "imported_listings", exports_import.IMPORT_SCHEMA, f"{out}/listings")
    return records


def segment_csv_exports(
    spark: SparkSession, tables_dir: str, min_k: int = 2, max_k: int = 30, fallback_k: int = 5
) -> DataFrame:
    """Runs the segmentation on the CSV export records and summarises its clusters.

    k is the elbow of the cost curve from ``min_k`` to ``max_k``, else ``fallback_k``."""
    if min(min_k, fallback_k) < 2 or max_k < min_k:
        raise ValueError(f"k must be at least 2 and max_k at least min_k, got {min_k} to {max_k}, fallback {fallback_k}")
    out = new_run_dir(spark, "segment_csv_exports", dataset_tag(tables_dir))
    records = csv.ingest_listing_csv(tables.csv_files(spark, tables_dir)).select("latitude", "longitude", "price")
    records.write.parquet(f"{out}/records")  # the job reads them several times
    published = geo_segments.run(
        spark.read.parquet(f"{out}/records"), f"{out}/segments", k_range=range(min_k, max_k + 1), fallback_k=fallback_k
    )
    register_parquet_table(
        spark, "csv_cluster_points", "price FLOAT, lat DOUBLE, lng DOUBLE, prediction INT", published.file(geo_segments.RESULT)
    )
    return geo_segments.summary(spark, published)


def suggest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for each CSV export record, by a saved model of the snapshots' prices."""
    saved = new_run_dir(spark, "price_model", dataset_tag(tables_dir))
    price_model.fit(tables.listings(spark, tables_dir)).save(saved)
    records = csv.ingest_listing_csv(tables.csv_files(spark, tables_dir))
    return price_model.suggest(records, PipelineModel.load(saved))


# --- places ------------------------------------------------------------------------------

def dense_listing_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's dense area; the table ``listing_areas`` has the size and average price of each."""
    out = new_run_dir(spark, "listing_areas", dataset_tag(tables_dir))
    places.dense_listing_areas(tables.listings(spark, tables_dir)).write.parquet(f"{out}/listings")
    found = spark.read.parquet(f"{out}/listings")
    areas = found.where("area IS NOT NULL").groupBy("area").agg(F.count("*").alias("listings"), F.avg("price").alias("avg_price"))
    areas.write.parquet(f"{out}/areas")
    register_parquet_table(spark, "listing_areas", "area BIGINT, listings BIGINT, avg_price DOUBLE", f"{out}/areas")
    return found.drop("price")


def relisted_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes that left and came back under a new listing id, with the former id."""
    return places.relisted_homes(tables.listings(spark, tables_dir))


def neighbourhood_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corners of a convex outline around each neighbourhood's listings."""
    return places.neighbourhood_outlines(tables.listings(spark, tables_dir))


def listings_in_box(
    spark: SparkSession, tables_dir: str, south: float = 45.00, north: float = 45.02, west: float = -12.54, east: float = -12.50
) -> DataFrame:
    """The current listings on a part of the map, from a table laid out by place."""
    out = new_run_dir(spark, "listing_map", dataset_tag(tables_dir))
    listing_map.write_map(tables.listings(spark, tables_dir), out)
    return listing_map.listings_in_box(spark, out, south, north, west, east)


def price_sketches_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile price of every month, neighbourhood, room type and level above them."""
    out = new_run_dir(spark, "price_sketches", dataset_tag(tables_dir))
    price_sketches.add_batch(tables.listings(spark, tables_dir), out)
    return price_sketches.prices_by_level(spark, out)


def frequent_title_word_sets(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Words that often stand together in titles, in any order."""
    return title_sets.frequent_title_word_sets(tables.listing_lines(spark, tables_dir), min_share)


def similar_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most comparable listings of each one, by place and price."""
    return similar.similar_listings(tables.listings(spark, tables_dir))


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of listings still on the site, by year of appearance and age in months."""
    return history.listing_lifetimes(tables.listings(spark, tables_dir))


def booked_nights_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked nights and host income per neighbourhood and month, estimated from new reviews."""
    return estimates.booked_nights_by_neighbourhood(tables.listings(spark, tables_dir))
