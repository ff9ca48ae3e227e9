"""Operators over listing snapshots (one row per listing per monthly scrape).

Snapshots are dirty: exact repeats from batches loaded twice, corrected
re-exports (same ``listing_id`` and ``scraped_at``, later ``ingested_at``),
rows arriving months late, and free-text prices, coordinates and dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.cleaning import (
    is_blank,
    is_finite,
    parse_coordinate,
    parse_date,
    parse_price,
)
from listing_analytics.functions.dates import utc_month
from listing_analytics.functions.arrays import explode_present
from listing_analytics.functions.text import SPLIT_WHITESPACE
from listing_analytics.sources.tables import LISTING_COLUMNS

CHECK_NAMES = ("name_missing", "price_invalid", "coordinates_invalid", "host_since_invalid")


def normalize_prices(listings: DataFrame) -> DataFrame:
    """``price, price_value`` for every distinct price text (NULL included)."""
    return listings.select("price").distinct().select("price", parse_price("price").alias("price_value"))


def cast_coordinates(listings: DataFrame) -> DataFrame:
    """``coord_text, value`` for every distinct non-NULL latitude or longitude text."""
    texts = explode_present(listings, F.array("latitude", "longitude"), "coord_text")
    distinct = texts.distinct()
    return distinct.select("coord_text", parse_coordinate("coord_text").alias("value"))


def project_listing_points(listings: DataFrame) -> DataFrame:
    """``listing_id, scraped_at, price, lat, lng`` for every row, none dropped."""
    return listings.select(
        "listing_id",
        "scraped_at",
        parse_price("price").alias("price"),
        parse_coordinate("latitude").alias("lat"),
        parse_coordinate("longitude").alias("lng"),
    )


def valid_coordinates(lat: Column, lng: Column) -> Column:
    """True for a point on the globe, else false or NULL."""
    return is_finite(lat) & is_finite(lng) & lat.between(-90, 90) & lng.between(-180, 180)


def failed_checks(listings: DataFrame) -> Column:
    """Array of the names of the checks a snapshot row fails."""
    coords_ok = valid_coordinates(parse_coordinate("latitude"), parse_coordinate("longitude"))
    since = F.col("host_since")
    checks = {
        "name_missing": is_blank("name"),
        "price_invalid": parse_price("price").isNull(),
        "coordinates_invalid": ~F.coalesce(coords_ok, F.lit(False)),
        "host_since_invalid": since.isNotNull() & (since != "") & parse_date(since).isNull(),
    }
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))


def validate_listing_rows(listings: DataFrame) -> DataFrame:
    """``listing_id, scraped_at, ingested_at, failed_check``: one row per
    failed check per input row; clean rows give nothing."""
    flagged = listings.select("listing_id", "scraped_at", "ingested_at", failed_checks(listings).alias("checks"))
    return explode_present(flagged, F.col("checks"), "failed_check", "listing_id", "scraped_at", "ingested_at")


def dedupe_exact_rows(listings: DataFrame) -> DataFrame:
    """One row per distinct row over all fourteen columns (NULL equals NULL).

    The shuffle is keyed by the whole row, so no key is hot; repeats inside a
    map task are removed before the shuffle.
    """
    return listings.select(*LISTING_COLUMNS).dropDuplicates()


def latest_rows(snapshots: DataFrame, key: str = "listing_id") -> DataFrame:
    """The winning row per key: latest ``scraped_at``, then latest ``ingested_at``.

    Built as one aggregation of ``max(struct(scraped_at, ingested_at, ...))``,
    so rows are reduced per map task before the shuffle and no window sorts
    all rows of a key.  Distinct rows tied on both timestamps are resolved by
    the remaining columns, which keeps the answer independent of row order.
    """
    others = [c for c in snapshots.columns if c not in (key, "scraped_at", "ingested_at")]
    winner = F.max(F.struct("scraped_at", "ingested_at", *others)).alias("w")
    best = snapshots.groupBy(key).agg(winner)
    return best.select(key, *[F.col(f"w.{c}").alias(c) for c in ["scraped_at", "ingested_at", *others]]).select(
        *snapshots.columns
    )


def latest_listing_state(listings: DataFrame) -> DataFrame:
    """Current state of each listing with all fourteen columns."""
    return latest_rows(listings.select(*LISTING_COLUMNS))


def snapshot_row_counts(listings: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per UTC scrape month: rows, distinct listings, new listings and late rows.

    Both branches aggregate partially before shuffling: rows by (listing,
    month) for the per-month figures, and rows by listing for each listing's
    first month; only the small per-month results are joined (broadcast).
    """
    # Elapsed time, not calendar days: a clock change in the session's zone moves no row.
    delay = F.unix_micros("ingested_at") - F.unix_micros("scraped_at")
    late = delay > F.lit(late_after_days * 86_400_000_000)
    per_listing_month = listings.select(
        "listing_id", utc_month("scraped_at").alias("month"), late.cast("int").alias("late")
    ).groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late_rows"))
    per_month = per_listing_month.groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("listings"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )
    first_month = per_listing_month.groupBy("listing_id").agg(F.min("month").alias("month"))
    new = first_month.groupBy("month").agg(F.count(F.lit(1)).alias("new_listings"))
    out = per_month.join(new, "month", "left")
    return out.select(
        "month", "rows", "listings", F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"), "late_rows"
    )


def price_summary_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Row and price statistics per neighbourhood and room type."""
    priced = listings.select("neighbourhood", "room_type", parse_price("price").alias("p"))
    return priced.groupBy("neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("p").alias("priced"),
        F.avg("p").alias("avg_price"),
        F.min("p").alias("min_price"),
        F.max("p").alias("max_price"),
    )


def hosts_joined_by_year(listings: DataFrame) -> DataFrame:
    """``join_year, hosts``: distinct hosts by the year of their earliest valid
    sign-up date (NULL year when no row of the host has one).

    The first aggregation reduces the table to one row per host, partially per
    map task, so the property manager holding a tenth of all rows costs no
    more than any other host after the map side.
    """
    per_host = listings.select("host_id", parse_date("host_since").alias("since")).groupBy("host_id").agg(
        F.min("since").alias("since")
    )
    return per_host.groupBy(F.year("since").alias("join_year")).agg(F.count(F.lit(1)).alias("hosts"))


def distinct_hosts_per_location(listings: DataFrame) -> DataFrame:
    """``location, rows, listings, hosts`` per exact, non-empty host location."""
    located = listings.where(F.length("host_location") > 0)
    return located.groupBy(F.col("host_location").alias("location")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
    )


def sample_listings(listings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return listings.select(*LISTING_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)


# Reference SQL (DuckDB dialect) over listings.
PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({x}, '[^0-9.]', '', 'g'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') "
    "THEN CAST(regexp_replace({x}, '[^0-9.]', '', 'g') AS FLOAT) END"
)
_WS = r"\x{{09}}-\x{{0D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}"
_SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_TRIM_SQL = "trim({x}, '" + _SPACES + "')"
COORD_SQL = (
    "CASE WHEN regexp_full_match(" + _TRIM_SQL + ", '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "OR regexp_full_match(lower(" + _TRIM_SQL + "), '[+-]?(nan|inf|infinity)') THEN CAST(" + _TRIM_SQL + " AS DOUBLE) END"
)
_DATE_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
)
MONTH_SQL = "CAST(date_trunc('month', timezone('UTC', {x})) AS DATE)"

NORMALIZE_PRICES_SQL = "SELECT price, " + PRICE_SQL.format(x="price") + " AS price_value FROM (SELECT DISTINCT price FROM listings)"

CAST_COORDINATES_SQL = (
    "SELECT coord_text, " + COORD_SQL.format(x="coord_text") + " AS value FROM (SELECT DISTINCT coord_text FROM "
    "(SELECT latitude AS coord_text FROM listings UNION ALL SELECT longitude FROM listings) WHERE coord_text IS NOT NULL)"
)

PROJECT_LISTING_POINTS_SQL = (
    "SELECT listing_id, scraped_at, " + PRICE_SQL.format(x="price") + " AS price, "
    + COORD_SQL.format(x="latitude") + " AS lat, " + COORD_SQL.format(x="longitude") + " AS lng FROM listings"
)

VALIDATE_LISTING_ROWS_SQL = (
    "WITH p AS (SELECT listing_id, scraped_at, ingested_at, name, price, host_since, "
    + COORD_SQL.format(x="latitude") + " AS lat, " + COORD_SQL.format(x="longitude") + " AS lng FROM listings), "
    "c AS (SELECT listing_id, scraped_at, ingested_at, [CASE WHEN name IS NULL OR regexp_full_match(name, '[" + _WS.replace("{{", "{").replace("}}", "}") + "]*') "
    "THEN 'name_missing' END, CASE WHEN " + PRICE_SQL.format(x="price") + " IS NULL THEN 'price_invalid' END, "
    "CASE WHEN coalesce(isfinite(lat) AND isfinite(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) "
    "THEN NULL ELSE 'coordinates_invalid' END, CASE WHEN host_since IS NOT NULL AND host_since <> '' AND "
    + _DATE_SQL.format(x="host_since") + " IS NULL THEN 'host_since_invalid' END] AS checks FROM p) "
    "SELECT listing_id, scraped_at, ingested_at, failed_check FROM (SELECT listing_id, scraped_at, ingested_at, "
    "unnest(checks) AS failed_check FROM c) WHERE failed_check IS NOT NULL"
)

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT " + ", ".join(LISTING_COLUMNS) + " FROM listings"

SNAPSHOT_ROW_COUNTS_SQL = (
    "WITH r AS (SELECT listing_id, " + MONTH_SQL.format(x="scraped_at") + " AS month, "
    "CAST(ingested_at > scraped_at + INTERVAL 7 DAY AS INTEGER) AS late FROM listings), "
    "f AS (SELECT listing_id, min(month) AS month FROM r GROUP BY listing_id), "
    "n AS (SELECT month, count(*) AS new_listings FROM f GROUP BY month) "
    "SELECT r.month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings, "
    "CAST(coalesce(any_value(n.new_listings), 0) AS BIGINT) AS new_listings, CAST(sum(late) AS BIGINT) AS late_rows "
    "FROM r LEFT JOIN n ON r.month = n.month GROUP BY r.month"
)

PRICE_SUMMARY_BY_NEIGHBOURHOOD_SQL = (
    "SELECT neighbourhood, room_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(p) AS BIGINT) AS priced, "
    "avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price FROM (SELECT neighbourhood, room_type, "
    + PRICE_SQL.format(x="price") + " AS p FROM listings) GROUP BY neighbourhood, room_type"
)

HOSTS_JOINED_BY_YEAR_SQL = (
    "SELECT CAST(year(since) AS INTEGER) AS join_year, CAST(count(*) AS BIGINT) AS hosts FROM (SELECT host_id, min("
    + _DATE_SQL.format(x="host_since") + ") AS since FROM listings GROUP BY host_id) GROUP BY year(since)"
)

DISTINCT_HOSTS_PER_LOCATION_SQL = (
    "SELECT host_location AS location, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT listing_id) AS BIGINT) "
    "AS listings, CAST(count(DISTINCT host_id) AS BIGINT) AS hosts FROM listings WHERE length(host_location) > 0 "
    "GROUP BY host_location"
)

LATEST_LISTING_STATE_SQL = (
    "SELECT " + ", ".join(LISTING_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY listing_id "
    "ORDER BY scraped_at DESC, ingested_at DESC) AS rn FROM listings) WHERE rn = 1"
)


def host_portfolio_sizes(listings: DataFrame) -> DataFrame:
    """``host_id, listings, rows, row_share``: how much of the supply each host holds.

    ``listings`` counts distinct listing ids, ``rows`` snapshot rows and
    ``row_share`` the host's fraction of all rows.  The distinct count reduces
    (host, listing) pairs before grouping by host, so the one host with a
    tenth of the rows is not one heavy task.  The table total is one number.
    """
    total = listings.agg(F.count(F.lit(1))).first()[0]
    per_host = listings.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"), F.count(F.lit(1)).alias("rows")
    )
    return per_host.withColumn("row_share", F.col("rows") / F.lit(float(total or 1)))


def price_change_by_listing(listings: DataFrame) -> DataFrame:
    """First and last parsed price of each listing across its scrapes.

    The first price is the latest correction of the earliest scrape, the last
    price the row ``latest_rows`` would choose.  ``price_change`` is last minus
    first (NULL when either is NULL).
    """
    priced = listings.select(
        "listing_id", "scraped_at", "ingested_at", parse_price("price").alias("p")
    )
    earliest = F.struct(F.col("scraped_at"), (-F.unix_micros("ingested_at")).alias("newest"))
    latest = F.struct("scraped_at", "ingested_at")
    out = priced.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_scraped_at"),
        F.min_by("p", earliest).alias("first_price"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.max_by("p", latest).alias("last_price"),
        F.count_distinct("scraped_at").cast("int").alias("scrapes"),
    )
    return out.withColumn("price_change", F.col("last_price") - F.col("first_price"))


HOST_PORTFOLIO_SIZES_SQL = (
    "SELECT host_id, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS rows, "
    "count(*) / (SELECT count(*) FROM listings) AS row_share FROM listings GROUP BY host_id"
)

PRICE_CHANGE_BY_LISTING_SQL = (
    "WITH p AS (SELECT listing_id, scraped_at, ingested_at, " + PRICE_SQL.format(x="price") + " AS p FROM listings) "
    "SELECT listing_id, min(scraped_at) AS first_scraped_at, arg_min_null(p, (scraped_at, -epoch_us(ingested_at))) "
    "AS first_price, max(scraped_at) AS last_scraped_at, arg_max_null(p, (scraped_at, ingested_at)) AS last_price, "
    "CAST(count(DISTINCT scraped_at) AS INTEGER) AS scrapes, arg_max_null(p, (scraped_at, ingested_at)) - "
    "arg_min_null(p, (scraped_at, -epoch_us(ingested_at))) AS price_change FROM p GROUP BY listing_id"
)


def review_growth_by_month(listings: DataFrame) -> DataFrame:
    """``month, listings, reviews_gained``: reviews gained in each scrape month.

    A listing's review count in a month is that of its winning row there
    (latest scrape, latest correction).  Its gain is the rise over the
    previous calendar month, counted only when the listing was scraped in
    both months.  The window runs per listing over at most one row per
    month, so no task holds more than one listing's history at a time.
    """
    monthly = listings.select(
        "listing_id", utc_month("scraped_at").alias("month"),
        F.struct("scraped_at", "ingested_at", "number_of_reviews").alias("r"),
    ).groupBy("listing_id", "month").agg(F.max("r").alias("r"))
    by_listing = Window.partitionBy("listing_id").orderBy("month")
    stepped = monthly.select(
        "month",
        F.col("r.number_of_reviews").alias("reviews"),
        F.lag("r.number_of_reviews").over(by_listing).alias("prev_reviews"),
        F.lag("month").over(by_listing).alias("prev_month"),
    )
    consecutive = F.col("prev_month") == F.add_months(F.col("month"), -1)
    gain = F.when(consecutive, F.col("reviews") - F.col("prev_reviews"))
    return stepped.groupBy("month").agg(
        F.count(gain).alias("listings"), F.sum(gain).cast("bigint").alias("reviews_gained")
    )


REVIEW_GROWTH_BY_MONTH_SQL = (
    "WITH m AS (SELECT listing_id, " + MONTH_SQL.format(x="scraped_at") + " AS month, "
    "arg_max_null(number_of_reviews, (scraped_at, ingested_at)) AS reviews FROM listings GROUP BY ALL), "
    "s AS (SELECT month, reviews, lag(reviews) OVER w AS prev_reviews, lag(month) OVER w AS prev_month FROM m "
    "WINDOW w AS (PARTITION BY listing_id ORDER BY month)), "
    "g AS (SELECT month, CASE WHEN prev_month = CAST(month - INTERVAL 1 MONTH AS DATE) THEN reviews - prev_reviews END AS gain FROM s) "
    "SELECT month, CAST(count(gain) AS BIGINT) AS listings, CAST(sum(gain) AS BIGINT) AS reviews_gained FROM g GROUP BY month"
)


def listing_churn_by_month(listings: DataFrame) -> DataFrame:
    """``month, listings, returning, dropped``: per scrape month, the listings
    seen, how many of them were also seen the month before, and how many of the
    previous month's listings are missing this month.

    Rows reduce to one per (listing, month) before a window per listing looks
    at the next month seen, so no task holds more than one listing's months.
    """
    seen = listings.select("listing_id", utc_month("scraped_at").alias("month")).distinct()
    by_listing = Window.partitionBy("listing_id").orderBy("month")
    stepped = seen.select(
        "month",
        (F.lag("month").over(by_listing) == F.add_months(F.col("month"), -1)).alias("returning"),
        F.lead("month").over(by_listing).alias("next_month"),
    )
    # A listing is dropped in the month after its last month in a run of scrapes.
    drops = stepped.where(
        F.col("next_month").isNull() | (F.col("next_month") != F.add_months(F.col("month"), 1))
    ).select(F.add_months(F.col("month"), 1).alias("month"))
    per_month = stepped.groupBy("month").agg(
        F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("returning"), 1)).alias("returning")
    )
    dropped = drops.groupBy("month").agg(F.count(F.lit(1)).alias("dropped"))
    return per_month.join(dropped, "month", "left").select(
        "month", "listings", "returning", F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")
    )


LISTING_CHURN_BY_MONTH_SQL = (
    "WITH s AS (SELECT DISTINCT listing_id, " + MONTH_SQL.format(x="scraped_at") + " AS month FROM listings), "
    "t AS (SELECT month, lag(month) OVER w = CAST(month - INTERVAL 1 MONTH AS DATE) AS is_back, "
    "lead(month) OVER w AS next_month FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY month)), "
    "d AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS dropped FROM t "
    "WHERE next_month IS NULL OR next_month <> CAST(month + INTERVAL 1 MONTH AS DATE) GROUP BY 1), "
    "p AS (SELECT month, count(*) AS listings, count(CASE WHEN is_back THEN 1 END) AS n_back FROM t GROUP BY month) "
    "SELECT p.month, CAST(listings AS BIGINT) AS listings, CAST(n_back AS BIGINT) AS \"returning\", "
    "CAST(coalesce(dropped, 0) AS BIGINT) AS dropped FROM p LEFT JOIN d ON p.month = d.month"
)


def _city(location: Column) -> Column:
    """The part before the first comma, in lower case and with single spaces."""
    city = F.lower(F.substring_index(location, ",", 1))
    return F.trim(F.regexp_replace(city, f"[{SPLIT_WHITESPACE}]+", " "))


def host_location_vs_neighbourhood(listings: DataFrame, city: str = "Caldmoor") -> DataFrame:
    """Per neighbourhood, how many rows have a host who lives in the listings' own ``city``.

    ``known_rows`` name a host city at all; ``local_share`` is the local part of
    them, NULL if there are none.
    """
    home = listings.select("neighbourhood", _city(F.col("host_location")).alias("home"))
    counts = home.groupBy("neighbourhood").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("home") != "").alias("known_rows"),
        F.count_if((F.col("home") != "") & (F.col("home") == _city(F.lit(city)))).alias("local_rows"),
    )
    share = F.when(F.col("known_rows") > 0, F.col("local_rows") / F.col("known_rows"))
    return counts.withColumn("local_share", share)


HOST_LOCATION_VS_NEIGHBOURHOOD_SQL = (
    "WITH h AS (SELECT neighbourhood, trim(regexp_replace(lower(split_part(host_location, ',', 1)), '["
    + SPLIT_WHITESPACE + "]+', ' ', 'g')) AS home FROM listings) "
    "SELECT neighbourhood, count(*) AS rows, count(*) FILTER (home <> '') AS known_rows, count(*) FILTER (home = 'caldmoor') "
    "AS local_rows, CASE WHEN count(*) FILTER (home <> '') > 0 THEN count(*) FILTER (home = 'caldmoor') / "
    "count(*) FILTER (home <> '') END AS local_share FROM h GROUP BY neighbourhood"
)
