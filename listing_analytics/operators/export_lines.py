"""Filters and host summaries over tab-separated export lines.

A line is split at every tab with nothing trimmed.  Header lines are any with
a first field of exactly ``name``, wherever they stand.  Field 4 is the host
sign-up text and field 5 the host location.  These are narrow filters and
projections except the counts, which aggregate partially before shuffling, so
the one location that holds a third of the rows costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions import tsv
from listing_analytics.functions.cleaning import DEFAULT_DATE_FORMAT, location_key, parse_date
from listing_analytics.operators.ranking import top_k


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """``line_id, line`` of every line whose first field is not exactly ``name``."""
    return lines.where(~tsv.is_header(tsv.first_field("line"))).select("line_id", "line")


def drop_short_rows(lines: DataFrame) -> DataFrame:
    """``line_id, n_fields`` of lines keeping two or more fields once empty
    trailing fields are removed."""
    n = tsv.fields_without_trailing_empties("line").cast("int")
    return lines.select("line_id", n.alias("n_fields")).where(F.col("n_fields") >= 2)


def require_non_empty(lines: DataFrame, positions: Sequence[int] = (tsv.HOST_SINCE, tsv.HOST_LOCATION)) -> DataFrame:
    """``line_id`` of lines whose chosen fields all exist and are non-empty."""
    fields = tsv.split_fields("line")
    cond = F.lit(True)
    for p in positions:
        cond = cond & tsv.present(tsv.field(fields, p))
    return lines.where(cond).select("line_id")


def _host_fields(lines: DataFrame) -> DataFrame:
    fields = tsv.split_fields("line")
    return lines.select(
        "line_id",
        tsv.field(fields, tsv.NAME).alias("f0"),
        tsv.field(fields, tsv.HOST_SINCE).alias("f4"),
        tsv.field(fields, tsv.HOST_LOCATION).alias("f5"),
    ).where(~tsv.is_header("f0"))


def location_since_pairs(lines: DataFrame) -> DataFrame:
    """``line_id, host_location, host_since`` (raw text) for every non-header
    line with both fields non-empty; repeated lines stay."""
    hosts = _host_fields(lines)
    return hosts.where(tsv.present("f5") & tsv.present("f4")).select(
        "line_id", F.col("f5").alias("host_location"), F.col("f4").alias("host_since")
    )


def type_dates(pairs: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Types ``host_since`` strictly as a date; other text becomes NULL."""
    return pairs.select("line_id", "host_location", parse_date("host_since", fmt).alias("host_since"))


def location_counts(lines: DataFrame) -> DataFrame:
    """``location, count``: non-header lines per exact, non-empty field 5."""
    hosts = _host_fields(lines).where(tsv.present("f5"))
    return hosts.groupBy(F.col("f5").alias("location")).agg(F.count(F.lit(1)).alias("count"))


def distinct_locations(lines: DataFrame) -> DataFrame:
    """One row: the exact number of distinct non-empty host locations."""
    return location_counts(lines).agg(F.count(F.lit(1)).alias("distinct_locations"))


def top_locations(lines: DataFrame, k: int = 15) -> DataFrame:
    return top_k(location_counts(lines), k, [F.desc("count"), F.asc("location")])


def earliest_since_by_location(lines: DataFrame, fmt: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """``host_location, min_host_since``: earliest valid date per location, NULL if none."""
    typed = type_dates(location_since_pairs(lines), fmt)
    return typed.groupBy("host_location").agg(F.min("host_since").alias("min_host_since"))


def oldest_locations(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` locations with the oldest earliest date; no valid date sorts first."""
    return top_k(
        earliest_since_by_location(lines), k, [F.asc_nulls_first("min_host_since"), F.asc("host_location")]
    )


def location_counts_normalized(lines: DataFrame) -> DataFrame:
    """``location_key, count, spellings``: lines per folded place name.

    Distinct spellings are counted exactly: Spark first reduces to distinct
    (key, spelling) pairs, then counts per key, both with partial aggregation.
    """
    hosts = _host_fields(lines).where(tsv.present("f5")).select(
        location_key("f5").alias("location_key"), "f5"
    )
    per_spelling = hosts.where(F.col("location_key") != "").groupBy("location_key", "f5").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_spelling.groupBy("location_key").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("spellings")
    )


# Reference SQL (DuckDB dialect) over listing_lines.
_FIELDS_CTE = "f AS (SELECT line_id, line, string_split(line, chr(9)) AS fs FROM listing_lines)"
_STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
)

DROP_HEADER_ROWS_SQL = "WITH " + _FIELDS_CTE + " SELECT line_id, line FROM f WHERE fs[1] <> 'name'"

DROP_SHORT_ROWS_SQL = (
    "SELECT line_id, CAST(n AS INTEGER) AS n_fields FROM (SELECT line_id, "
    "CASE WHEN rtrim(line, chr(9)) = '' THEN 0 ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END AS n "
    "FROM listing_lines) WHERE n >= 2"
)

REQUIRE_NON_EMPTY_SQL = (
    "WITH " + _FIELDS_CTE + " SELECT line_id FROM f WHERE length(fs[5]) > 0 AND length(fs[6]) > 0"
)

LOCATION_SINCE_PAIRS_SQL = (
    "WITH " + _FIELDS_CTE + " SELECT line_id, fs[6] AS host_location, fs[5] AS host_since FROM f "
    "WHERE fs[1] <> 'name' AND length(fs[6]) > 0 AND length(fs[5]) > 0"
)

TYPE_DATES_SQL = (
    "SELECT line_id, host_location, " + _STRICT_DATE_SQL.format(x="host_since")
    + " AS host_since FROM (" + LOCATION_SINCE_PAIRS_SQL + ")"
)

LOCATION_COUNTS_SQL = (
    "WITH " + _FIELDS_CTE + " SELECT fs[6] AS location, CAST(count(*) AS BIGINT) AS count FROM f "
    "WHERE fs[1] <> 'name' AND length(fs[6]) > 0 GROUP BY fs[6]"
)

DISTINCT_LOCATIONS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS distinct_locations FROM (" + LOCATION_COUNTS_SQL + ")"
)

TOP_LOCATIONS_SQL = "SELECT * FROM (" + LOCATION_COUNTS_SQL + ") ORDER BY count DESC, location LIMIT 15"

EARLIEST_SINCE_BY_LOCATION_SQL = (
    "SELECT host_location, min(host_since) AS min_host_since FROM (" + TYPE_DATES_SQL + ") GROUP BY host_location"
)

OLDEST_LOCATIONS_SQL = (
    "SELECT * FROM (" + EARLIEST_SINCE_BY_LOCATION_SQL + ") "
    "ORDER BY min_host_since ASC NULLS FIRST, host_location LIMIT 5"
)

_KEY_SQL = (
    r"trim(replace(regexp_replace(regexp_replace(lower({x}), '[\x{{09}}-\x{{0D}}\x{{20}}\x{{85}}\x{{A0}}"
    r"\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'), "
    r"' ?, ?', ',', 'g'), ',', ', '), ' ')"
)

LOCATION_COUNTS_NORMALIZED_SQL = (
    "WITH " + _FIELDS_CTE + ", k AS (SELECT " + _KEY_SQL.format(x="fs[6]") + " AS location_key, fs[6] AS raw "
    "FROM f WHERE fs[1] <> 'name' AND length(fs[6]) > 0) "
    "SELECT location_key, CAST(count(*) AS BIGINT) AS count, CAST(count(DISTINCT raw) AS BIGINT) AS spellings "
    "FROM k WHERE location_key <> '' GROUP BY location_key"
)
