"""The four text summaries of the tab-separated exports, and their files.

* ``build``: one Spark job turns the export lines into the tables
  ``unigram``, ``bigram``, ``host_location`` and ``host_loc_since``.
* ``export_key_value_files``: each summary as a headerless, key-sorted,
  tab-separated text folder (``key<TAB>value`` per line).
* ``load``: declares the four tab-delimited tables and appends the exported
  folders into them, leaving the folders in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from listing_analytics.functions import text, tsv
from listing_analytics.functions.arrays import explode_present
from listing_analytics.functions.cleaning import parse_date
from listing_analytics.operators.export_lines import LOCATION_COUNTS_SQL, LOCATION_SINCE_PAIRS_SQL
from listing_analytics.operators.text_counts import BIGRAM_COUNTS_SPLIT_SQL, UNIGRAM_COUNTS_SQL
from listing_analytics.session import write_mode
from listing_analytics.sources.catalog import create_delimited_table

TABLES = ("unigram", "bigram", "host_location", "host_loc_since")
EXPORT_FOLDERS = ("unigram", "bigram", "host_location", "hostsincelocationpair")
TABLE_OF_FOLDER = dict(zip(EXPORT_FOLDERS, TABLES))
DELIMITED_SCHEMAS = {
    "unigram": "unigram STRING, count INT",
    "bigram": "bigram STRING, count INT",
    "host_location": "location STRING, count INT",
    "host_loc_since": "host_location STRING, host_since DATE",
}


def run_concurrently(task, items) -> None:
    """Runs independent Spark jobs from driver threads, so small jobs overlap;
    the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for done in [pool.submit(task, item) for item in items]:
            done.result()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines reduced to what the summaries need: title tokens,
    host_since text (field 4) and host location (field 5)."""
    fields = tsv.split_fields("line")
    parsed = lines.select(
        "line_id",
        tsv.field(fields, tsv.NAME).alias("title"),
        tsv.field(fields, tsv.HOST_SINCE).alias("f4"),
        tsv.field(fields, tsv.HOST_LOCATION).alias("f5"),
    ).where(~tsv.is_header("title"))
    return parsed.select("line_id", text.split_tokens("title").alias("tokens"), "f4", "f5")


def term_counts(parsed: DataFrame) -> DataFrame:
    """``kind, term, count`` for words (u), word pairs (b) and locations (l)
    in a single aggregation, so the three count tables share one shuffle."""
    def tag(kind):
        return lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("term"))

    locations = F.when(tsv.present("f5"), F.array(F.struct(F.lit("l").alias("kind"), F.col("f5").alias("term"))))
    terms = F.concat(
        F.transform("tokens", tag("u")),
        F.transform(text.adjacent_pairs("tokens"), tag("b")),
        F.coalesce(locations, F.array().cast("array<struct<kind:string,term:string>>")),
    )
    exploded = explode_present(parsed, terms, "t")
    return exploded.groupBy(F.col("t.kind").alias("kind"), F.col("t.term").alias("term")).agg(
        F.count(F.lit(1)).alias("count")
    )


def summaries(lines: DataFrame) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The four summaries of one scan; also returns what was persisted."""
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    counts = term_counts(parsed).persist(StorageLevel.MEMORY_AND_DISK)

    def of(kind, name):
        return counts.where(F.col("kind") == kind).select(F.col("term").alias(name), "count")

    pairs = parsed.where(tsv.present("f5") & tsv.present("f4"))
    result = {
        "unigram": of("u", "unigram"),
        "bigram": of("b", "bigram"),
        "host_location": of("l", "location"),
        "host_loc_since": pairs.select(
            F.col("f5").alias("host_location"), parse_date("f4").alias("host_since")
        ),
        "hostsincelocationpair": pairs.select(
            F.col("f5").alias("host_location"), F.col("f4").alias("host_since"), "line_id"
        ),
    }
    return result, [parsed, counts]


def build(lines: DataFrame, out_dir: str, database: str | None = None, replace: bool = False) -> DataFrame:
    """Writes the four tables and returns ``table_name, row_count`` as the
    tables hold them afterwards.

    The export lines are read once: the parsed projection is persisted and
    feeds all four results.  Each table is an external table under
    ``out_dir``; the table names are re-declared there, so a rerun into a new
    folder replaces the tables and never appends.  Writing into existing
    folders fails unless ``replace`` is set.
    """
    spark = lines.sparkSession
    result, persisted = summaries(lines)

    def write(name: str) -> None:
        qualified = f"{database}.{name}" if database else name
        # The tables are external: dropping a name removes no data.
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        result[name].write.mode(write_mode(replace)).option("path", f"{out_dir}/{name}").saveAsTable(qualified)

    try:
        run_concurrently(write, TABLES)
    finally:
        for df in persisted:
            df.unpersist()
    return table_counts(spark, [f"{database}.{t}" if database else t for t in TABLES], TABLES)


def table_counts(spark: SparkSession, qualified: list[str], names=TABLES) -> DataFrame:
    rows = [(name, spark.table(q).count()) for q, name in zip(qualified, names)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def export_key_value_files(lines: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Writes four ``key<TAB>value`` text folders sorted by key.

    A global ``orderBy`` range-partitions the rows, so part files read in name
    order give ascending keys (code point order) without one task sorting
    everything.  An existing folder makes the write fail unless ``replace``.
    Returns ``folder, key, value`` read back from the written files.
    """
    spark = lines.sparkSession
    result, persisted = summaries(lines)
    mode = write_mode(replace)
    sources = {
        "unigram": ("unigram", "count"),
        "bigram": ("bigram", "count"),
        "host_location": ("location", "count"),
        "hostsincelocationpair": ("host_location", "host_since"),
    }
    def write(folder: str) -> None:
        key, value = sources[folder]
        line = F.concat_ws("\t", F.col(key), F.coalesce(F.col(value).cast("string"), F.lit("\\N")))
        # One location may hold a third of all pairs; the line id spreads it over tasks.
        order = [c for c in (key, "line_id") if c in result[folder].columns]
        result[folder].orderBy(*order).select(line.alias("value")).write.mode(mode).text(f"{out_dir}/{folder}")

    try:
        run_concurrently(write, list(sources))
    finally:
        for df in persisted:
            df.unpersist()
    return read_key_value_files(spark, out_dir)


def read_key_value_files(spark: SparkSession, out_dir: str, folders=EXPORT_FOLDERS) -> DataFrame:
    """``folder, key, value`` of every line of the exported folders."""
    frames = []
    for folder in folders:
        lines = spark.read.option("lineSep", "\n").text(f"{out_dir}/{folder}")
        frames.append(lines.select(
            F.lit(folder).alias("folder"),
            F.substring_index("value", "\t", 1).alias("key"),
            F.expr("substr(value, instr(value, '\t') + 1)").alias("value"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load(spark: SparkSession, exports_dir: str, tables_dir: str, database: str | None = None) -> DataFrame:
    """Declares the four tab-delimited tables at ``tables_dir/<table>`` and
    appends every part file of each export folder into its table.

    Export lines are read as text and typed here (``count`` as int,
    ``host_since`` as a strict date), then appended with the text writer as
    ``value<TAB>value`` lines with ``\\N`` for NULL, so no quoting or trimming
    can alter a key.  Loading twice holds every row twice, as appends do.
    Returns ``table_name, row_count`` after the load.
    """
    names = []
    for folder in EXPORT_FOLDERS:
        table = TABLE_OF_FOLDER[folder]
        qualified = f"{database}.{table}" if database else table
        location = f"{tables_dir}/{table}"
        create_delimited_table(spark, qualified, DELIMITED_SCHEMAS[table], location)
        load_into_table(spark, f"{exports_dir}/{folder}", qualified, location, date_value=(table == "host_loc_since"))
        names.append(qualified)
    return table_counts(spark, names, TABLES)


def load_into_table(spark: SparkSession, folder: str, table: str, location: str, date_value: bool = False) -> None:
    """Appends the ``key<TAB>value`` lines of ``folder`` to a delimited table."""
    raw = spark.read.option("lineSep", "\n").text(folder)
    key = F.substring_index("value", "\t", 1)
    value = F.expr("substr(value, instr(value, '\t') + 1)")
    typed = F.date_format(parse_date(value), "yyyy-MM-dd") if date_value else F.when(
        value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("int").cast("string")
    )
    line = F.concat_ws("\t", key, F.coalesce(typed, F.lit("\\N")))
    raw.select(line.alias("value")).write.mode("append").text(location)
    spark.sql(f"REFRESH TABLE {table}")


# Reference SQL (DuckDB dialect): row counts of the four tables, and the
# exported key/value lines.
SUMMARY_TABLE_COUNTS_SQL = (
    "SELECT 'unigram' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (" + UNIGRAM_COUNTS_SQL + ") "
    "UNION ALL SELECT 'bigram', count(*) FROM (" + BIGRAM_COUNTS_SPLIT_SQL + ") "
    "UNION ALL SELECT 'host_location', count(*) FROM (" + LOCATION_COUNTS_SQL + ") "
    "UNION ALL SELECT 'host_loc_since', count(*) FROM (" + LOCATION_SINCE_PAIRS_SQL + ")"
)

EXPORT_KEY_VALUE_FILES_SQL = (
    "SELECT 'unigram' AS folder, unigram AS key, CAST(count AS VARCHAR) AS value FROM (" + UNIGRAM_COUNTS_SQL + ") "
    "UNION ALL SELECT 'bigram', bigram, CAST(count AS VARCHAR) FROM (" + BIGRAM_COUNTS_SPLIT_SQL + ") "
    "UNION ALL SELECT 'host_location', location, CAST(count AS VARCHAR) FROM (" + LOCATION_COUNTS_SQL + ") "
    "UNION ALL SELECT 'hostsincelocationpair', host_location, host_since FROM (" + LOCATION_SINCE_PAIRS_SQL + ")"
)
