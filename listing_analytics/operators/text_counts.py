"""Word and word-pair counts over listing titles.

Titles come from two places: the first field of tab-separated export lines
(header lines dropped) and the ``name`` column of the listing snapshots.
Counting is ``explode`` + ``groupBy().count()``: Spark aggregates partially in
every map task before the shuffle, so a very frequent word costs one row per
task, not one per occurrence, and hot words do not skew the reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions import text, tsv
from listing_analytics.functions.arrays import explode_present
from listing_analytics.functions.dates import utc_month
from listing_analytics.operators.ranking import rank_globally, top_k
from listing_analytics.session import ensure_checkpoint_dir


def line_titles(lines: DataFrame) -> DataFrame:
    """``line_id, title`` for every export line that is not a header."""
    title = tsv.first_field("line")
    return lines.select("line_id", title.alias("title")).where(~tsv.is_header("title"))


def tokenize_split_lines(lines: DataFrame) -> DataFrame:
    """``line_id, tokens``: split-mode tokens of each kept line's title."""
    return line_titles(lines).select("line_id", text.split_tokens("title").alias("tokens"))


def split_pairs_by_line(lines: DataFrame) -> DataFrame:
    """``line_id, position, bigram``: neighbouring split-mode tokens of each title."""
    pairs = tokenize_split_lines(lines).select("line_id", text.adjacent_pairs("tokens").alias("pairs"))
    return explode_present(pairs, F.col("pairs"), "bigram", "line_id", position="pos").select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), "bigram"
    )


def tokenize_strip_names(listings: DataFrame) -> DataFrame:
    """``listing_id, scraped_at, ingested_at, tokens`` in strip mode."""
    return listings.select(
        "listing_id", "scraped_at", "ingested_at", text.strip_tokens("name").alias("tokens")
    )


def count_terms(df: DataFrame, terms: str, term_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each element of an array column, optionally per group."""
    exploded = explode_present(df, F.col(terms), term_name, *by)
    return exploded.groupBy(*by, term_name).agg(F.count(F.lit(1)).alias("count"))


def unigram_counts(lines: DataFrame) -> DataFrame:
    """``unigram, count`` over the titles of the export lines."""
    return count_terms(tokenize_split_lines(lines), "tokens", "unigram")


def bigram_counts_split(lines: DataFrame) -> DataFrame:
    """``bigram, count`` of split-mode pairs over the export lines."""
    pairs = tokenize_split_lines(lines).select(text.adjacent_pairs("tokens").alias("pairs"))
    return count_terms(pairs, "pairs", "bigram")


def bigram_counts_strip(listings: DataFrame) -> DataFrame:
    """``bigram, count`` of strip-mode pairs over ``name``; NULL names give none.

    Tokens get their own projection: the pair builder refers to its input
    several times, and Spark keeps an expensive expression used more than once
    in its own column instead of repeating it.
    """
    tokens = listings.select(text.strip_tokens("name").alias("tokens"))
    pairs = tokens.select(text.adjacent_pairs("tokens").alias("pairs"))
    return count_terms(pairs, "pairs", "bigram")


def bigram_mode_differences(listings: DataFrame) -> DataFrame:
    """Pairs whose split-mode and strip-mode counts differ (absent = 0).

    Both counts come from one scan: each name yields its pairs tagged with the
    mode, and one aggregation produces both columns.
    """
    tokens = listings.select(
        text.split_tokens("name").alias("split_tokens"), text.strip_tokens("name").alias("strip_tokens")
    )

    def tagged(tokens_col: str, split: int):
        return F.transform(
            text.adjacent_pairs(tokens_col),
            lambda p: F.struct(p.alias("b"), F.lit(split).alias("s"), F.lit(1 - split).alias("t")),
        )

    both = explode_present(tokens, F.concat(tagged("split_tokens", 1), tagged("strip_tokens", 0)), "p")
    counted = both.groupBy(F.col("p.b").alias("bigram")).agg(
        F.sum("p.s").cast("bigint").alias("split_count"),
        F.sum("p.t").cast("bigint").alias("strip_count"),
    )
    return counted.where(F.col("split_count") != F.col("strip_count"))


def term_counts_by_month(listings: DataFrame) -> DataFrame:
    """``month, unigram, count``: split-mode words per scrape month."""
    words = listings.select(utc_month("scraped_at").alias("month"), text.split_tokens("name").alias("tokens"))
    return count_terms(words, "tokens", "unigram", by=["month"])


def top_terms_by_neighbourhood(listings: DataFrame, k: int = 10) -> DataFrame:
    """``neighbourhood, rank, unigram, count``: the ``k`` most frequent words
    per neighbourhood, ties by word.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit
    before the shuffle, so a large neighbourhood never sends all its words to
    one task.
    """
    words = listings.select("neighbourhood", text.split_tokens("name").alias("tokens"))
    counts = count_terms(words, "tokens", "unigram", by=["neighbourhood"])
    w = Window.partitionBy("neighbourhood").orderBy(F.desc("count"), F.asc("unigram"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("neighbourhood", F.col("rank").cast("int"), "unigram", "count")


def top_unigrams(lines: DataFrame, k: int = 15) -> DataFrame:
    return top_k(unigram_counts(lines), k, [F.desc("count"), F.asc("unigram")])


def top_bigrams(lines: DataFrame, k: int = 15) -> DataFrame:
    return top_k(bigram_counts_split(lines), k, [F.desc("count"), F.asc("bigram")])


def ranked_bigrams(listings: DataFrame) -> DataFrame:
    """Every strip-mode pair with its 1-based rank by count desc, then bigram."""
    ranked = rank_globally(bigram_counts_strip(listings), [F.desc("count"), F.asc("bigram")])
    return ranked.select("rank", "bigram", "count")


# Reference SQL (DuckDB dialect) for the counts above, over tables registered
# under their own names.  Used by the tests to check the Spark plans.
_SPLIT_TOKENS_SQL = (
    r"regexp_extract_all(lower(regexp_replace(regexp_replace({x}, '[!-/:-@\[-`{{-~]', ' ', 'g'), "
    r"'[^a-zA-Z0-9 ]', '', 'g')), '[a-z0-9]+')"
)
_STRIP_TOKENS_SQL = (
    r"list_transform(regexp_extract_all({x}, '[^\x{{09}}-\x{{0D}}\x{{1C}}-\x{{20}}\x{{85}}\x{{A0}}"
    r"\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+'), "
    r"lambda w: lower(regexp_replace(w, '[^a-zA-Z0-9]', '', 'g')))"
)
_PAIRS_SQL = (
    "list_filter(list_transform(range(1, len({t})), lambda i: CASE WHEN {t}[i] <> '' AND {t}[i + 1] <> '' "
    "THEN {t}[i] || ' ' || {t}[i + 1] END), lambda p: p IS NOT NULL)"
)
_LINE_TOKENS_CTE = (
    "kept AS (SELECT line_id, split_part(line, chr(9), 1) AS title FROM listing_lines "
    "WHERE split_part(line, chr(9), 1) <> 'name'), "
    "tok AS (SELECT line_id, " + _SPLIT_TOKENS_SQL.format(x="title") + " AS tokens FROM kept)"
)

TOKENIZE_SPLIT_SQL = "WITH " + _LINE_TOKENS_CTE + " SELECT line_id, tokens FROM tok"

ADJACENT_PAIRS_SQL = (
    "WITH " + _LINE_TOKENS_CTE + ", pr AS (SELECT line_id, " + _PAIRS_SQL.format(t="tokens")
    + " AS pairs FROM tok) SELECT line_id, CAST(generate_subscripts(pairs, 1) AS INTEGER) AS position, "
    "unnest(pairs) AS bigram FROM pr"
)

UNIGRAM_COUNTS_SQL = (
    "WITH " + _LINE_TOKENS_CTE + " SELECT w AS unigram, CAST(count(*) AS BIGINT) AS count "
    "FROM (SELECT unnest(tokens) AS w FROM tok) GROUP BY w"
)

BIGRAM_COUNTS_SPLIT_SQL = (
    "WITH " + _LINE_TOKENS_CTE + " SELECT b AS bigram, CAST(count(*) AS BIGINT) AS count "
    "FROM (SELECT unnest(" + _PAIRS_SQL.format(t="tokens") + ") AS b FROM tok) GROUP BY b"
)

TOP_UNIGRAMS_SQL = "SELECT * FROM (" + UNIGRAM_COUNTS_SQL + ") ORDER BY count DESC, unigram LIMIT 15"

TOP_BIGRAMS_SQL = "SELECT * FROM (" + BIGRAM_COUNTS_SPLIT_SQL + ") ORDER BY count DESC, bigram LIMIT 15"

TOKENIZE_STRIP_SQL = (
    "SELECT listing_id, scraped_at, ingested_at, " + _STRIP_TOKENS_SQL.format(x="name")
    + " AS tokens FROM listings"
)

BIGRAM_COUNTS_STRIP_SQL = (
    "WITH t AS (SELECT " + _STRIP_TOKENS_SQL.format(x="name") + " AS tokens FROM listings) "
    "SELECT b AS bigram, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest("
    + _PAIRS_SQL.format(t="tokens") + ") AS b FROM t) GROUP BY b"
)

RANKED_BIGRAMS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram) AS BIGINT) AS rank, bigram, count "
    "FROM (" + BIGRAM_COUNTS_STRIP_SQL + ")"
)

BIGRAM_MODE_DIFFERENCES_SQL = (
    "WITH sp AS (SELECT b AS bigram, count(*) AS n FROM (SELECT unnest("
    + _PAIRS_SQL.format(t=_SPLIT_TOKENS_SQL.format(x="name")) + ") AS b FROM listings) GROUP BY b), "
    "st AS (" + BIGRAM_COUNTS_STRIP_SQL + ") "
    "SELECT coalesce(sp.bigram, st.bigram) AS bigram, CAST(coalesce(sp.n, 0) AS BIGINT) AS split_count, "
    "CAST(coalesce(st.count, 0) AS BIGINT) AS strip_count FROM sp FULL OUTER JOIN st ON sp.bigram = st.bigram "
    "WHERE coalesce(sp.n, 0) <> coalesce(st.count, 0)"
)

TERM_COUNTS_BY_MONTH_SQL = (
    "SELECT month, w AS unigram, CAST(count(*) AS BIGINT) AS count FROM (SELECT "
    "CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE) AS month, unnest("
    + _SPLIT_TOKENS_SQL.format(x="name") + ") AS w FROM listings) GROUP BY month, w"
)

TOP_TERMS_BY_NEIGHBOURHOOD_SQL = (
    "SELECT neighbourhood, CAST(rank AS INTEGER) AS rank, unigram, count FROM (SELECT neighbourhood, unigram, count, "
    "row_number() OVER (PARTITION BY neighbourhood ORDER BY count DESC, unigram) AS rank FROM ("
    "SELECT neighbourhood, w AS unigram, CAST(count(*) AS BIGINT) AS count FROM (SELECT neighbourhood, unnest("
    + _SPLIT_TOKENS_SQL.format(x="name") + ") AS w FROM listings) GROUP BY neighbourhood, w)) WHERE rank <= 10"
)


def title_collocations(lines: DataFrame) -> DataFrame:
    """``bigram, count, expected, lift``: which word pairs of the titles stand
    together more often than chance.

    ``expected`` is the count that a pair would have if its two words met by
    chance: pairs that start with the first word times pairs that end with the
    second, over all pairs.  The pair counts are computed once, in the shared
    checkpoint folder, and hold each word pair once, so a frequent word weighs
    no more than the number of words beside it.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    words = F.split("bigram", " ")
    pairs = bigram_counts_split(lines).select("bigram", "count", words[0].alias("first"), words[1].alias("second"))
    pairs = pairs.checkpoint()
    total = pairs.agg(F.sum("count")).first()[0] or 1
    firsts = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("first_count"))
    seconds = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("second_count"))
    expected = F.col("first_count") * F.col("second_count") / F.lit(float(total))
    return (
        pairs.join(firsts, "first")
        .join(seconds, "second")
        .select("bigram", "count", expected.alias("expected"))
        .withColumn("lift", F.col("count") / F.col("expected"))
    )


TITLE_COLLOCATIONS_SQL = (
    "WITH b AS (" + BIGRAM_COUNTS_SPLIT_SQL + "), e AS (SELECT bigram, count, CAST(sum(count) OVER (PARTITION BY split_part(bigram, ' ', 1)) "
    "AS DOUBLE) * CAST(sum(count) OVER (PARTITION BY split_part(bigram, ' ', 2)) AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) "
    "AS expected FROM b) SELECT bigram, count, expected, count / expected AS lift FROM e"
)
