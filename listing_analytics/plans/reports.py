"""The ranked text report of strip-mode word pairs.

One line per distinct pair, formatted ``('w1 w2', n)``, most frequent first
and ties by pair.  The ranking is computed across many tasks and written
straight from the range-sorted partitions, so part files read in name order
give the report in order and no machine ever holds all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.ranking import rank_globally
from listing_analytics.session import write_mode
from listing_analytics.operators.text_counts import RANKED_BIGRAMS_SQL, bigram_counts_strip


def report_line(bigram: str = "bigram", count: str = "count"):
    """``('w1 w2', n)``; pairs hold only [a-z0-9] and one space, so no quoting."""
    return F.format_string("('%s', %d)", F.col(bigram), F.col(count))


def bigram_text_report(listings: DataFrame, out_path: str, replace: bool = False) -> DataFrame:
    """Writes the report folder and returns ``rank, line``; an existing folder
    is replaced only when ``replace`` is set."""
    ranked = rank_globally(bigram_counts_strip(listings), [F.desc("count"), F.asc("bigram")])
    lines = ranked.select("rank", report_line().alias("line"))
    lines.select(F.col("line").alias("value")).write.mode(write_mode(replace)).text(out_path)
    return lines


# Reference SQL (DuckDB dialect): the report's numbered lines.
BIGRAM_TEXT_REPORT_SQL = (
    "SELECT rank, '(''' || bigram || ''', ' || CAST(count AS VARCHAR) || ')' AS line FROM ("
    + RANKED_BIGRAMS_SQL + ")"
)
