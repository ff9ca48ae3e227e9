"""Word and pair counts: hand-made titles, laws, and DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from listing_analytics import jobs
from listing_analytics.functions import text
from listing_analytics.operators import text_counts

# Made-up titles with the awkward characters the two tokenizer modes treat differently.
TITLES = [
    ("Cosy 2-bed flat", ["cosy", "2", "bed", "flat"], ["cosy 2", "2 bed", "bed flat"], ["cosy 2bed", "2bed flat"]),
    ("King's Cross", ["king", "s", "cross"], ["king s", "s cross"], ["kings cross"]),
    ("King\u2019s Cross", ["kings", "cross"], ["kings cross"], ["kings cross"]),
    ("Bright & airy loft", ["bright", "airy", "loft"], ["bright airy", "airy loft"], ["airy loft"]),
    ("Flat ★ Soho", ["flat", "soho"], ["flat soho"], []),
    ("Café près Soho", ["caf", "prs", "soho"], ["caf prs", "prs soho"], ["caf prs", "prs soho"]),
    ("Big\u00a0room here", ["bigroom", "here"], ["bigroom here"], ["big room", "room here"]),
    ("\u212aing bed", ["ing", "bed"], ["ing bed"], ["ing bed"]),
    ("go go go", ["go", "go", "go"], ["go go", "go go"], ["go go", "go go"]),
    ("  two   spaces ", ["two", "spaces"], ["two spaces"], ["two spaces"]),
    ("Studio", ["studio"], [], []),
    ("!!!", [], [], []),
    ("", [], [], []),
    ("top\nfloor flat", ["topfloor", "flat"], ["topfloor flat"], ["top floor", "floor flat"]),
]


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(t[0],) for t in TITLES] + [(None,)], "name string")


def test_split_and_strip_modes(titles):
    rows = titles.select(
        "name",
        text.split_tokens("name").alias("tok"),
        text.adjacent_pairs(text.split_tokens("name")).alias("split_pairs"),
        text.adjacent_pairs(text.strip_tokens("name")).alias("strip_pairs"),
    ).collect()
    got = {r["name"]: r for r in rows}
    for name, tokens, split_pairs, strip_pairs in TITLES:
        assert got[name]["tok"] == tokens, name
        assert got[name]["split_pairs"] == split_pairs, name
        assert got[name]["strip_pairs"] == strip_pairs, name
    assert got[None]["tok"] is None
    assert got[None]["strip_pairs"] is None


def test_strip_tokens_keep_emptied_words(titles):
    row = titles.where(F.col("name") == "Bright & airy loft").select(text.strip_tokens("name")).first()
    assert row[0] == ["bright", "", "airy", "loft"]
    empty = titles.where(F.col("name") == "").select(text.strip_tokens("name")).first()
    assert empty[0] == []


def test_pair_count_law(spark, sf0001):
    pairs = jobs.adjacent_pairs(spark, sf0001)
    tokens = jobs.tokenize_split(spark, sf0001)
    expected = tokens.select(F.sum(F.greatest(F.size("tokens") - 1, F.lit(0)))).first()[0]
    assert pairs.count() == expected
    assert jobs.bigram_counts_split(spark, sf0001).agg(F.sum("count")).first()[0] == expected


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (jobs.tokenize_split, text_counts.TOKENIZE_SPLIT_SQL, False),
        (jobs.adjacent_pairs, text_counts.ADJACENT_PAIRS_SQL, False),
        (jobs.unigram_counts, text_counts.UNIGRAM_COUNTS_SQL, False),
        (jobs.bigram_counts_split, text_counts.BIGRAM_COUNTS_SPLIT_SQL, False),
        (jobs.top_unigrams, text_counts.TOP_UNIGRAMS_SQL, True),
        (jobs.top_bigrams, text_counts.TOP_BIGRAMS_SQL, True),
        (jobs.tokenize_strip, text_counts.TOKENIZE_STRIP_SQL, False),
        (jobs.bigram_counts_strip, text_counts.BIGRAM_COUNTS_STRIP_SQL, False),
        (jobs.ranked_bigrams, text_counts.RANKED_BIGRAMS_SQL, False),
        (jobs.bigram_mode_differences, text_counts.BIGRAM_MODE_DIFFERENCES_SQL, False),
        (jobs.term_counts_by_month, text_counts.TERM_COUNTS_BY_MONTH_SQL, False),
        (jobs.top_terms_by_neighbourhood, text_counts.TOP_TERMS_BY_NEIGHBOURHOOD_SQL, False),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered=ordered)
