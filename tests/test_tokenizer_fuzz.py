"""Tokenizers against a plain-Python statement of the same rules, over many
random titles, and counts that do not depend on partitioning."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from listing_analytics.functions import text
from listing_analytics.operators import text_counts
from listing_analytics.sources import tables

# Characters the two rules treat differently: ASCII letters, digits and
# punctuation, every white-space code point Python's str.split() uses, accented
# and other-script letters, the Kelvin sign, a right quote and an emoji.
ALPHABET = (
    "abcXYZ019 " + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    + "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    + "\u00e9\u00fc\u00f1\u212a\u2019\u00df\u0416\u6f22\U0001F600"
)


def python_split_tokens(s):
    s = re.sub(r"[!-/:-@\[-`{-~]", " ", s)
    s = re.sub(r"[^a-zA-Z0-9 ]", "", s)
    return s.lower().split()


def python_strip_tokens(s):
    return [re.sub(r"[^a-zA-Z0-9]", "", w).lower() for w in s.split()]


def python_pairs(tokens):
    return [f"{a} {b}" for a, b in zip(tokens, tokens[1:]) if a and b]


def test_random_titles_follow_both_rules(spark):
    rng = random.Random(7)
    titles = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, name string")
    rows = df.select(
        "i",
        text.split_tokens("name").alias("split"),
        text.strip_tokens("name").alias("strip"),
    ).select("i", "split", "strip", text.adjacent_pairs("split").alias("sp"), text.adjacent_pairs("strip").alias("tp"))
    for r in rows.collect():
        t = titles[r["i"]]
        assert r["split"] == python_split_tokens(t), repr(t)
        assert r["strip"] == python_strip_tokens(t), repr(t)
        assert r["sp"] == python_pairs(python_split_tokens(t)), repr(t)
        assert r["tp"] == python_pairs(python_strip_tokens(t)), repr(t)


def test_counts_do_not_depend_on_partitioning(spark, sf0001):
    lines = tables.listing_lines(spark, sf0001)
    one = text_counts.bigram_counts_split(lines.coalesce(1))
    many = text_counts.bigram_counts_split(lines.repartition(7, F.rand(3)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
