"""Main text of web pages, without what surrounds the article.

Markup tells most of it: text in menus, footers, forms and the like goes, text
in an ``article`` or ``main`` element stays.  Where markup is silent, a site
gives itself away by repetition.  There the words of a page are one stream, and
the suffixes of all streams of a host are brought together by their first
``RUN`` words.  Those that start suffixes of different pages are the host's
boilerplate; blocks that such runs cover go too.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from listing_analytics.llm.corpus import corpus_table, new_shared_dir, text_groups

#: Words that a repeated run has at least.
RUN = 8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr br".split()
)
#: Elements whose end tags are often left out, and the tags that end them when they start; a ``p`` ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr", "thead", "tbody", "tfoot"})
ENDED_BY |= dict.fromkeys(["tr", "thead", "tbody", "tfoot"], {"thead", "tbody", "tfoot"})
ENDED_BY["tr"] = ENDED_BY["tr"] | {"tr"}
OUTSIDE = set(
    "head title nav footer aside form script style noscript template iframe object svg button select textarea dialog".split()
)
MAIN = {"article", "main"}
#: Names in class, id or role that mark what is not article text.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice"
    " notices alert menu navbar nav navigation breadcrumb breadcrumbs sidebar footer comment comments replies related"
    " share sharing social newsletter subscribe popup modal complementary contentinfo search".split()
)
#: Words that only say how the named part is laid out, as in ``comments-list``.
LAYOUT = set("area bar block body bottom box button buttons container inner item items left link links list outer panel"
             " right section slot top unit widget wrap wrapper".split())
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def names_an_aside(value: str) -> bool:
    """Whether one of the names in an attribute is that of a part outside the article.

    The last word of a name says what it is: ``user-comments`` are comments, but
    ``search-engines`` are no search.
    """
    for name in value.split():
        words = NAME_WORD.findall(name)
        while len(words) > 1 and words[-1].lower() in LAYOUT:
            words.pop()
        if words and words[-1].lower() in ASIDE_NAMES:
            return True
    return False


class Blocks(HTMLParser):
    """Splits a page into blocks of text and notes where each stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag; outside the article and inside a main element, before it
        self.times = Counter()  # of each tag in ``open``
        self.outside = self.main = False
        self.parts: list[str] = []
        self.found: list[tuple[str, bool]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text and not self.outside:
            self.found.append((text, self.main))

    def leave(self, depth: int) -> None:
        """End the open element at ``depth`` and all within it."""
        _, self.outside, self.main = self.open[depth]
        self.times.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def end_unclosed(self, tag: str) -> None:
        """End the elements that a start of ``tag`` ends without an end tag."""
        depth = len(self.open) - 1
        while depth >= 0:
            last = self.open[depth][0]
            if last == "p" or tag in ENDED_BY.get(last, ()):
                self.leave(depth)
            elif last not in INLINE:
                return
            depth -= 1

    def handle_starttag(self, tag: str, attributes) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.end_unclosed(tag)
        if tag in VOID:
            return
        outside = tag in OUTSIDE or (tag == "header" and not self.main)
        if tag not in (*MAIN, "html", "body"):
            outside = outside or any(
                name == "hidden" or (name in ("class", "id", "role") and names_an_aside(value or ""))
                for name, value in attributes
            )
        if tag in INLINE:
            if not outside and not self.times[tag]:
                return  # only those in a marked one of their kind matter, to find its end
            if outside:
                self.end_block()
        self.open.append((tag, self.outside, self.main))
        self.times[tag] += 1
        self.outside = self.outside or outside
        self.main = self.main or tag in MAIN

    def handle_startendtag(self, tag: str, attributes) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attributes)
        elif tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.times[tag]:
            depth = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            self.end_block()
            self.leave(depth)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """The blocks that markup does not put outside the article: text, and whether in a main element."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def run_keys(words: list[str]) -> np.ndarray:
    """A hash of the first ``RUN`` words of each suffix that has so many."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    keys = np.zeros(max(0, len(words) - RUN + 1), dtype=np.uint64)
    for i in range(RUN):
        keys = (keys ^ hashes[i : i + len(keys)]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def undecided_words(blocks: list[tuple[str, bool]]) -> list[str]:
    return [word for text, main in blocks if not main for word in text.split()]


@F.arrow_udf(StructType([StructField("stream", LongType()), StructField("runs", ArrayType(LongType()))]))
def page_runs(html: pa.Array) -> pa.Array:
    """The runs of a page's undecided words, and a hash of all these words."""
    streams, runs = [], []
    for group in text_groups(html):
        for page in group:
            words = undecided_words(page_blocks(page))
            streams.append(xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63))
            runs.append(np.unique(run_keys(words)))
    return pa.StructArray.from_arrays(
        [pa.array(streams, pa.int64()), pa.array(runs, pa.list_(pa.int64()))], names=["stream", "runs"]
    )


def main_text(html: str, boilerplate: np.ndarray) -> str:
    """The blocks of a page less those that runs of ``boilerplate`` cover by more than half, one a line."""
    blocks = page_blocks(html)
    if not len(boilerplate):
        return "\n".join(text for text, _ in blocks)
    words = undecided_words(blocks)
    covered = np.zeros(len(words), dtype=bool)
    for start in np.flatnonzero(np.isin(run_keys(words), boilerplate)):
        covered[start : start + RUN] = True
    kept, place = [], 0
    for text, main in blocks:
        if not main:
            size = len(text.split())
            place += size
            if 2 * int(covered[place - size : place].sum()) > size:
                continue
        kept.append(text)
    return "\n".join(kept)


@F.arrow_udf(StringType())
def main_texts(html: pa.Array, boilerplate: pa.Array) -> pa.Array:
    found, done = [pa.array([], pa.string())], 0
    for group in text_groups(html):
        runs = boilerplate.slice(done, len(group)).to_pylist()
        found.append(pa.array([main_text(page, np.array(r or [], np.int64)) for page, r in zip(group, runs)], pa.string()))
        done += len(group)
    return pa.concat_arrays(found)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row; a page without text, or without html, has an empty one.

    Pages without a url count as one host.  Copies of a page do not make its text
    boilerplate; a page with nothing but what other pages of its host repeat has an
    empty text.
    """
    spark = pages.sparkSession
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), "^[a-z]+://([^/?#]*)", 1)
    key = F.xxhash64("page_id", "url")
    folder = new_shared_dir(spark, "page-runs")
    runs = pages.select(key.alias("page"), F.xxhash64(host).alias("host"), page_runs("html").alias("found"))
    runs.select("page", "host", "found.*").where("size(runs) > 0").write.parquet(f"{folder}/all")
    suffixes = spark.read.parquet(f"{folder}/all").withColumn("run", F.explode("runs")).drop("runs")
    # The smallest and the largest stream tell whether there are several; tasks reduce to them before the shuffle.
    repeated = suffixes.groupBy("host", "run").agg(F.min("stream").alias("a"), F.max("stream").alias("b")).where("a != b")
    by_page = suffixes.join(repeated.select("host", "run"), ["host", "run"]).groupBy("page").agg(F.collect_set("run").alias("runs"))
    by_page.write.parquet(f"{folder}/repeated")
    # Read from files, this side has a known size: Spark sends it to the pages if it is small.
    boilerplate = spark.read.parquet(f"{folder}/repeated")
    return (
        pages.select("page_id", "url", "html", key.alias("page"))
        .join(boilerplate, "page", "left")
        .select("page_id", "url", main_texts("html", "runs").alias("text"))
    )


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    extracted = extract_pages(corpus_table(spark, tables_dir, "pages"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))
