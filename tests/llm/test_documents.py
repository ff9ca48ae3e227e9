"""Near duplicates, quality, search, shards and page text against plain versions."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import (
    near_duplicates, page_text, quality_model, quality_rules, shuffled_shards, text_statistics,
)
from listing_analytics.operators.components import connected_components
from listing_analytics.llm.corpus import find_package


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "node bigint, other bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(31)] + [(100, 100), (101, 100)]


def test_near_duplicates_match_brute_force(docs, no_docs):
    rows = [r for r in docs.collect()]
    runs = []
    for r in rows:
        words = (r["text"] or "").split()
        runs.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, group = Counter(), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        known = rows[a]["doc_id"] is not None and rows[b]["doc_id"] is not None
        if known and runs[a] and runs[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            links.update((a, b))
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    expected = Counter((r["doc_id"], smallest[group[i]], links[i]) for i, r in enumerate(rows))
    assert Counter(map(tuple, near_duplicates.find_near_duplicates(docs).collect())) == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(0) == 1 and not {1, 2} & set(ids) and ids.count(None) == 2
    assert near_duplicates.find_near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"own{i}"])) for i in range(30)]  # made-up near copies, all different
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 29)}


def test_shards_hold_every_row_once(docs, no_docs, scratch_dir):
    placed = shuffled_shards.write_shuffled(docs, "doc_id", f"{scratch_dir}/a", shards=5, bucket_bytes=20_000)
    rows = placed.collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(tuple(r["record"]) for r in rows) == Counter(map(tuple, docs.collect()))
    assert shuffled_shards.write_shuffled(no_docs, "doc_id", f"{scratch_dir}/b", shards=5).count() == 0


def test_shards_on_disk_hold_the_documents(spark, docs, scratch_dir, monkeypatch):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(shuffled_shards, "new_shared_dir", lambda *_: f"{scratch_dir}/shards")
    placed = shuffled_shards.shard_documents(spark, scratch_dir, shards=3).collect()
    texts = [r["text"] for i in range(3) for r in spark.read.parquet(f"{scratch_dir}/shards/shard={i}").select("record.text").collect()]
    assert Counter(texts) == Counter(r["text"] for r in docs.collect())
    found = Counter((r["size"], r["text_crc32"]) for r in placed)
    assert found == Counter((len(t) + 8, zlib.crc32(t)) for t in ((text or "").encode() for text in texts))


@pytest.mark.parametrize("text, covered", [("a b c a b c", 6), ("a b c d a b c", 6), ("a a a a", 4), ("a b", 0), ("", 0)])
def test_repeated_words(text, covered):
    assert text_statistics.repeated_words(text.split()) == covered


@pytest.fixture(scope="module")
def labels(spark, docs):
    # Made-up labels: the texts of odd ids get junk words below.
    return spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5, None)], "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def mixed(spark):
    from tests.llm.conftest import prose

    rows = [(i, prose(i, 90) if i % 2 else " ".join(w + "###" for w in prose(i, 90).split())) for i in range(400)]
    return spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id bigint, text string")


def test_rules_keep_good_documents_only(spark, mixed, labels):
    find_package(spark)
    rules = quality_rules.learn_from_labels(mixed, labels)
    assert rules and all(str(c) for rule in rules for c in rule)
    judged = quality_rules.judge(mixed, rules).select("doc_id", "_judged.*").collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i in range(400) if i % 2}
    assert quality_rules.learn_from_labels(mixed, labels.where("false")) == []


def test_model_ranks_labels_it_never_saw(spark, mixed, labels):
    find_package(spark)
    model = quality_model.fit_from_labels(mixed, labels)
    scored = quality_model.score(mixed, model).where(quality_model.held_out()).collect()
    assert scored and all((r["_score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored if r["doc_id"] < 400)
    assert quality_model.fit(["x"], [np.zeros(0)], np.zeros(0)).scores([np.zeros(2)]).tolist() == [0.5, 0.5]


# Made-up pages: the first div repeats across the site, without telling markup.
SITE = "<div>All rights belong to the owners of this fine web site today</div>"


def page(i: int) -> str:
    return f"<body>{SITE}<nav>Home</nav><div>Unique {i} text &amp; more<br>of page {i}</div><div class='user-comments'>hi</div></body>"


def test_pages_lose_what_the_site_repeats(spark):
    find_package(spark)
    rows = [(i, "http://a.example/x", page(i)) for i in range(4)] + [
        (10, "http://b.example", "<p>no site<article><h1>T</h1><p>one\n two<p>three</article><footer>f</footer>"),
        (11, None, None), (12, "http://b.example", ""), (13, "http://b.example", "<p>unclosed <b>bold"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(pages).collect()}
    assert {i: found[i] for i in range(4)} == {i: f"Unique {i} text & more of page {i}" for i in range(4)}
    assert found[10].endswith("T\none two\nthree") and found[11] == found[12] == "" and found[13] == "unclosed bold"
    assert page_text.extract_pages(pages.where("false")).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<article>a<p class='advert'>b<p>c<ul><li class=ad>d<ul><li>e</li></ul>f<li>g</ul></article>", "a\nc\ng"),
    ("<table><tr><td class='sidebar'>a<td>b</table><p hidden>c</p>d", "b\nd"),
    ("<main><div id='share-prices'>a</div><div class='related-work'>b</div><p class='search-engines'>c</main>", "a\nb\nc"),
    ("<title>t</title><div class='x comments-list'>a</div><p>b <span class=ad>c<span>d</span>e</span> f", "b\nf"),
    ("<p class=ad><b>a<p>b", "b"), ("</p></i>" * 20_000 + "a", "a"), ("<i>" * 20_000 + "a" + "</b>" * 20_000, "a"),
])
def test_markup_tells_what_is_outside(html, text):
    assert page_text.main_text(html, np.zeros(0, np.int64)) == text


def test_repeats_equal_a_plain_search(spark):
    # Made-up pages without telling markup: passages of 5 to 12 words that some pages share.
    draw = random.Random(4)
    passages = [" ".join(f"p{i}w{j}" for j in range(5 + i)) for i in range(8)]
    rows = []
    for i in range(60):
        own = [f"own {i} " + " ".join(f"o{i}x{j}" for j in range(9)), *draw.sample(passages, 3)]
        rows.append((i, f"http://{'ab'[i % 2]}.example/{i}", own))
    rows += [(60, "http://a.example/60", rows[0][2]), (61, "http://c.example", rows[1][2]), (62, "http://a.example/62", passages[7:])]

    def runs(blocks):
        words = " ".join(blocks).split()
        return [tuple(words[i:i + 8]) for i in range(len(words) - 7)]

    holders = {}
    for _, url, blocks in rows:
        for run in runs(blocks):
            holders.setdefault((url[:16], run), set()).add(tuple(blocks))
    expected = {}
    for i, url, blocks in rows:
        common = [j for j, run in enumerate(runs(blocks)) if len(holders[url[:16], run]) > 1]
        covered, place, kept = {j + k for j in common for k in range(8)}, 0, []
        for block in blocks:
            size = len(block.split())
            if 2 * len(covered & set(range(place, place + size))) <= size:
                kept.append(block)
            place += size
        expected[i] = "\n".join(kept)
    pages = [(i, url, "".join(f"<div>{b}</div>" for b in blocks)) for i, url, blocks in rows]
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3))
    assert {r["page_id"]: r["text"] for r in found.collect()} == expected
    assert expected[62] == "" and expected[61].count("\n") == 3


def test_one_document_of_each_class_stays(spark):
    # Made-up texts: near copies, and different texts under one id.
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words, "more"])
    other = " ".join(reversed(words))
    rows = [(1, " ".join(words), "a"), (2, near, "b"), (2, other, "c"), (2, other, "c"), (3, None, "d"), (3, "", "e"), (4, near, "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=lambda r: r[:1])[:2] == [rows[0], rows[2]]
    assert [r[0] for r in sorted(kept)] == [1, 2, 3]


def test_filters_keep_columns_named_like_their_own(spark, sf0001):
    columns = {"_counts": F.lit("a"), "_score": F.lit("b"), "_judged": F.lit("c"), "row": F.lit("d")}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns(columns)
    for keep in (quality_rules.keep_good, quality_model.keep_likely_good):
        kept = keep(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*columns).distinct().collect()} == {("a", "b", "c", "d")}
