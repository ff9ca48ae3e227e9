"""Repeated runs, vector codes and the class-based language model against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from listing_analytics.llm import class_language_model, repeated_runs, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every period compared over the whole text; the smallest names a stretch."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    found = 0
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(0, 5)):
            words = [b"%d" % draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 50))]
            texts.append(words[:10] + words[10 : 10 + draw.randint(1, 9)] * draw.randint(0, 7) + words[20:])
        expected = [plain_runs(words) for words in texts]
        assert repeated_runs.runs_of_texts(texts) == expected
        found += sum(map(len, expected))
    assert found > 100


def test_texts_without_their_repeats(spark, docs, no_docs):
    texts = ["a b c " * 5 + "d", "x\ty  x\ny x y x y x y z", "word", None, "tic " * 50_000]  # made-up loops
    rows = spark.createDataFrame(list(enumerate(texts)), "runs bigint, text string")
    found = {r["text"]: r for r in repeated_runs.collapse_repeats(rows).collect()}
    assert found[texts[0]]["collapsed"] == "a b c d" and found[texts[0]]["runs"] == [(0, 15, 3)]
    assert found[texts[1]]["collapsed"] == "x y z"
    assert (found[None]["collapsed"], found[None]["runs"]) == ("", [])
    assert found[texts[4]]["collapsed"] == "tic"
    summary = {r["doc_id"]: r for r in repeated_runs.summarise_runs(rows.withColumnRenamed("runs", "doc_id")).collect()}
    assert tuple(summary[1])[:6] == (1, 1, 0, 10, 2, 5000)
    assert summary[0]["runs_sha256"] == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert tuple(summary[2])[1:6] == (0, None, None, None, None)
    assert repeated_runs.summarise_runs(docs).count() == docs.count()
    assert repeated_runs.summarise_runs(no_docs).count() == 0


@pytest.fixture(scope="module")
def vector_rows():
    draw = np.random.default_rng(4)
    rows = [(i, i % 3 or None, draw.normal(0, 0.2, 32).tolist(), "x") for i in range(400)]
    nan = float("nan")
    odd = [(500, 1, None, "x"), (501, 1, [None] * 32, "x"), (502, 1, [nan] * 32, "x"), (503, 1, [], "x"), (None, 1, rows[0][2], "x")]
    return [*rows, rows[7], *odd]


def test_vector_codes_equal_a_plain_version(spark, vector_rows):
    table = spark.createDataFrame(vector_rows, "id bigint, label int, vector array<float>, code string").repartition(3)
    books = vector_codes.learn_codebooks(table, parts=16, entries=10, rounds=2)
    kept = [r for r in vector_rows if r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = np.floor(np.array([r[2] for r in kept], dtype=np.float32).astype(float) * 256).astype(int)
    expected, codes, errors = [], [], np.zeros(len(kept), int)
    for part in np.split(whole, 16, axis=1):
        book = part[:10].copy()
        for turn in range(3):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for entry in set(nearest) if turn < 2 else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        expected.append(book)
        codes.append(nearest)
        errors += distance.min(axis=1)
    assert all((a == b).all() for a, b in zip(books, expected)) and len(books) == 16
    found = vector_codes.encode_vectors(table, books).collect()
    assert Counter((r["id"], r["label"], r["code"], r["error"]) for r in found) == Counter(
        (r[0], r[1], bytes(c).hex(), int(e)) for r, c, e in zip(kept, np.array(codes, dtype=np.uint8).T, errors)
    )


def test_vector_codes_of_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "id bigint, vector array<float>")
    assert vector_codes.learn_codebooks(none) == []
    assert vector_codes.encode_vectors(none, []).count() == 0


def test_cells_that_share_a_slot_are_told_apart(monkeypatch):
    monkeypatch.setattr(vector_codes, "CELLS", 2)
    draw = np.random.default_rng(1)
    book, points = draw.integers(-99, 99, (20, 3)), draw.integers(-150, 150, (500, 3))
    entry, distance = vector_codes.NearestEntry(book)(points)
    plain = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (entry == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def test_language_model_counts_and_sums(spark, docs, no_docs):
    rows = docs.collect()
    train = [r for r in rows if r["doc_id"] is not None and r["doc_id"] % 4]
    texts = docs.where("doc_id % 4 > 0").selectExpr("coalesce(text, '') AS text")
    model, counts = class_language_model.learn(texts, vocabulary=50, classes=4, rounds=2)
    plain = Counter(w for r in train for w in [*lower(r["text"]), ""])
    total, distinct = sum(plain.values()), len(plain)
    assert (model.tokens, model.distinct, counts.count()) == (total, distinct, distinct)
    scored = class_language_model.score(docs, model, counts)
    assert scored.columns == ["doc_id", "lang", "node", "_counts", "n_tokens", "n_known", "base_score", "score"]
    key = lambda row: (str(row[0]), row[1], row[2])
    found = sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in scored.collect()), key=key)
    expected = []
    for r in rows:
        words = [*lower(r["text"]), ""]
        base = sum(math.log10((plain[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        expected.append((r["doc_id"], len(words), sum(plain[w] > 0 for w in words), pytest.approx(base)))
    assert found == sorted(expected, key=key)

    empty, none = class_language_model.learn(no_docs.select("text"))
    assert {r["base_score"] for r in class_language_model.score(docs.limit(1), empty, none).collect()} == {0.0}
    assert class_language_model.score(no_docs, model, counts).count() == 0


def test_probabilities_of_the_next_token_add_up_to_one(spark, docs):
    model, counts = class_language_model.learn(docs.selectExpr("coalesce(text, '') AS text"), vocabulary=200, classes=8)
    follows = 10 ** model.transition_logs()
    assert follows.sum(axis=1) == pytest.approx(1)
    in_class = np.bincount(model.class_of, 10 ** model.emission_logs(), len(follows))
    in_class[model.class_of[model.numbers.rare]] -= 1  # rare words come from the table of counts
    rare = counts.where("n > 0").toPandas()
    rare = rare[[bytes(w) not in model.numbers and bytes(w) != b"" for w in rare["word"]]]["n"]
    unseen = 0.1 / (model.rare_tokens + 0.1 * (model.rare_distinct + 1))
    assert ((rare + 0.1) / (model.rare_tokens + 0.1 * (model.rare_distinct + 1))).sum() + unseen == pytest.approx(1)
    used = np.unique(model.class_of[model.times > 0])
    assert in_class[[c for c in used if c != model.class_of[model.numbers.rare]]] == pytest.approx(1)


def test_words_used_alike_get_one_class(spark):
    # Made-up sentences: an animal is always followed by a verb, and a verb by a place.
    draw = random.Random(2)
    kinds = [["cat", "dog", "owl", "fox"], ["sits", "waits", "sleeps", "eats"], ["here", "there", "outside", "inside"]]
    texts = [(" ".join(draw.choice(kind) for _ in range(6) for kind in kinds),) for _ in range(300)]
    frame = spark.createDataFrame(texts, "text string")
    model, counts = class_language_model.learn(frame, classes=3)
    classes = [{int(model.class_of[model.numbers[w.encode()]]) for w in kind} for kind in kinds]
    assert all(len(c) == 1 for c in classes) and len(set.union(*classes)) == 3
    scored = class_language_model.score(frame, model, counts).collect()
    assert all(r["score"] > r["base_score"] for r in scored)


def test_score_of_held_out_documents_beats_word_shares(spark, sf0001):
    rows = class_language_model.score_documents(spark, sf0001).collect()
    held = [r for r in rows if r["held_out"]]
    assert {r["held_out"] for r in rows} == {True, False} and len({r["train_tokens"] for r in rows}) == 1
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0) for r in rows)
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
