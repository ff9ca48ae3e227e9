"""Token counts, segmentations, files and packing against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import entropy_coding, merge_dropout, sequence_packing, token_counts, token_files
from listing_analytics.llm.corpus import find_package
from listing_analytics.llm.word_pieces import WordIds, vocabulary_path


def library(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(docs, name):
    texts = [r["text"] or "" for r in docs.collect()]
    with open(vocabulary_path(name), "rb") as file:
        found = WordIds(file.read()).results(texts)
    tokenizer = library(name)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_equal_the_library(spark, docs):
    find_package(spark)
    count = token_counts.token_counter(spark, vocabulary_path("byte_bpe_50k.json"))
    tokenizer = library("byte_bpe_50k.json")
    for row in docs.select("text", count("text").alias("n")).collect():
        assert row["n"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False))


def test_dropout_is_lossless_seeded_and_off_at_zero(docs):
    import sentencepiece

    path = vocabulary_path("piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = merge_dropout.Pieces(file.read())
    texts = [r["text"] or "" for r in docs.collect()]
    keys = list(range(len(texts)))
    ids = lambda seed, dropout: [np.frombuffer(i, "<i4").tolist() for i in pieces.encode(texts, keys, seed, dropout)]
    assert [pieces.decode(i) for i in ids(1, 0.3)] == texts
    assert ids(1, 0.3) == ids(1, 0.3) != ids(2, 0.3)
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, found in zip(texts, ids(1, 0.0)):
        if merge_dropout.SPACE not in text:  # the library would decode it as a space
            assert found == plain.encode(text)


def test_dropout_varies_within_a_text():
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        pieces = merge_dropout.Pieces(file.read())
    text = " ".join(["international"] * 60_000)
    found = np.frombuffer(pieces.encode([text], [5], 1, 0.1)[0], "<i4").tolist()
    assert pieces.decode(found) == text
    words = " ".join(pieces.text[i].decode().replace(" ", "_") for i in found).split("_")
    assert len(set(words)) > 100
    # A word is cut alike only by chance, and most often no merge is skipped.
    plain = np.frombuffer(pieces.encode(["international"], [5], 1, 0.0)[0], "<i4").tolist()
    usual = "".join(pieces.text[i].decode() + " " for i in plain).strip()
    assert Counter(w.strip() for w in words).most_common(1)[0][0] == usual


@pytest.mark.parametrize("ids", [[], [7], [5] * 40_000, list(range(30_000))])
def test_entropy_coding_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    record = entropy_coding.encode(ids)
    assert entropy_coding.decode(record, len(ids)).tolist() == ids.tolist()


def test_damaged_block_is_noticed():
    ids = np.random.default_rng(1).integers(0, 5000, 20_000)
    record = entropy_coding.encode(ids)
    record["words"] = record["words"][:400] + b"\0\0\0\0" + record["words"][404:]
    with pytest.raises(ValueError, match="checksum"):
        entropy_coding.decode(record, len(ids))


def test_files_give_back_all_ids_in_order(spark, docs, no_docs, scratch_dir):
    find_package(spark)
    path = vocabulary_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch_dir}/a", path, end_id=1)
    stored = token_files.read_token_files(spark, f"{scratch_dir}/a").orderBy("start").collect()
    assert [r["start"] for r in stored] == np.cumsum([0, *(r["n_tokens"] for r in stored[:-1])]).tolist()
    ids = [r["doc_id"] for r in stored]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    tokenizer = library("word_bpe_49k.json")
    expected = Counter(
        (r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1) for r in docs.collect()
    )
    assert Counter((r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in stored) == expected
    token_files.write_token_files(no_docs, f"{scratch_dir}/b", path, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/b").count() == 0


def test_packing_places_every_token_once(spark, docs, no_docs):
    find_package(spark)
    packed = sequence_packing.pack_texts(docs).orderBy("sequence_id", "offset").collect()
    ends = Counter()
    for r in packed:
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    tokenizer = library("byte_bpe_50k.json")
    sizes = [len(tokenizer.encode(r["text"] or "", add_special_tokens=False)) + 1 for r in docs.collect()]
    assert sum(ends.values()) == sum(sizes)
    assert len(packed) == sum(-(-n // 1024) for n in sizes)
    written = Counter(i for r in packed for i in np.frombuffer(r["ids"], "<u2").tolist())
    expected = [i for r in docs.collect() for i in (*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2)]
    assert written == Counter(expected)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == r["length"] and zlib.crc32(ids.astype("<u4")) == r["ids_crc32"]
    assert sequence_packing.pack_texts(no_docs).count() == 0


@pytest.mark.parametrize("lengths, fewest", [([6, 4, 5, 5, 3, 7], 3), ([10] * 4, 4), ([4, 4, 4, 3, 3, 2], 2), ([], 0)])
def test_search_finds_the_fewest_sequences(lengths, fewest):
    packing = sequence_packing.search_packing(np.bincount(lengths, minlength=11).astype(np.int64), 10)
    assert sum(times for _, times in packing) == fewest
    assert Counter(length for filling, times in packing for length in filling * times) == Counter(lengths)


def fewest_sequences(pieces: list[int], size: int) -> int:
    """By trying every sequence for every piece."""
    pieces, best = sorted(pieces, reverse=True), len(pieces)

    def place(i: int, filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(pieces):
            best = len(filled)
            return
        for j in {fill: j for j, fill in enumerate(filled) if fill + pieces[i] <= size}.values():
            filled[j] += pieces[i]
            place(i + 1, filled)
            filled[j] -= pieces[i]
        place(i + 1, [*filled, pieces[i]])

    place(0, [])
    return best


def test_search_equals_an_exhaustive_one():
    draw = random.Random(6)
    sets = [(100, [50, 45, 45, 40, 33, 30, 27, 20, 10])]
    for _ in range(200):
        size = draw.choice([10, 20, 50, 100])
        sets.append((size, [draw.randint(1, size) for _ in range(draw.randint(1, 11))]))
    for size, pieces in sets:
        packing = sequence_packing.search_packing(np.bincount(pieces, minlength=size + 1).astype(np.int64), size)
        assert all(sum(filling) <= size for filling, _ in packing)
        assert sum(times for _, times in packing) == fewest_sequences(pieces, size)
