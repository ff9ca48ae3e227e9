"""Token counts of texts, by merging byte pairs without making any ids.

A text has as many tokens as its words have symbols left once no adjacent pair
can be merged.  Each word starts as one symbol a byte; the pair that the
vocabulary ranks lowest is merged first.  The pairs wait in a heap and the
symbols in a linked list, so a word of n bytes takes about n log n steps.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.corpus import documents, whole_text
from listing_analytics.llm.word_pieces import ENDINGS, SPACED_WORDS, ByWord, loaded, share_file, vocabulary_path

#: The same cutting as SPACED_WORDS, for any characters.
ANY_WORDS = regex.compile(
    ENDINGS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class TokenCounter(ByWord):
    """Counts the tokens of texts under a byte-level byte-pair vocabulary."""

    def __init__(self, content: bytes):
        super().__init__(SPACED_WORDS, lower=False)
        spec = json.loads(content)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(left, right): i for i, (left, right) in enumerate(pairs)}
        self.letters = byte_letters()
        specials = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials)) or "(?!)")

    def look_up(self, words: list[str]) -> list[int]:
        return [self.symbols_left(w.encode().decode("latin-1").translate(self.letters)) for w in words]

    def join(self, results) -> int:
        return sum(results)

    def whole(self, text: str) -> int:
        """Special strings count as one token each and part the text around them."""
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(sum(self.look_up(ANY_WORDS.findall(part))) for part in parts)

    def symbols_left(self, word: str) -> int:
        """Symbols of a word less the merges that the vocabulary allows."""
        rank, count = self.rank, len(word)
        symbols: list[str | None] = list(word)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        agenda = [(rank[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in rank]
        heapify(agenda)
        merges = 0
        while agenda:
            order, i = heappop(agenda)
            j = after[i]
            # An earlier merge may have taken either symbol.
            if symbols[i] is None or j == count or rank.get((symbols[i], symbols[j])) != order:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in rank:
                    heappush(agenda, (rank[pair], i))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in rank:
                heappush(agenda, (rank[pair], h))
        return count - merges


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A column function: text to its number of tokens; a missing text has none."""
    vocabulary = share_file(spark, tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = loaded(TokenCounter, vocabulary.value)
        return pa.array(counter.results([t or "" for t in texts.to_pylist()]), pa.int64())

    return count


def count_document_tokens(
    spark: SparkSession, tables_dir: str, limit: int = 512, tokenizer_path: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    A missing text counts as empty: no bytes and no tokens.
    """
    count = token_counter(spark, tokenizer_path or vocabulary_path("byte_bpe_50k.json"))
    counted = documents(spark, tables_dir).select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
