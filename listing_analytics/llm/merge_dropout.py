"""SentencePiece segmentation with seeded merge dropout, and its exact inverse.

A model trained on several segmentations of the same words copes better with
rare ones.  Here each candidate merge is skipped with a given probability,
decided by a keyed hash of the document, the word's position in it, the place in
the word and the two symbols.  So a word that comes again may be cut another
way, a seed gives the same ids on any cluster, another seed gives others, and
with no dropout the ids are those of the sentencepiece library.

The words of many texts are merged side by side: the agenda of a word is the
row of ranks of its adjacent pairs, and each round every word takes its best
pair that is not skipped.  A very long word has a heap for its agenda instead.  Decoding joins the pieces and gives the text back
unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.corpus import documents, in_groups
from listing_analytics.llm.word_pieces import loaded, share_file, vocabulary_path

#: The library writes a space as this character; pieces have it only in front.
SPACE = "▁"
#: Nothing merges across a line end or from a letter into a space.
WORDS = re.compile("\n| *[^ \n]+| +")
#: Words are merged with others that fit the same width, in characters; longer ones alone.
WIDTHS = (6, 10, 16, 32, 128)
NEVER = np.int32(1 << 30)
#: While words are merged, a symbol has the place where it begins above these bits.
SYMBOL = np.int64((1 << 32) - 1)
#: Spreads the inputs of a hash over all bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Characters merged at a time, few enough for the arrays to stay in a core's cache.
CHARS_MERGED = 200_000


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Pieces:
    """The pieces of a byte-pair SentencePiece model and the merges they allow."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        byte_ids = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        plain = {
            names[i]: i for i in range(self.size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.text = [name.replace(SPACE, " ").encode() for name in names]
        for byte, i in byte_ids.items():
            self.text[i] = bytes([byte])
        # U+2581 in a text is written as bytes, so that it does not come back as a space.
        self.characters = {p: [i] for p, i in plain.items() if len(p) == 1 and p != SPACE} | {" ": [plain[SPACE]]}
        self.byte_ids = byte_ids
        self.of_code = np.full(0x110000, -1, dtype=np.int32)
        for character, (i,) in self.characters.items():
            self.of_code[ord(character)] = i

        self.by_rank = np.array(sorted(plain.values(), key=lambda i: -model.get_score(i)), dtype=np.int32)
        rank = {i: r for r, i in enumerate(self.by_rank.tolist())}
        merges = {
            plain[piece[:cut]] * (self.size + 1) + plain[piece[cut:]]: rank[i]
            for piece, i in plain.items()
            for cut in range(1, len(piece))
            if piece[:cut] in plain and piece[cut:] in plain
        }
        self.pairs = np.array([*sorted(merges), np.iinfo(np.int64).max], dtype=np.int64)
        self.ranks = np.array([*(merges[p] for p in sorted(merges)), NEVER], dtype=np.int32)

    def agenda(self, left: np.ndarray, right: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Rank of the piece that each pair makes; NEVER if it makes none or is skipped."""
        pair = (left & SYMBOL) * (self.size + 1) + (right & SYMBOL)
        at = np.searchsorted(self.pairs, pair)
        rank = np.where(self.pairs[at] == pair, self.ranks[at], NEVER)
        if dropout:
            candidate = ((left & ~SYMBOL) + pair).astype(np.uint64)
            chance = mix(keys ^ candidate * SPREAD) >> np.uint64(11)
            rank[chance < np.uint64(dropout * (1 << 53))] = NEVER
        return rank

    def merge(self, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> None:
        """Merge the words in the rows of ``symbols`` in place; rows end with at least one ``size``."""
        width = symbols.shape[1]
        columns = np.arange(width)
        rows = np.arange(len(symbols))
        words = symbols + (columns << 32)
        ranks = np.full(symbols.shape, NEVER, dtype=np.int32)
        ranks[:, :-1] = self.agenda(words[:, :-1], words[:, 1:], keys[:, None], dropout)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best < NEVER
            symbols[rows[~going]] = words[~going] & SYMBOL
            rows, words, ranks, keys, at, best = (x[going] for x in (rows, words, ranks, keys, at, best))
            # The merged symbol takes the left one's place and the rest moves up.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            words = np.take_along_axis(words, source, axis=1)
            ranks = np.take_along_axis(ranks, source, axis=1)
            each = np.arange(len(rows))
            words[each, at] = made = (words[each, at] & ~SYMBOL) + self.by_rank[best]
            ranks[each, at] = self.agenda(made, words[each, at + 1], keys, dropout)
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self.agenda(words[inner, before], made[inner], keys[inner], dropout)

    def merge_long(self, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """The symbols of one word after the merges that ``merge`` would make; the last one is ``size``."""
        placed = symbols + (np.arange(len(symbols)) << 32)
        ranks = self.agenda(placed[:-1], placed[1:], key, dropout)
        words = placed.tolist()
        queue = [(int(ranks[i]), int(i), words[i], words[i + 1]) for i in np.flatnonzero(ranks < NEVER)]
        heapify(queue)
        before, after = list(range(-1, len(words) - 1)), list(range(1, len(words) + 1))
        while queue:
            rank, at, left, right = heappop(queue)
            gone = after[at]
            if words[at] != left or words[gone] != right:
                continue  # one of the two has been merged meanwhile
            words[at] = (at << 32) + int(self.by_rank[rank])
            words[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            pairs = [(i, words[i], words[after[i]]) for i in (before[at], at) if i >= 0]
            found = self.agenda(np.array([p[1] for p in pairs]), np.array([p[2] for p in pairs]), key, dropout)
            for new, pair in zip(found.tolist(), pairs):
                if new < NEVER:
                    heappush(queue, (new, *pair))
        merged = np.array(words)
        return merged[merged >= 0] & SYMBOL

    def first_symbols(self, word: str) -> list[int]:
        """A symbol for each character, or one for each of its bytes where it has none."""
        return [
            i for c in word for i in self.characters.get(c) or [self.byte_ids[b] for b in c.encode("utf-8", "replace")]
        ]

    def segment(self, words: list[str], keys: np.ndarray, dropout: float) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        codes = self.of_code[np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(lengths) - lengths
        odd = np.flatnonzero(np.minimum.reduceat(codes, starts) < 0)
        spelled = {int(i): self.first_symbols(words[i]) for i in odd}
        sizes = lengths.copy()
        for i, symbols in spelled.items():
            sizes[i] = len(symbols)
        out: list[bytes] = [b""] * len(words)
        done = 0
        for i in np.flatnonzero(sizes > WIDTHS[-1]).tolist():
            own = spelled.get(i) or codes[starts[i] : starts[i] + lengths[i]]
            out[i] = self.merge_long(np.array([*own, self.size]), keys[i], dropout)[:-1].astype("<i4").tobytes()
        for width in WIDTHS:
            chosen = np.flatnonzero((sizes > done) & (sizes <= width))
            done = max(done, width)
            if not len(chosen):
                continue
            symbols = np.full((len(chosen), width + 1), self.size, dtype=np.int32)
            inside = np.arange(width + 1) < lengths[chosen][:, None]
            place = starts[chosen][:, None] + np.arange(width + 1)
            symbols[inside] = codes[place[inside]]
            for row in np.flatnonzero(np.isin(chosen, odd)) if len(odd) else ():
                own = spelled[int(chosen[row])]
                symbols[row, : len(own)] = own
            self.merge(symbols, keys[chosen], dropout)
            kept = symbols < self.size
            data = symbols[kept].astype("<i4").tobytes()
            ends = np.cumsum(kept.sum(axis=1)) * 4
            begin = 0
            for i, end in zip(chosen.tolist(), ends.tolist()):
                out[i] = data[begin:end]
                begin = end
        return out

    def encode(self, texts: list[str], keys: list[int], seed: int, dropout: float) -> list[bytes]:
        """Ids of each text; ``keys`` tell documents apart and with ``seed`` decide what is skipped."""
        out: list[bytes] = []
        document = iter(mix(np.array(keys, dtype=np.int64).astype(np.uint64) ^ mix(np.array([seed], dtype=np.uint64))))
        for group in in_groups(texts, CHARS_MERGED):
            cut = [WORDS.findall(" " + text) if text else [] for text in group]
            counts = [len(words) for words in cut]
            positions = np.concatenate([np.arange(1, n + 1, dtype=np.uint64) for n in counts])
            keyed = mix(np.repeat(np.array([next(document) for _ in group], dtype=np.uint64), counts) + positions * SPREAD)
            words = [word for own in cut for word in own]
            if not dropout:  # only then is a word always cut alike
                distinct = list(set(words))
                of_word = dict(zip(distinct, self.segment_all(distinct, keyed[: len(distinct)], dropout)))
                found = map(of_word.__getitem__, words)
            else:
                found = self.segment_all(words, keyed, dropout)
            out += [b"".join(islice(found, n)) for n in counts]
        return out

    def segment_all(self, words: list[str], keys: np.ndarray, dropout: float) -> Iterator[bytes]:
        """As ``segment``, a part at a time: one text may have any number of words."""
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        cuts = [0, *(np.flatnonzero(np.diff(ends // CHARS_MERGED)) + 1).tolist(), len(words)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield from self.segment(words[begin:end], keys[begin:end], dropout)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_with_dropout(spark: SparkSession, model_path: str, dropout: float, seed: int):
    """A column function of key and text: ids under one seeded segmentation.

    A missing text has no ids.  Equal texts with the same key are cut alike.
    """
    model = share_file(spark, model_path)

    @F.arrow_udf("array<int>")
    def ids(keys: pa.Array, texts: pa.Array) -> pa.Array:
        pieces = loaded(Pieces, model.value)
        found = pieces.encode([t or "" for t in texts.to_pylist()], [k or 0 for k in keys.to_pylist()], seed, dropout)
        offsets = np.cumsum([0, *(len(f) // 4 for f in found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    # Else Spark would cut the texts again for each later use of the ids.
    return ids.asNondeterministic()


def decode_ids(spark: SparkSession, model_path: str):
    """A column function: ids back to their text; missing ids give a missing text."""
    model = share_file(spark, model_path)

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        pieces = loaded(Pieces, model.value)
        offsets, flat = ids.offsets.to_pylist(), ids.values.to_numpy(zero_copy_only=False)
        found = (pieces.decode(flat[a:b].tolist()) for a, b in zip(offsets, offsets[1:]))
        return pa.array([text if known else None for text, known in zip(found, ids.is_valid().to_pylist())], pa.string())

    return texts


def sample_segmentations(
    spark: SparkSession, tables_dir: str, dropout: float = 0.1, seed: int = 1, model_path: str | None = None
) -> DataFrame:
    """One segmentation of every document, and whether its ids decode to the very text.

    Columns: ``doc_id``, ``n_tokens``, ``ids`` and ``lossless``.
    """
    path = model_path or vocabulary_path("piece_bpe_32k.model")
    encode, decode = encode_with_dropout(spark, path, dropout, seed), decode_ids(spark, path)
    text: Column = F.coalesce("text", F.lit(""))
    cut = documents(spark, tables_dir).select("doc_id", text.alias("text"), encode("doc_id", "text").alias("ids"))
    return cut.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (decode("ids") == F.col("text")).alias("lossless")
    )
