"""Documents packed into as few token sequences of fixed size as can be found.

Only lengths decide which pieces share a sequence, and there are at most as
many lengths as a sequence has tokens.  So Spark counts the pieces of each
length, the packing is searched on those counts alone (a table of bounded size
whatever the corpus), and Spark deals the pieces of each length to the places
that the search gave them.

The search is bin completion: fill the sequence of the largest piece left, try
only fillings that no other dominates, repeat a filling as often as the counts
allow, and turn back where the sequences so far and the tokens left cannot beat
the best packing yet.  A best-fit packing comes first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from listing_analytics.llm.corpus import cut_lineage, documents, new_shared_dir, text_groups
from listing_analytics.llm.word_pieces import ShortWordIds, WordIds, loaded, share_file, vocabulary_path

#: (lengths that share a sequence, largest first; number of such sequences)
Fillings = list[tuple[tuple[int, ...], int]]

#: Fillings tried by the search; the best packing found by then holds.
SEARCH_STEPS = 20_000
#: Counts of pieces by length and part go to every executor up to so many rows, of 24 bytes each.
BROADCAST_ROWS = 1_000_000


def best_fits(counts: np.ndarray) -> np.ndarray:
    """For each space from 0 on, the largest length at hand that fits it (0: none)."""
    lengths = np.arange(len(counts))
    return np.maximum.accumulate(np.where(counts > 0, lengths, 0))


def completions(counts: np.ndarray, space: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``space``: the fullest with one, two and three pieces.

    A filling is dropped when one with fewer pieces leaves no more waste.  If
    room is left after three pieces, the largest that fit follow.
    """
    fits = best_fits(counts)
    if not fits[space]:
        return [()]
    found: list[tuple[int, ...]] = [(int(fits[space]),)]
    at_hand = np.flatnonzero(counts[: space + 1])
    second = fits[space - at_hand]
    second = np.where((second == at_hand) & (counts[at_hand] < 2), fits[np.maximum(second - 1, 0)], second)
    if at_hand.size:
        pick = int(np.argmax(at_hand + second))
        found.append((int(at_hand[pick]), int(second[pick])))
        rest = space - at_hand[:, None] - at_hand[None, :]
        third = np.where(rest >= 0, fits[np.maximum(rest, 0)], 0)
        total = np.where(rest >= 0, at_hand[:, None] + at_hand[None, :] + third, 0)
        i, j = np.unravel_index(int(np.argmax(total)), total.shape)
        found.append((int(at_hand[i]), int(at_hand[j]), int(third[i, j])))
    fullest = -1
    chosen = []
    for filling in found:
        left, pieces, room = counts.copy(), [], space
        for length in sorted(filter(None, filling), reverse=True):
            if left[length] and length <= room:
                left[length] -= 1
                pieces.append(length)
                room -= length
        while (length := int(best_fits(left)[room])):
            left[length] -= 1
            pieces.append(length)
            room -= length
        if space - room > fullest:
            fullest = space - room
            chosen.append(tuple(sorted(pieces, reverse=True)))
    return chosen


def undominated(pieces: list[int], at_hand: np.ndarray, room: int) -> bool:
    """Whether no piece at hand could replace a piece, or two, and leave less room."""
    replaced = {*pieces, *(a + b for i, a in enumerate(pieces) for b in pieces[i + 1 :])}
    for total in replaced:
        larger = np.searchsorted(at_hand, total, side="right")
        if larger < len(at_hand) and at_hand[larger] <= total + room:
            return False
    return True


def fillings(counts: np.ndarray, space: int):
    """The undominated fillings of ``space``, one by one; None stands for one that is dominated.

    Those of ``completions`` come first, the fullest of them at the head.
    """
    first = completions(counts, space)[::-1]
    yield from first
    left = counts.copy()

    def extend(largest: int, room: int, pieces: list[int]):
        at_hand = np.flatnonzero(left[: room + 1])
        if not len(at_hand):
            filling = tuple(pieces)
            if filling not in first:
                yield filling if undominated(pieces, np.flatnonzero(left), room) else None
            return
        for length in at_hand[at_hand <= largest][::-1].tolist():
            left[length] -= 1
            yield from extend(length, room - length, [*pieces, length])
            left[length] += 1

    yield from extend(space, space, [])


def best_fit_packing(counts: np.ndarray, size: int) -> Fillings:
    """The largest piece left opens a sequence; the largest that fit complete it."""
    left, packing = counts.copy(), []
    while left.any():
        filling, room = [], size
        taken = np.zeros_like(left)
        while (length := int(best_fits(left - taken)[room])):
            filling.append(length)
            taken[length] += 1
            room -= length
        used = taken > 0
        times = int((left[used] // taken[used]).min())
        left -= times * taken
        packing.append((tuple(filling), times))
    return packing


def search_packing(counts: np.ndarray, size: int, steps: int = SEARCH_STEPS) -> Fillings:
    """The packing with the fewest sequences found in ``steps`` fillings."""
    lengths = np.arange(len(counts))
    best = best_fit_packing(counts, size)
    fewest = sum(times for _, times in best)
    least = -(-int(counts @ lengths) // size)
    path: Fillings = []
    # Each level: counts before it, sequences before it, and fillings still to try.
    levels = [(counts.copy(), 0, None)]
    while levels and fewest > least and steps:
        left, used, untried = levels.pop()
        del path[len(levels):]
        if not left.any():
            best, fewest = list(path), used
            continue
        if used + -(-int(left @ lengths) // size) >= fewest:
            continue
        largest = int(np.flatnonzero(left)[-1])
        if untried is None:
            others = left.copy()
            others[largest] -= 1
            untried = fillings(others, size - largest)
        filling = next(untried, False)
        if filling is False:
            continue
        steps -= 1
        levels.append((left, used, untried))
        if filling is None:
            continue
        taken = np.bincount((largest, *filling), minlength=len(counts))
        times = int((left[taken > 0] // taken[taken > 0]).min())
        path.append(((largest, *filling), times))
        levels.append((left - times * taken, used + times, None))
    return best


class PieceNumbers:
    """Numbers pieces of equal length from 0, in the order in which they come."""

    def __init__(self, size: int):
        self.seen = np.zeros(size + 1, dtype=np.int64)

    def __call__(self, lengths: np.ndarray) -> np.ndarray:
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=len(self.seen))
        numbers = np.empty(len(lengths), dtype=np.int64)
        numbers[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts - self.seen, counts)
        self.seen += counts
        return numbers


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a row for each piece, of 1 to ``size`` tokens in column
    ``length``.  ``_part`` is the task that made it and ``_number`` its
    ``PieceNumbers`` there.  Sequences hold no more than ``size`` tokens, without
    gaps.  Other columns pass through.
    """
    spark = pieces.sparkSession
    # The numbers hold for the files that they are written in, whichever task wrote
    # them.  Added to the pieces of the same length in earlier parts, they tell all
    # pieces apart without moving any.
    folder = new_shared_dir(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(folder)
    written = spark.read.parquet(folder)
    by_part = cut_lineage(
        written.groupBy(F.col("length").alias("_length"), F.col("_part").alias("_of_part")).agg(F.count("*").alias("_rows"))
    )
    before = by_part.select(
        "_length",
        "_of_part",
        (F.sum("_rows").over(Window.partitionBy("_length").orderBy("_of_part")) - F.col("_rows")).alias("_before"),
    )
    if by_part.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in by_part.groupBy("_length").agg(F.sum("_rows").alias("n")).collect():  # at most ``size`` rows
        counts[row["_length"]] = row["n"]

    places, given, sequence = [], np.zeros(size + 1, dtype=np.int64), 0
    for filling, times in search_packing(counts, size):
        offset = 0
        for piece in filling:
            places.append((piece, int(given[piece]), int(given[piece] + times), sequence, offset))
            given[piece] += times
            offset += piece
        sequence += times
    plan = spark.createDataFrame(
        places, "_of_length int, _first long, _end long, _sequence long, offset long"
    )
    number = F.col("_number") + F.col("_before")
    # The plan has a few thousand rows at most: each filling uses up a length.
    placed = written.join(before, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of_part"))).join(
        F.broadcast(plan), (F.col("length") == F.col("_of_length")) & (number >= F.col("_first")) & (number < F.col("_end"))
    )
    return placed.select(
        *[c for c in pieces.columns if c not in ("_part", "_number")],
        (F.col("_sequence") + number - F.col("_first")).alias("sequence_id"),
        "offset",
    )


def cut_texts(docs: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """Pieces of each document's ids and ``end_id``, of at most ``size`` tokens.

    Only documents longer than ``size`` are cut; the first piece is then the
    shorter one.  Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian unsigned integers
    of 16 bits, or of 32 if the vocabulary needs them), ``_part`` and ``_number``
    (as ``pack`` takes them).
    """
    vocabulary = share_file(docs.sparkSession, tokenizer_path)
    largest = max(end_id, *loaded(WordIds, vocabulary.value).tokenizer.get_vocab().values())
    kind = ShortWordIds if largest < 1 << 16 else WordIds
    end = end_id.to_bytes(kind.width, "little")

    def cut(batches):
        encoder, number = loaded(kind, vocabulary.value), PieceNumbers(size)
        part = TaskContext.get().partitionId()
        for batch in batches:
            done = 0
            for texts in text_groups(batch["text"]):
                found = encoder.results(texts)
                tokens = np.array([len(ids) // kind.width + 1 for ids in found])
                pieces = -(-tokens // size)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = ((tokens - 1) % size + 1)[owner]
                length = np.where(piece == 0, first, size)
                # The pieces tile the ids of the whole group, so their ends are all it takes to cut it.
                ends = (np.cumsum([0, *length]) * kind.width).astype(np.int32)
                ids = pa.py_buffer(b"".join([ids for own in found for ids in (own, end)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(owner + done)),
                        pa.array(piece, pa.int32()),
                        pa.array(np.where(piece == 0, 0, first + (piece - 1) * size), pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.BinaryArray.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), ids]),
                        pa.array(np.full(len(owner), part), pa.int32()),
                        pa.array(number(length), pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids", "_part", "_number"],
                )
                done += len(texts)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_id}, piece int, start long, length long, ids binary, _part int, _number long"
    )


@F.arrow_udf(LongType())
def checksum(ids: pa.Array, length: pa.Array) -> pa.Array:
    """The crc32 of ids, held in 16 or 32 bits, as 32-bit integers."""
    found = []
    for own, n in zip(ids, length.to_pylist()):
        own = own.as_buffer()
        found.append(zlib.crc32(np.frombuffer(own, f"<u{len(own) // n}").astype("<u4")))
    return pa.array(found, pa.int64())


def pack_texts(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents of ``docs`` as packed sequences and return the written pieces.

    The pieces of a sequence stand together, in the order of their offsets.  A
    missing text is empty and takes one token, the end id.  Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids`` (as ``cut_texts``), ``ids_crc32`` (of
    the ids as 32-bit integers), ``sequence_id``, ``offset``.
    """
    packed = pack(cut_texts(docs, tokenizer_path or vocabulary_path("byte_bpe_50k.json"), end_id, size), size)
    folder = new_shared_dir(docs.sparkSession, "packed-sequences")
    in_order = packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    in_order.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder).select(
        "doc_id", "piece", "start", "length", "ids", checksum("ids", "length").alias("ids_crc32"), "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; the place and checksum of each piece as written."""
    return pack_texts(documents(spark, tables_dir)).drop("ids")
