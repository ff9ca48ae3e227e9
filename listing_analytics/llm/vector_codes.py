"""Vectors compressed to one byte per part, with codebooks learned from all of them.

Components become whole numbers, so sums and ties are the same however Spark
deals out the rows.  A vector is cut into equal parts; each part position has a
codebook, and a part's code is the nearest entry there.

Finding that entry goes through a grid: the space of a part is cut into cells,
and for each cell that occurs, the entries that can be nearest to some point of
it are worked out once and remembered.  An entry is left out if even its nearest
point of the cell is further away than another entry is from every point there.
Only the entries that stay are measured against the points of the cell.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listing_analytics.llm.corpus import corpus_table, cut_lineage, find_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps to which a component is rounded down, for each unit of it.
SCALE = 256
#: Cells remembered for each part position; a further cell takes the place of an earlier one.
CELLS = 1 << 13
ROWS_AT_A_TIME = 4096

Codebook = np.ndarray  # one row for each entry


class NearestEntry:
    """Finds the nearest entry of one codebook, for many points at once."""

    def __init__(self, entries: Codebook) -> None:
        self.entries = entries
        self.width = max(1, int(entries.std() / 2))
        self.cells = np.full((CELLS, entries.shape[1]), np.iinfo(np.int64).min)
        self.counts = np.zeros(CELLS, dtype=np.int64)
        self.candidates = np.zeros((CELLS, len(entries)), dtype=np.int16)
        self.factors = np.random.default_rng(7).integers(1, 1 << 62, entries.shape[1]) | 1

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry, whether the entry can be nearest to a point of the cell."""
        low = (cells * self.width)[:, None, :]
        high = low + self.width - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)

    def remember(self, slots: np.ndarray, cells: np.ndarray) -> None:
        possible = self.undominated(cells)
        self.cells[slots] = cells
        self.counts[slots] = possible.sum(axis=1)
        self.candidates[slots] = np.argsort(~possible, axis=1, kind="stable")

    def measure(self, points: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (ties: the first) and squared distance, among the entries their cells allow."""
        counts = self.counts[slots]
        starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(points)), counts)
        entry = self.candidates[slots[owner], np.arange(len(owner)) - starts[owner]]
        distance = ((points[owner] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, starts)
        return best % len(self.entries), best // len(self.entries)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = points // self.width
        mixed = (cells * self.factors).sum(axis=1)
        slots = (mixed ^ (mixed >> 29)) & (CELLS - 1)
        entry, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left = np.arange(len(points))
        while len(left):
            new = left[(self.cells[slots[left]] != cells[left]).any(axis=1)]
            free, first = np.unique(slots[new], return_index=True)
            self.remember(free, cells[new[first]])
            known = (self.cells[slots[left]] == cells[left]).all(axis=1)
            ready = left[known]
            if len(ready):
                entry[ready], distance[ready] = self.measure(points[ready], slots[ready])
            left = left[~known]
        return entry, distance


class Encoder:
    """Codes of whole vectors.  What it remembers is built in each Python worker."""

    def __init__(self, codebooks: list[Codebook]) -> None:
        self.codebooks = codebooks
        self.finders: list[NearestEntry] | None = None

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for each vector and part."""
        if self.finders is None:
            self.finders = [NearestEntry(entries) for entries in self.codebooks]
        found = [find(part) for find, part in zip(self.finders, cut(vectors, len(self.codebooks)))]
        return np.stack([entry for entry, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, parts, axis=1)


def whole_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and whole-number components of the vectors that can be used: those of ``size``
    components (default: as many as the first that is filled), all of them finite."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if size is None:
        size = int(lengths[lengths > 0][0]) if lengths.any() else 0
    places = np.flatnonzero(lengths == size) if size else np.zeros(0, dtype=np.int64)
    values = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(len(places), size)
    finite = np.isfinite(values).all(axis=1)
    return places[finite], np.floor(values[finite] * SCALE).astype(np.int64)


def first_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """The ``count`` usable vectors with the smallest ids; of equal ids, the smallest vector."""

    def smallest(batches):
        for batch in batches:
            places, whole = whole_vectors(batch["vector"])
            ids = batch["id"].take(pa.array(places)).to_numpy(zero_copy_only=False)
            order = np.lexsort([*whole.T[::-1], ids])
            _, first = np.unique(ids[order], return_index=True)
            chosen = order[first[:count]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[chosen], pa.int64()), pa.array(list(whole[chosen]), pa.list_(pa.int64()))], names=["id", "whole"]
            )

    found = vectors.where("id IS NOT NULL").mapInArrow(smallest, "id bigint, whole array<bigint>")
    rows = found.groupBy("id").agg(F.min("whole").alias("whole")).orderBy("id").limit(count).collect()
    if not rows:
        return np.zeros((0, 0), dtype=np.int64)
    size = len(rows[0]["whole"])
    return np.array([r["whole"] for r in rows if len(r["whole"]) == size], dtype=np.int64)


def part_sums(vectors: DataFrame, codebooks: list[Codebook]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each codebook, how many parts are nearest to each entry, and the sums of their components."""
    encode = Encoder(codebooks)
    width = sum(entries.shape[1] for entries in codebooks)
    part_of = np.repeat(np.arange(len(codebooks)), [entries.shape[1] for entries in codebooks])
    shape = (len(codebooks[0]), width + len(codebooks))

    def add(batches):
        sums = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch["vector"], width)
            for start in range(0, len(whole), ROWS_AT_A_TIME):
                rows = whole[start : start + ROWS_AT_A_TIME]
                entries, _ = encode(rows)
                for column in range(width):
                    np.add.at(sums[:, column], entries[:, part_of[column]], rows[:, column])
                for part in range(len(codebooks)):
                    sums[:, width + part] += np.bincount(entries[:, part], minlength=shape[0])
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums.ravel()[filled])], names=["place", "total"])

    # One number for each component of an entry: the codebooks' size bounds what comes back.
    totals = np.zeros(shape[0] * shape[1], dtype=np.int64)
    for row in vectors.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row["place"]] = row["total"]
    totals = totals.reshape(shape)
    return [(totals[:, width + part], sums) for part, sums in enumerate(cut(totals[:, :width], len(codebooks)))]


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[Codebook]:
    """Codebooks of ``vectors`` (columns ``id`` and ``vector``), one for each part position.

    They start as the parts of the usable vectors with the smallest ids.  In each
    round every entry moves to the mean, rounded down, of the parts nearest to it;
    an entry with none stays.  Without a usable vector there are no codebooks.
    """
    find_package(vectors.sparkSession)
    first = first_vectors(vectors, entries)
    if not len(first):
        return []
    codebooks = cut(first, parts)
    for _ in range(rounds):
        codebooks = [
            np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], old)
            for old, (counts, sums) in zip(codebooks, part_sums(vectors, codebooks))
        ]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[Codebook], vector: str = "vector") -> DataFrame:
    """The rows of ``vectors`` with a usable vector: ``code`` (a byte for each part, in hex) and
    ``error`` (squared distance to the vector that the code stands for) in place of ``vector``.

    A vector is usable if it has as many components as the codebooks, all finite.
    Components may be up to 100,000 in size.
    """
    find_package(vectors.sparkSession)
    others = [f for f in vectors.schema if f.name not in (vector, "code", "error")]
    schema = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])
    encode = Encoder(codebooks)
    size = sum(entries.shape[1] for entries in codebooks)
    names = [f.name for f in others]

    def code(batches):
        for batch in batches:
            places, whole = whole_vectors(batch[vector], size)
            for start in range(0, len(places), ROWS_AT_A_TIME):
                rows = batch.select(names).take(pa.array(places[start : start + ROWS_AT_A_TIME]))
                entries, distances = encode(whole[start : start + ROWS_AT_A_TIME])
                codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))], names=schema.names
                )

    return vectors.select(*[F.col(f"`{c}`") for c in (*names, vector)]).mapInArrow(code, schema)


def checksum(codebooks: list[Codebook]) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    return hashlib.sha256(numbers.encode()).hexdigest()


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error summed over its label.

    Embeddings without a vector, or with a component that is missing or not finite,
    are left out.  Rows without a label count as one label.
    """
    embeddings = corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = learn_codebooks(vectors.withColumnRenamed("vec_id", "id"))
    coded = cut_lineage(encode_vectors(vectors, codebooks))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum(codebooks)).alias("codebooks_sha256")
    )
