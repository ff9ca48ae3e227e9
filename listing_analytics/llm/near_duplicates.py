"""Documents that share most of their word n-grams: a Jaccard self-join.

1. MinHash: a text's set of n-grams is reduced to ``BANDS`` hashes of ``ROWS``
   minima each.  Two sets of similarity s share a band with probability
   1 - (1 - s**ROWS)**BANDS: 0.998 at 0.8 and 0.02 at 0.4.
2. Texts with equal sets are one node from here on, however many copies exist.
   Nodes that share a band hash are linked to the smallest of them, and the
   components of these links hold every candidate pair.
3. Each component is compared on the full n-gram sets, in blocks of bounded
   size: a large group becomes many tasks, which count links and return a few
   rows for each text, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from listing_analytics.operators.components import connected_components
from listing_analytics.llm.corpus import cut_lineage, documents, find_package, text_groups

WORDS = 5
SIMILARITY = 0.8
BANDS = 35
ROWS = 8
#: Texts compared with each other in one task: two blocks of about so many.
BLOCK = 256
KNOWN_WORDS = 100_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the words met first."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


WORD_HASHES = WordHashes()


def ngram_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    parts = text.split()
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, parts), dtype=np.uint64, count=len(parts))
    size = min(words, len(parts))
    if not size:
        return hashes
    runs = np.zeros(len(parts) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:len(parts) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of ``bands`` hashes for each non-empty set."""
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        value = np.full(len(sets), band, dtype=np.uint64)
        for i in range(band * rows, band * rows + rows):
            least = np.minimum.reduceat((grams ^ shifts[i]) * factors[i], starts)
            value = (value ^ least) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(31)
        out[:, band] = value
    return out.view(np.int64)


def set_key(grams: np.ndarray) -> bytes | None:
    """A 128-bit name for the set; texts without a word have none."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


@F.arrow_udf(StructType([StructField("node", BinaryType()), StructField("bands", ArrayType(LongType()))]))
def signature(texts: pa.Array) -> pa.Array:
    nodes: list[bytes | None] = []
    found: list[np.ndarray | None] = []
    for group in text_groups(texts):
        sets = [ngram_set(text) for text in group]
        filled = [s for s in sets if len(s)]
        bands = iter(band_hashes(filled, BANDS, ROWS) if filled else ())
        for grams in sets:
            nodes.append(set_key(grams))
            found.append(next(bands) if len(grams) else None)
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(found, pa.list_(pa.int64()))], names=["node", "bands"]
    )


@F.arrow_udf(StructType([StructField("node", BinaryType()), StructField("grams", BinaryType())]))
def full_set(texts: pa.Array) -> pa.Array:
    nodes, grams = [pa.array([], pa.binary())], [pa.array([], pa.binary())]
    for group in text_groups(texts):
        sets = [ngram_set(text) for text in group]
        nodes.append(pa.array(map(set_key, sets), pa.binary()))
        grams.append(pa.array((s.tobytes() for s in sets), pa.binary(), size=len(sets)))
    return pa.StructArray.from_arrays([pa.concat_arrays(nodes), pa.concat_arrays(grams)], names=["node", "grams"])


def similarities(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Jaccard similarity of every two sets, from their incidence matrix a few columns at a time."""
    sizes = np.array([len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[gram] > 1
    place = (np.cumsum(times > 1) - 1)[gram[shared]]
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [first, first + columns])
        holds = np.zeros((len(sets), min(columns, int(place[-1]) + 1 - first)), dtype=np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        common += holds @ holds.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def compare(block: pa.Table) -> pa.Table:
    """Links of the texts of one pair of blocks, and a star that connects linked texts."""
    nodes = block["node"].to_pylist()
    side = block["block"].to_numpy()
    linked = similarities([np.frombuffer(g, np.uint64) for g in block["grams"].to_pylist()]) >= SIMILARITY
    if block["low"][0].as_py() != block["high"][0].as_py():
        linked &= side[:, None] != side[None, :]  # pairs of one block have a task of their own
    np.fill_diagonal(linked, False)
    links = linked @ block["copies"].to_numpy()
    hub = np.arange(len(nodes))
    while True:
        nearer = np.minimum(hub, np.where(linked, hub[None, :], len(nodes)).min(axis=1))
        if (nearer == hub).all():
            break
        hub = nearer
    return pa.table(
        {"node": pa.array(nodes, pa.binary()), "other": pa.array([nodes[h] for h in hub], pa.binary()), "links": pa.array(links, pa.int64())}
    )


def classes_by_text(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``node`` (the key of its set) of every row of ``docs``, and ``class_id``,
    ``first_id`` and ``n_links`` of every node."""
    find_package(docs.sparkSession)
    signed = cut_lineage(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
    named = signed.where("doc_id IS NOT NULL AND node IS NOT NULL")
    nodes = cut_lineage(
        named.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
        )
    )

    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(banded.join(hubs, "band").select("node", "other"))

    # Only candidates need their full sets; their texts are read again for that.
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        candidates.join(blocks, "component")
        .join(nodes.select("node", "first_id", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    texts = docs.select(F.col("doc_id").alias("first_id"), "text").join(
        members.select("first_id").distinct(), "first_id"
    )
    sets = texts.select(full_set("text").alias("s")).select("s.*").dropDuplicates(["node"])
    paired = (
        members.join(sets, "node")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
            "node", "block", "copies", "grams",
        )
    )
    compared = cut_lineage(
        paired.groupBy("component", "low", "high").applyInArrow(compare, "node binary, other binary, links bigint")
    )

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        nodes.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(connected_components(compared.select("node", "other")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    by_node = found.join(classes, "component").select(
        "node", "class_id", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed, by_node


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two documents are linked if their sets of five-word runs have a Jaccard
    similarity of 0.8 or more; ``n_links`` counts the other rows a document is
    linked to.  A class holds all that links connect, and its id is its smallest
    ``doc_id``.  Texts without a word, and rows without a ``doc_id``, are linked
    to none; the latter have no class.
    """
    signed, by_node = classes_by_text(docs)
    alone = F.col("class_id").isNull() | F.col("doc_id").isNull()
    return signed.select("doc_id", "node").join(by_node, "node", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return find_near_duplicates(documents(spark, tables_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` less all but the first document of each near-duplicate class.

    The first is the one with the smallest ``doc_id``.  Texts without a word, and rows
    without a ``doc_id``, resemble none and stay.  Where rows share a ``doc_id``, each
    different text is judged by itself, and of equal rows one stays.
    """
    signed, by_node = classes_by_text(docs)
    judged = signed.where("doc_id IS NOT NULL").join(by_node, "node", "left").select(
        "doc_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("stays")
    )
    by_id = cut_lineage(
        judged.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("stays").alias("stays")).where("rows > 1 OR NOT stays")
    )
    # Ids alone decide, hashed on their side of the join, so that whole texts are never sorted.
    kept = docs.join(by_id.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
    shared = by_id.where("rows > 1 AND stays").select("doc_id")
    if shared.isEmpty():
        return kept
    rows = docs.join(shared, "doc_id", "left_semi").select(
        F.struct("*").alias("row"), "doc_id", signature("text")["node"].alias("node")
    )
    first = by_node.where("class_id = first_id").groupBy("class_id").agg(F.min("node").alias("node"))
    chosen = rows.join(first, "node", "left").where("node IS NULL OR class_id = doc_id")
    return kept.union(chosen.dropDuplicates(["doc_id", "node"]).select("row.*"))
