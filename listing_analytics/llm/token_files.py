"""Token ids of a corpus in compressed files, in document order.

A table in this format is a folder of Parquet files whose rows are segments:
the ids of consecutive documents, coded with one frequency table that all
blocks of the segment share (see ``entropy_coding``).  Any store that Spark
reaches can hold it, and segments decode in parallel.

Columns: ``part`` and ``segment`` (their order is the document order),
``doc_id`` and ``n_tokens`` (a list entry for each document), and the coded
parts ``symbols``, ``frequencies``, ``states``, ``positions``, ``words`` and
``checksums``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm import entropy_coding
from listing_analytics.llm.corpus import documents, new_shared_dir
from listing_analytics.llm.word_pieces import WordIds, loaded, share_file, vocabulary_path

#: A segment closes with the document that brings it to so many tokens.
SEGMENT_TOKENS = 2_000_000

CODED = ["symbols", "frequencies", "states", "positions", "words", "checksums"]
FILE_SCHEMA = "part int, segment int, doc_id array<bigint>, n_tokens array<int>, " + ", ".join(
    f"{name} binary" for name in CODED
)


class ManyWordIds(WordIds):
    """Keeps more words than other steps do: writing files leaves memory for them."""

    cached_words = 600_000


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` of every row, add ``end_id`` to each, and write the ids by ascending ``doc_id``.

    A missing text is empty and stored as its end id; a missing ``doc_id`` sorts
    first; rows that repeat a ``doc_id`` are all stored, side by side.
    """
    vocabulary = share_file(docs.sparkSession, tokenizer_path)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ManyWordIds, vocabulary.value)
        end = end_id.to_bytes(4, "little")
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        coded: list[bytes] = []
        tokens = 0

        def close() -> pa.RecordBatch:
            record = entropy_coding.encode(np.frombuffer(b"".join(coded), "<u4"))
            row = {"part": part, "segment": number, "doc_id": doc_ids, "n_tokens": [len(c) // 4 for c in coded]}
            return pa.RecordBatch.from_pylist([row | record], schema=SEGMENT)

        for batch in batches:
            for ids, text in zip(batch["doc_id"].to_pylist(), encoder.results([t or "" for t in batch["text"].to_pylist()])):
                doc_ids.append(ids)
                coded.append(text + end)
                tokens += len(text) // 4 + 1
                if tokens >= SEGMENT_TOKENS:
                    yield close()
                    doc_ids, coded, tokens, number = [], [], 0, number + 1
        if coded:
            yield close()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(segments, FILE_SCHEMA).write.parquet(folder)


SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_id", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        *[(name, pa.binary()) for name in CODED],
    ]
)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged block fails
    the read.
    """
    stored = spark.read.parquet(folder)
    # One row a segment, of about SEGMENT_TOKENS tokens.
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = stored.select("part", "segment", tokens.alias("tokens"))
    starts = sizes.select(
        "part",
        "segment",
        (F.sum("tokens").over(Window.orderBy("part", "segment")) - F.col("tokens")).alias("segment_start"),
    )

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(segment["n_tokens"], dtype=np.int64)
                data = entropy_coding.decode(segment, int(lengths.sum())).tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment["doc_id"], pa.int64()),
                        pa.array(segment["segment_start"] + begins, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([data[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    # Segments are joined while still coded, so that only compressed ids may move.
    placed = stored.join(starts, ["part", "segment"])
    return placed.mapInArrow(texts, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def store_documents(spark: SparkSession, tables_dir: str, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold, by document.

    Each row has the checksum of the document's ids in place of the ids.
    """
    folder = new_shared_dir(spark, "token-files")
    write_token_files(
        documents(spark, tables_dir), folder, tokenizer_path or vocabulary_path("word_bpe_49k.json"), end_id
    )
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
