"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.session import cut_lineage, shared_dir
from listing_analytics.sources.tables import read_table

#: Python workers take texts in groups of about this many characters, so that
#: the lists and arrays made from them stay small however long a batch is.
CHARS_AT_A_TIME = 2_000_000


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's Python has it.

    Needed where it is neither installed nor on their ``PYTHONPATH``, as in a
    local session started from another folder.
    """
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", here)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    find_package(spark)
    return read_table(spark, tables_dir, name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_table(spark, tables_dir, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, a missing one being empty."""
    return F.coalesce(F.col(column), F.lit(""))


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, where every executor can read and write."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def in_groups(texts: list[str], limit: int = CHARS_AT_A_TIME):
    """Consecutive runs of ``texts``, each of about ``limit`` characters or one text."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def text_groups(texts: pa.Array, limit: int = CHARS_AT_A_TIME):
    """``texts``, strings or binary, as lists of about ``limit`` bytes or one text each; missing texts are empty.

    Only one group at a time leaves the compact form that Arrow has.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), len(texts)] if len(texts) else []
    empty = b"" if pa.types.is_binary(texts.type) else ""
    for start, end in zip(starts, starts[1:]):
        yield [text or empty for text in texts.slice(start, end - start).to_pylist()]
