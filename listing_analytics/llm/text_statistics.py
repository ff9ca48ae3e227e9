"""Counts over whole texts that quality rules and scores are learned from.

Words are runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from listing_analytics.llm.corpus import text_groups

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOLS = "#*$%&|<>"
#: Words in a window; windows found twice or more count as repetition.
WINDOW = 3

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper_words", "n_exclamations", "n_distinct_words", "n_digits",
]


def repeated_words(words: list[str]) -> int:
    """Words inside windows that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + WINDOW - max(i, covered)
            covered = i + WINDOW
    return total


def text_counts(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(str.isupper, words)),
        text.count("!"),
        len(set(words)),
        sum(map(text.count, "0123456789")),
    )


def count_columns(texts: pa.Array) -> dict[str, list[int]]:
    """The values of COUNTS for each text, a missing one being empty."""
    rows = [text_counts(text) for group in text_groups(texts) for text in group]
    return dict(zip(COUNTS, zip(*rows) if rows else [[] for _ in COUNTS]))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def count_texts(texts: pa.Array) -> pa.Array:
    columns = count_columns(texts)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], names=COUNTS)


#: Features that do not depend on a text's length: one count for each of another.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_words": ("n_upper_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "digits_per_word": ("n_digits", "n_words"),
}
FEATURES = [*RATIOS, "words"]


def features(counts: str) -> dict[str, Column]:
    """FEATURES as Spark columns, from a struct column of COUNTS; of nothing, a ratio is 0."""
    at = lambda name: F.col(f"{counts}.{name}")
    ratios = {
        name: F.coalesce(at(part) / F.nullif(at(whole), F.lit(0)), F.lit(0.0)) for name, (part, whole) in RATIOS.items()
    }
    return ratios | {"words": at("n_words").cast("double")}


def feature_arrays(counts: dict[str, list[int]]) -> list[np.ndarray]:
    """The same FEATURES as arrays, in order."""
    at = {name: np.array(values, dtype=float) for name, values in counts.items()}
    return [at[part] / np.maximum(at[whole], 1) for part, whole in RATIOS.values()] + [at["n_words"]]


#: Labelled rows that a model is fitted on, at most; about a hundred bytes each on the driver.
TRAINING_ROWS = 20_000


def labelled_features(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS):
    """FEATURES and ``quality`` of a uniform sample of at most ``rows`` labelled documents, as pandas.

    Labels without an id or a quality are passed over.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").alias("_labelled"), "quality"
    )
    sample = known.orderBy(F.xxhash64("_labelled"), "_labelled", "quality").limit(rows)
    counted = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
        .select("quality", "doc_id", count_texts("text").alias("counts"))
    )
    table = counted.select("doc_id", "quality", *[c.alias(n) for n, c in features("counts").items()])
    return table.limit(rows).toPandas().sort_values("doc_id", kind="stable")
