"""Stretches of a text that repeat themselves over and over, such as looping model output.

A run is a stretch of words with a smallest period (words that far apart are
equal) that holds its period at least four times and that no neighbouring word
extends.  Leaving out all but the first period of each run keeps one copy.

The search looks at maximal pairs: two places with the same ``common`` words
from there on, different words before them and different words behind them.
A pair no further apart than a third of ``common`` is a run as it stands, from
the first place to the end of the second copy.  Maximal pairs come from the
tree of common prefixes of all suffixes, bottom-up: where two branches meet,
their places share exactly the words down to there.  Only neighbouring places
can be close enough, so the smaller branch looks up its neighbours in the larger
one, and every place moves at most a logarithmic number of times.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from listing_analytics.llm.corpus import find_package, in_groups, whole_text

#: A run repeats its period so many times at least, and has so many words.
REPEATS = 4
WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def suffix_order(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``least`` symbols or more with another, in an order that keeps
    common prefixes together, and how many symbols each shares with the one before it.

    Ranks by the first 1, 2, 4, ... symbols come from those by half as many; a suffix
    leaves the sorting as soon as its rank is its own.
    """
    size = len(symbols)
    _, rank, times = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(times) - times)[rank].astype(np.int64)
    levels = [rank]
    tied = np.flatnonzero(np.bincount(rank, minlength=size)[rank] > 1)
    span, sharing = 1, tied
    while len(tied):
        ahead = tied + span
        following = np.where(ahead < size, rank[np.minimum(ahead, size - 1)], -1)
        key = rank[tied] * (size + 1) + following + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        was = rank[tied]
        place = np.arange(len(tied))
        new_group = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        old_group = np.maximum.accumulate(np.where(np.diff(was, prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[tied] = was + new_group - old_group
        levels.append(rank)
        tied = tied[np.bincount(new_group, minlength=len(tied))[new_group] > 1]
        span *= 2
        if span <= least:
            sharing = tied
    order = sharing[np.argsort(rank[sharing])]
    common = np.zeros(len(order), dtype=np.int64)
    for level in reversed(range(len(levels))):
        one, other = order[1:] + common[1:], order[:-1] + common[1:]
        inside = np.maximum(one, other) < size
        one, other = np.minimum(one, size - 1), np.minimum(other, size - 1)
        common[1:] += (inside & (levels[level][one] == levels[level][other])).astype(np.int64) << level
    return order, common


def meet(smaller: list[int], larger: list[int], common: int, before: list[int], found: list[Run]) -> list[int]:
    """Join two branches whose places share ``common`` symbols; note the runs that this shows."""
    reach = common // (REPEATS - 1)
    for place in smaller:
        at = bisect_left(larger, place)
        for first, second in ((larger[at - 1], place) if at else (0, 0), (place, larger[at]) if at < len(larger) else (0, 0)):
            period = second - first
            if 0 < period <= reach and common + period >= WORDS and before[first] != before[second]:
                found.append((first, common + period, period))
    for place in smaller:
        insort(larger, place)
    return larger


def find_runs(symbols: np.ndarray) -> list[Run]:
    """All runs of ``symbols``, by start and then period."""
    # A run of one word shares all but one of its words with itself, one place on.
    least = WORDS - 1
    order, common = suffix_order(symbols, least)
    before = np.concatenate([[-1], np.unique(symbols, return_inverse=True)[1][:-1]]).tolist() if len(order) else []
    found: list[Run] = []
    branches: list[list[int]] = []
    depths: list[int] = []

    def close(depth: int) -> None:
        while depths and depths[-1] > depth:
            one, other = branches.pop(), branches.pop()
            branches.append(meet(*sorted((one, other), key=len), depths.pop(), before, found))

    for place, shared in zip(order.tolist(), common.tolist()):
        close(shared if shared >= least else 0)
        if shared < least:
            branches.clear()
        else:
            depths.append(shared)
        branches.append([place])
    close(0)
    # Twice the smallest period shows the same stretch again.
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each list of words.  All are searched at once; no two share a symbol."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    symbols = np.fromiter((hash(word) for words in texts for word in words), dtype=np.int64, count=total).view(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    symbols = (symbols ^ (owner * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    runs: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(symbols):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text] - sizes[text]), length, period))
    return runs


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` less those that a run holds after its first period."""
    if not runs:
        return words
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return list(compress(words, keep))


RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


@F.arrow_udf(FOUND)
def runs_and_rest(texts: pa.Array) -> pa.Array:
    runs, rest = [], []
    for group in in_groups(texts.cast(pa.large_binary()).to_pylist()):
        words = [text.split() for text in group]
        for of_text, found in zip(words, runs_of_texts(words)):
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            rest.append(b" ".join(without_repeats(of_text, found)).decode())
    kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return pa.StructArray.from_arrays([pa.array(runs, kinds), pa.array(rest, pa.string())], names=["runs", "collapsed"])


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text without what its runs repeat.

    Words are what white space (ASCII) separates; ``collapsed`` joins them by one
    space.  A missing text counts as empty: no runs, and an empty rest.  Columns of
    these two names are replaced, others stay.
    """
    find_package(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    found = docs.select(F.struct(*others).alias("row"), runs_and_rest(whole_text()).alias("found"))
    return found.select("row.*", "found.*")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of runs, the run that repeats most
    often (ties: the first, then the shortest period; no run: nulls) and checksums of
    all runs and of the text without what they repeat."""
    most = F.expr(
        "aggregate(runs, runs[0], (most, run) -> if(run.length * most.period > most.length * run.period, run, most))"
    )
    listed = F.expr("transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))")
    found = collapse_repeats(docs.select("doc_id", "text")).withColumn("most", F.when(F.size("runs") > 0, most))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
