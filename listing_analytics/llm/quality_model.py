"""A quality score that adds up lookup tables: a generalised additive model.

Each feature is cut into bins, and its table holds what each bin adds to the
score; tables of feature pairs hold what two features only show together.
Boosting learns them: round after round, every feature in turn gets a shallow
tree fitted to the remaining error, small steps keeping the features from
taking each other's share.  Scoring a text is a few table lookups and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.corpus import corpus_table, documents
from listing_analytics.llm.text_statistics import FEATURES, count_columns, feature_arrays, labelled_features


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def split(gradient: np.ndarray, weight: np.ndarray, depth: int, prior: float = 5.0) -> np.ndarray:
    """Leaf values, by bin, of a tree of ``depth`` levels over ordered bins."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + prior))
    if depth == 0 or len(gradient) < 2:
        return value
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    cut = int(np.argmax(left_g**2 / (left_w + prior) + right_g**2 / (right_w + prior))) + 1
    return np.concatenate(
        [split(gradient[:cut], weight[:cut], depth - 1, prior), split(gradient[cut:], weight[cut:], depth - 1, prior)]
    )


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features; predicts the odds of label 1."""

    features: list[str]
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, columns: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(columns[0]), self.intercept)
        for edges, table, column in zip(self.edges, self.tables, columns):
            total += table[np.searchsorted(edges, column)]
        for (i, j), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse_edges[i], columns[i]), np.searchsorted(self.coarse_edges[j], columns[j])
            ]
        return probability(total)


def fit(
    features: list[str], columns: list[np.ndarray], label: np.ndarray, bins: int = 64, coarse_bins: int = 8,
    rounds: int = 200, pair_count: int = 5, step: float = 0.1,
) -> AdditiveModel:
    """Fit the model; with no rows, or labels of one kind, every score is the share of ones (no rows: a half)."""
    share = (label.sum() + 1) / (len(label) + 2)
    model = AdditiveModel(features, float(np.log(share / (1 - share))))
    if len(np.unique(label)) < 2:
        return model
    cuts = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
    model.edges = [cuts(c, bins) for c in columns]
    model.coarse_edges = [cuts(c, coarse_bins) for c in columns]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(e, c) for e, c in zip(model.edges, columns)]
    coarse = [np.searchsorted(e, c) for e, c in zip(model.coarse_edges, columns)]
    total = np.full(len(label), model.intercept)

    for _ in range(rounds):
        for bin_of, table in zip(fine, model.tables):
            p = probability(total)
            change = step * split(
                np.bincount(bin_of, label - p, len(table)), np.bincount(bin_of, p * (1 - p), len(table)), depth=2
            )
            table += change
            total += change[bin_of]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        p = probability(total)
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (label - p, p * (1 - p))]
        return cell, *sums

    def strength(pair: tuple[int, int]) -> float:
        _, gradient, weight = grid(*pair)
        return float((gradient**2 / (weight + 5)).sum())

    chosen = sorted(combinations(range(len(features)), 2), key=strength, reverse=True)[:pair_count]
    model.pairs = {(i, j): np.zeros((len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            cell, gradient, weight = grid(i, j)
            # A tree over the first feature whose two branches split on the second.
            halves = split(gradient.sum(axis=1), weight.sum(axis=1), depth=1)
            change = np.zeros_like(table)
            for value in np.unique(halves):
                rows = halves == value
                change[rows] = step * split(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), depth=1)
            table += change
            total += change.ravel()[cell]
    return model


def held_out():
    """Whether a document's label stays unseen: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on a bounded sample of the labelled rows that are not held out."""
    sample = labelled_features(docs, labels.where(~held_out()))
    columns = [sample[name].to_numpy(dtype=float) for name in FEATURES]
    return fit(FEATURES, columns, sample["quality"].to_numpy(dtype=float))


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``_score``, the probability of label 1; a missing text scores as an empty one."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(feature_arrays(count_columns(texts))), pa.float64())

    return docs.withColumn("_score", scores(text))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a model learned from the labels that are not held out."""
    docs = documents(spark, tables_dir)
    model = fit_from_labels(docs, corpus_table(spark, tables_dir, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_likely_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that score at least a half, with their columns as they were.

    The model learns from all labelled documents, also those an earlier step took
    out of ``docs``.
    """
    model = fit_from_labels(documents(spark, tables_dir), corpus_table(spark, tables_dir, "labels"))
    return score(docs.select(F.struct("*").alias("row")), model, "row.text").where("_score >= 0.5").select("row.*")
