"""Keep-or-drop rules learned from labelled documents, as a readable decision list.

Rules are learned one at a time (sequential covering).  A rule grows by the
threshold that most raises its share of bad documents, until it covers no good
ones; conditions that do not hold up on rows kept aside are pruned from its
end; the rows it covers are set aside, and the next rule is learned on the
rest.  The list becomes one Spark conditional expression: the first rule that
matches rejects the document, and what no rule matches is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.corpus import corpus_table, documents
from listing_analytics.llm.text_statistics import FEATURES, count_texts, features, labelled_features

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, if not ``above``, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Which rows meet every condition; an empty rule covers all."""
    found = np.ones(rows, dtype=bool)
    for condition in rule:
        found &= condition.holds(values)
    return found


def best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold with the most information gain for finding ``bad`` rows."""
    total, base = len(bad), bad.mean()
    best, most = None, 1e-9
    for feature, column in values.items():
        order = np.argsort(column, kind="stable")
        ordered = column[order]
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
        if not len(cuts):
            continue
        below_bad = np.cumsum(bad[order])[cuts]
        below = cuts + 1
        for above in (False, True):
            hits = bad.sum() - below_bad if above else below_bad
            rows = total - below if above else below
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - np.log2(base))
            pick = int(np.argmax(gain))
            if gain[pick] > most:
                middle = (ordered[cuts[pick]] + ordered[cuts[pick] + 1]) / 2
                best, most = Condition(feature, above, float(middle)), gain[pick]
    return best


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 20,
    most_conditions: int = 4, seed: int = 3,
) -> list[Rule]:
    """Ordered rules for ``bad`` rows, each right on at least ``precision`` of the rows kept aside.

    Without bad rows, or where no rule is precise enough, the list is empty or ends.
    """
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    open_rows = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while len(rules) < most_rules:
        growing, checking = open_rows & ~aside, open_rows & aside
        if not bad[growing].any():
            break
        rule: Rule = ()
        rows = growing.copy()
        while len(rule) < most_conditions and not bad[rows].all():
            condition = best_condition({k: v[rows] for k, v in values.items()}, bad[rows])
            if condition is None:
                break
            rule += (condition,)
            rows &= condition.holds(values)

        def worth(part: Rule) -> float:
            hit = covered(part, values, len(bad)) & checking
            return float((bad[hit].sum() + 1) / (hit.sum() + 2))  # few rows count for little

        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        hit = covered(rule, values, len(bad)) & open_rows
        if bad[hit].mean() < precision or worth(rule) < precision - 0.15:
            break
        rules.append(rule)
        open_rows &= ~hit
    return rules


def rules_expression(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The decision list as one conditional column: false where a rule matches, else true."""
    verdict = None
    for rule in rules:
        matches = F.lit(True)
        for condition in rule:
            matches &= condition.holds(values)
        verdict = F.when(matches, False) if verdict is None else verdict.when(matches, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for documents labelled ``quality`` 0, from a bounded sample of labelled rows."""
    sample = labelled_features(docs, labels)
    values = {name: sample[name].to_numpy(dtype=float) for name in FEATURES}
    return learn_rules(values, sample["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with a struct ``_judged``: the base counts, ``base_failed`` and ``kept``.

    A text fails outright with fewer than 50 words, or if over half of its words
    repeat; so a missing or empty text fails.  Other texts go by the rules.
    """
    counted = docs.withColumn("_counts", count_texts(F.col(text)))
    count = lambda name: F.col(f"_counts.{name}")
    failed = (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))
    judged = F.struct(
        *[count(name).alias(name) for name in BASE_COUNTS],
        failed.alias("base_failed"),
        (~failed & rules_expression(rules, features("_counts"))).alias("kept"),
    )
    return counted.withColumn("_judged", judged).drop("_counts")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and the verdict for every document, by rules learned from ``labels``."""
    docs = documents(spark, tables_dir)
    rules = learn_from_labels(docs, corpus_table(spark, tables_dir, "labels"))
    return judge(docs.select("doc_id", "text"), rules).select("doc_id", "_judged.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were.

    The rules are learned from all labelled documents of the corpus.
    """
    rules = learn_from_labels(documents(spark, tables_dir), corpus_table(spark, tables_dir, "labels"))
    return judge(docs.select(F.struct("*").alias("row")), rules, "row.text").where("_judged.kept").select("row.*")
