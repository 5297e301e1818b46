"""Quality rules learned from labelled documents.

The rules are a decision list: each is a conjunction of thresholds on text
features that marks documents as poor, and what no rule marks is kept. They
are learned by sequential covering. A rule grows by the threshold with the
highest information gain, is pruned on documents it has not seen, and then
takes the documents it covers out of the search for the next rule. The list
becomes one Spark expression, which can be read, logged and edited.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.statistics import FEATURES, is_poor, labelled_features, text_counts
from tagpulse.llm.texts import id_bucket, read_table

QUANTILES = np.linspace(0, 1, 65)


class Condition(NamedTuple):
    """A feature above or at most a threshold."""

    feature: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{list(FEATURES.values())[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = list[Condition]


def _covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([c.holds(x) for c in rule], axis=0) if rule else np.ones(len(x), dtype=bool)


def _grow(x: np.ndarray, poor: np.ndarray, most: int) -> Rule:
    rule: Rule = []
    while len(rule) < most and poor.any() and not poor.all():
        before, best = np.log2(poor.mean()), (1e-9, None)
        for feature in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, feature], QUANTILES, method="lower")).tolist():
                above = x[:, feature] > threshold
                for side, inside in ((True, above), (False, ~above)):
                    hits = poor[inside].sum()
                    if hits and (gain := hits * (np.log2(hits / inside.sum()) - before)) > best[0]:
                        best = gain, Condition(feature, side, threshold)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[1].holds(x)
        x, poor = x[inside], poor[inside]
    return rule


def _worth(rule: Rule, x: np.ndarray, poor: np.ndarray) -> float:
    """Precision on unseen documents, drawn towards a half where few are covered."""
    covered = _covered(rule, x)
    return (poor[covered].sum() + 1) / (covered.sum() + 2)


def learn(x: np.ndarray, label: np.ndarray, precision: float = 0.8, conditions: int = 4) -> list[Rule]:
    """Rules for documents of label 0, in order, until one falls below ``precision`` on unseen documents."""
    poor, unseen = label == 0, np.arange(len(x)) % 3 == 0
    rules: list[Rule] = []
    while poor[~unseen].any() and poor[unseen].any():
        rule = _grow(x[~unseen], poor[~unseen], conditions)
        cuts = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(cuts, key=lambda r: _worth(r, x[unseen], poor[unseen]), default=[])
        if not rule or _worth(rule, x[unseen], poor[unseen]) < precision:
            break
        # A later threshold on the same side of a feature takes in the earlier one.
        rules.append(list({(c.feature, c.above): c for c in rule}.values()))
        rest = ~_covered(rule, x)
        x, poor, unseen = x[rest], poor[rest], unseen[rest]
    return rules


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 20_000) -> list[Rule]:
    """Rules from at most ``limit`` labelled documents; none if there are no labels."""
    return learn(*labelled_features(docs, labels, label, limit))


def verdict(rules: list[Rule]) -> Column:
    """False where a rule marks a row of text counts as poor, else true."""
    if not rules:
        return F.lit(True)
    listed = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {listed} ELSE true END")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it is too short or repetitive, and whether it is kept.

    The rules are learned from four fifths of the labels. A null or empty text
    has counts of 0 and is not kept.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(id_bucket("doc_id", 5) != 0)
    rules = fit(docs, labels)
    counted = docs.select("doc_id", text_counts("text").alias("counts")).select("doc_id", "counts.*")
    failed = is_poor(F.col("n_words"), F.col("n_repeat_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
