"""Text quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
text features. Its covariance is shrunk towards the pooled one and towards a
diagonal, so that small classes and constant features still give a proper
density. The inverse Cholesky factor of each covariance is computed once; a
document's Mahalanobis distance is then a sum of squares in a Spark expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.statistics import FEATURES, labelled_features, text_counts
from tagpulse.llm.texts import id_bucket, read_table


class Density(NamedTuple):
    """A class: ``log_density(x) = constant - |whitener @ (x - mean)|² / 2``."""

    mean: np.ndarray
    whitener: np.ndarray
    constant: float


def squashed(x):
    """Ratios near 0 spread out, so that rare symbols and repetitions weigh more; for arrays and columns."""
    return np.log(x + 0.01) if isinstance(x, np.ndarray) else F.log(x + 0.01)


def _density(x: np.ndarray, pooled: np.ndarray, share: float, shrinkage: float) -> Density:
    covariance = (1 - shrinkage) * np.cov(x.T, bias=True) + shrinkage * pooled
    covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-4 * np.eye(len(pooled))
    factor = np.linalg.cholesky(covariance)
    return Density(x.mean(axis=0), np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))


def learn(x: np.ndarray, label: np.ndarray, shrinkage: float = 0.1) -> tuple[Density, Density] | float:
    """Densities of labels 0 and 1, or the share of label 1 where one of them is missing."""
    if len(np.unique(label)) < 2:
        return float(label.mean()) if len(label) else 0.5
    x = squashed(x)
    groups = [x[label == k] for k in (0, 1)]
    pooled = sum(len(g) * np.cov(g.T, bias=True) for g in groups) / len(x)
    return tuple(_density(g, pooled, len(g) / len(x), shrinkage) for g in groups)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 20_000) -> tuple[Density, Density] | float:
    """Learn from at most ``limit`` labelled documents."""
    return learn(*labelled_features(docs, labels, label, limit))


def _log_density(features: list[Column], density: Density) -> Column:
    centred = [x - float(m) for x, m in zip(features, density.mean)]
    rows = [sum(float(w) * centred[j] for j, w in enumerate(row[: i + 1])) for i, row in enumerate(density.whitener)]
    return density.constant - sum(r * r for r in rows) / 2


def score(features: list[Column], model: tuple[Density, Density] | float) -> Column:
    """The probability of label 1 from columns with the squashed features."""
    if isinstance(model, float):
        return F.lit(model)
    return 1 / (1 + F.exp(F.least(F.lit(700.0), _log_density(features, model[0]) - _log_density(features, model[1]))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used. A null text is
    scored as an empty one.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(id_bucket("doc_id", 5) != 0)
    model = fit(docs, labels)
    counted = docs.select("doc_id", text_counts("text").alias("counts")).select("doc_id", "counts.*")
    features = counted.select("doc_id", *[squashed(F.expr(sql)).alias(name) for name, sql in FEATURES.items()])
    scored = features.select("doc_id", score([F.col(name) for name in FEATURES], model).alias("score"))
    return scored.select(
        "doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
