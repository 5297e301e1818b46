"""Toxicity by the nearest labelled examples.

A text becomes a TF-IDF vector over all its words and word stems: ``idio+``
stands for every longer word that begins with ``idio``, which catches inflected
and compound forms. Terms that labelled toxic documents use significantly more
often than others weigh more, so that a few of them count in a long text.

The nearest examples are found exactly in an inverted index whose examples lie in
blocks of similar ones. It knows the largest weight of each common term in each
block, which bounds the cosines there, and blocks that cannot hold a nearest example
are skipped. The nearest examples vote with a weight that falls with their distance.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.texts import id_bucket, labelled_texts, per_texts, read_table

STEMS = range(3, 10)
# Terms of more than this share of the examples are multiplied, the others looked up one by one.
COMMON = 0.05
# Examples in a block, groups of similar examples, and blocks that set the threshold.
EXAMPLES = 32
CLUSTERS = 16
FIRST = 4
CACHED_WORDS = 200_000
_WORD = re.compile(r"\w+")


def terms_of(word: str) -> list[str]:
    """The word itself and its proper stems."""
    return [word, *(f"{word[:n]}+" for n in STEMS if n < len(word))]


class _NumbersOf(dict):
    """The numbers of a word's known terms as 32-bit integers, the last one for an unknown word; fills itself as words appear."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers

    def __missing__(self, word: str) -> bytes:
        found = [self.numbers.get(word, len(self.numbers))]
        for n in STEMS:
            # A stem that no example has is not the beginning of a known one.
            if n >= len(word) or (stem := self.numbers.get(f"{word[:n]}+")) is None:
                break
            found.append(stem)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = array("i", found).tobytes()
        return self[word]


@dataclass
class Terms:
    """All terms of the examples, numbered from the most frequent, and what one use of each weighs."""

    numbers: dict[str, int]
    idf: np.ndarray
    unseen: float

    @cached_property
    def numbers_of(self) -> _NumbersOf:
        return _NumbersOf(self.numbers)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights, of length 1; the last term stands for all words that no example has."""
        words = Counter(_WORD.findall(text.lower()))
        known = [*map(self.numbers_of.__getitem__, words)]
        times = np.repeat(np.fromiter(words.values(), float, len(words)), np.fromiter(map(len, known), int, len(known)) // 4)
        number = np.frombuffer(b"".join(known), np.int32)
        new = number == len(self.idf)
        found, at = np.unique(number[~new], return_inverse=True)
        weight = (1 + np.log(np.bincount(at, times[~new], minlength=len(found)))) * self.idf[found]
        weight = np.append(weight, self.unseen * np.linalg.norm(1 + np.log(times[new])))
        return np.append(found, len(self.idf)), weight / (np.linalg.norm(weight) or 1.0)


class Blocks(NamedTuple):
    """Examples in blocks: ``edges`` are their first places, ``order`` names the example at each place.

    ``entries`` lists places and weights for each term as ``Examples.members`` lists examples.
    ``parts`` holds each block's weights of the ``rows`` most common terms, and
    ``tops`` the largest of them for each term and block.
    """

    rows: int
    order: np.ndarray
    entries: np.ndarray
    edges: np.ndarray
    parts: list[np.ndarray]
    tops: np.ndarray


@dataclass
class Examples:
    """Labelled vectors as an inverted index: term t is in ``members[starts[t]:starts[t + 1]]``."""

    terms: Terms
    ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    weights: np.ndarray
    neighbours: int

    @property
    def idf(self) -> np.ndarray:
        return self.terms.idf

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return self.terms.vector(text)

    @cached_property
    def blocks(self) -> Blocks:
        """The examples in blocks of similar ones, so that a text is near to few blocks."""
        size, n = np.diff(self.starts), len(self.toxic)
        rows = int(np.argmax(np.append(size, 0) <= COMMON * n))
        dense = np.zeros((rows, n), dtype=np.float32)
        end = self.starts[rows]
        dense[np.repeat(np.arange(rows), size[:rows]), self.members[:end]] = self.weights[:end]
        centres = dense[:, np.linspace(0, n - 1, CLUSTERS).astype(int)]
        for _ in range(3):
            cluster = np.argmax(centres.T @ dense, axis=0)
            sums = [dense[:, cluster == c].sum(axis=1) for c in range(CLUSTERS)]
            centres = np.stack([s / (np.linalg.norm(s) or 1) for s in sums], axis=1)
        order = np.argsort(cluster, kind="stable")
        edges = np.arange(0, n, EXAMPLES)
        dense = dense[:, order]
        entries = np.empty(len(self.members), dtype=[("place", np.int32), ("weight", np.float32)])
        entries["place"], entries["weight"] = np.argsort(order)[self.members], self.weights
        parts = [np.ascontiguousarray(dense[:, a:a + EXAMPLES]) for a in edges]
        return Blocks(rows, order, entries, edges, parts, np.stack([part.max(axis=1) for part in parts], axis=1))

    def nearest(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's nearest examples and their cosines to six decimals, best first, ties to the smaller number.

        The uncommon terms' shares are added up from their lists. With the common
        terms' largest weights they bound what a block can reach. Each text's most
        promising blocks set its threshold, and of the others only those are
        multiplied that may exceed it.
        """
        index, n = self.blocks, len(self.toxic)
        left = np.zeros((len(texts), index.rows), dtype=np.float32)
        rare = np.zeros((len(texts), n), dtype=np.float32)
        for row, added, (term, weight) in zip(left, rare, map(self.vector, texts)):
            split = np.searchsorted(term, index.rows)
            row[term[:split]] = weight[:split]
            first = self.starts[term[split:]]
            size = self.starts[term[split:] + 1] - first
            ends = np.cumsum(size)
            entry = index.entries[np.arange(ends[-1]) + np.repeat(first - ends + size, size)]
            added[:] = np.bincount(entry["place"], entry["weight"] * np.repeat(weight[split:], size), minlength=n)
        bound = left @ index.tops + np.maximum.reduceat(rare, index.edges, axis=1)
        found = np.full((len(texts), len(index.edges), EXAMPLES), -1, dtype=np.float32)

        def multiply(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                asked, part = np.flatnonzero(wanted[:, block]), index.parts[block]
                start, width = index.edges[block], part.shape[1]
                found[asked, block, :width] = left[asked] @ part + rare[asked, start:start + width]

        k = min(self.neighbours, n)
        most = min(max(FIRST, k // EXAMPLES + 2), len(index.edges))
        best = np.argpartition(bound, -most, axis=1)[:, -most:]
        first = np.zeros(bound.shape, dtype=bool)
        np.put_along_axis(first, best, True, axis=1)
        multiply(first)
        seen = np.take_along_axis(found, best[:, :, None], axis=1).reshape(len(texts), -1)
        # The margin covers what rounding may add.
        threshold = np.partition(seen, -k, axis=1)[:, -k] - 1e-5
        multiply(~first & (bound >= threshold[:, None]))
        for row, least in zip(found.reshape(len(texts), -1), threshold):
            near = np.flatnonzero(row[:n] >= least)
            number, cosine = index.order[near], np.round(row[near].astype(float), 6)
            chosen = np.lexsort((number, -cosine))[:k]
            yield number[chosen], cosine[chosen]

    def score(self, texts: list[str | None]) -> list[dict]:
        """For each text a ``score`` from 0 to 1 and the ids of the nearest examples as evidence."""
        if not len(self.toxic):
            return [{"score": 0.0, "evidence": []} for _ in texts]
        found = []
        for best, cosine in self.nearest([text or "" for text in texts]):
            vote = 1 / (0.001 + np.sqrt(np.maximum(0, 2 - 2 * cosine)))
            found.append({"score": float(min(1.0, vote @ self.toxic[best] / vote.sum())), "evidence": self.ids[best].tolist()})
        return found


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = 6000, full_g2: float = 15.0,
        plain: float = 0.2, neighbours: int = 15) -> Examples:
    """Index a sample of at most ``examples`` labelled documents with all their terms.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``. A term weighs its
    inverse document frequency times a factor. The factor is ``plain`` for terms
    that toxic documents do not favour and rises to 1 as the G-test of the
    term's documents against the labels reaches ``full_g2``. Without any
    labelled document every score is 0.
    """
    sample = labelled_texts(docs, labels, label, examples).persist()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    used = sample.select("text", "label").mapInPandas(_document_counts, "term string, clean long, toxic long")
    used = used.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    favoured = F.col("toxic") * clean > F.col("clean") * toxic
    used = used.select("term", (F.col("clean") + F.col("toxic")).alias("n"), F.when(favoured, _g2(clean, toxic)).otherwise(0.0).alias("g2"))
    used = used.toArrow().sort_by([("n", "descending"), ("term", "ascending")])
    n, g2 = used["n"].to_numpy(), used["g2"].to_numpy()
    idf = (np.log((clean + toxic + 1) / (n + 1)) + 1) * (plain + (1 - plain) * np.minimum(1, g2 / full_g2))
    terms = Terms({t: i for i, t in enumerate(used["term"].to_pylist())}, idf, plain * (np.log(clean + toxic + 1) + 1))
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = [shared.value.vector(text or "") for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"], "term": [t[:-1] for t, _ in made], "weight": [w[:-1] for _, w in made]})

    rows = sample.mapInPandas(vectors, "doc_id long, label int, term array<int>, weight array<float>").toArrow()
    sample.unpersist()
    shared.unpersist()
    return _index(rows, terms, neighbours)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many clean and toxic documents of each batch use a term."""
    for rows in batches:
        counts = Counter(), Counter()
        for text, label in zip(rows["text"], rows["label"]):
            counts[label].update({t for w in set(_WORD.findall((text or "").lower())) for t in terms_of(w)})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _g2(clean: int, toxic: int) -> Column:
    """The G-test statistic of a term's documents against the label."""
    total, used = float(clean + toxic), F.col("clean") + F.col("toxic")
    cells = [
        (F.col("toxic"), used * toxic / total), (F.col("clean"), used * clean / total),
        (toxic - F.col("toxic"), (total - used) * toxic / total), (clean - F.col("clean"), (total - used) * clean / total),
    ] if total else []
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def _index(rows: pa.Table, terms: Terms, neighbours: int) -> Examples:
    rows = rows.sort_by([("label", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    term, weight = (pc.list_flatten(rows[c]).to_numpy() for c in ("term", "weight"))
    member = np.repeat(np.arange(len(rows), dtype=np.int32), pc.list_value_length(rows["term"]).to_numpy())
    order = np.argsort(term, kind="stable")
    return Examples(
        terms=terms, ids=rows["doc_id"].to_numpy(), toxic=rows["label"].to_numpy().astype(float),
        starts=np.searchsorted(term[order], np.arange(len(terms.idf) + 2)), members=member[order], weights=weight[order],
        neighbours=neighbours,
    )


def scores(spark: SparkSession, text: Column | str, model: Examples) -> Column:
    """``struct<score, evidence>`` of each text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
    return per_texts(lambda: shared.value.score, "struct<score: double, evidence: array<bigint>>", kind)(text)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used. ``evidence``
    lists the labelled documents that decided the score. Repeated rows are
    scored alike, and null or empty texts get the score of texts without words.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(id_bucket("doc_id", 5) != 0)
    scored = docs.select("doc_id", scores(spark, "text", fit(docs, labels)).alias("toxicity"))
    return scored.select(
        "doc_id",
        (id_bucket("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.evidence").alias("evidence"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all labels are learned from."""
    model = fit(docs, read_table(spark, folder, "labels", "doc_id", "toxic"))
    return docs.where(scores(spark, "text", model)["score"] < 0.5)
