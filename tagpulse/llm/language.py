"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.texts import id_bucket, per_texts, read_table

GRAMS = (1, 2, 3)
BUCKETS = 1 << 16
# Characters whose n-grams are held at a time.
CHUNK = 1 << 19
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def _chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of words, with the number of the text that each comes from.

    A word's first and last n-grams take in the space beside it. Long texts
    are cut between words.
    """
    codes, owners, held = [], [], 0
    for i, text in enumerate(texts):
        words = _LETTERS.findall((text or "").lower())
        if not any(c.isalpha() for word in words for c in word):
            continue
        line = f" {' '.join(words)} "
        at = 0
        while at < len(line) - 1:
            end = len(line) if len(line) - at <= CHUNK else line.rfind(" ", at + 1, at + CHUNK) + 1 or at + CHUNK
            codes.append(np.frombuffer(line[at:end].encode("utf-32-le", "surrogatepass"), dtype="<u4"))
            owners.append(i)
            held += end - at
            at = end if end == len(line) else end - 1
            if held >= CHUNK:
                yield _hashed(codes, owners)
                codes, owners, held = [], [], 0
    if codes:
        yield _hashed(codes, owners)


def _hashed(codes: list[np.ndarray], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    code = np.concatenate(codes)
    owner = np.repeat(owners, [len(c) for c in codes])
    grams, texts = [], []
    for n in GRAMS:
        value = np.full(len(code) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            value = (value ^ code[i:len(code) - n + 1 + i]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        inside = owner[: len(value)] == owner[n - 1:]
        grams.append((value % BUCKETS)[inside])
        texts.append(owner[: len(value)][inside])
    return np.concatenate(grams), np.concatenate(texts)


@dataclass
class LanguageModel:
    """Languages, the log-probability of each n-gram bucket in them, and their log prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def identify(self, texts: list[str | None]) -> list[dict]:
        """The likeliest language of each text and its posterior probability."""
        total = np.tile(self.log_prior, (len(texts), 1))
        seen = np.zeros(len(texts), dtype=bool)
        for gram, owner in _chunks(texts):
            seen[owner] = True
            for j, row in enumerate(self.log_probability):
                total[:, j] += np.bincount(owner, row[gram], minlength=len(texts))
        if not self.languages:
            return [{"lang": UNKNOWN, "score": 0.0}] * len(texts)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            {"lang": self.languages[b], "score": float(s)} if known else {"lang": UNKNOWN, "score": 0.0}
            for b, s, known in zip(best, score, seen)
        ]


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for rows in batches:
        for language, texts in rows.groupby("lang")["text"]:
            own = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            for gram, _ in _chunks(list(texts)):
                own += np.bincount(gram, minlength=BUCKETS)
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pd.DataFrame({"lang": language, "gram": used, "n": own[used]})


def fit(docs: DataFrame, texts_each: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from at most about ``texts_each`` texts of each language, picked by a hash of their id.

    ``docs`` has ``doc_id, text, lang``. Rows with a null text or language are
    left out; without any other row, every text is of unknown language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], int(1e6 * min(1.0, texts_each / r["count"])))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    sample = known.where(drawn < share[F.col("lang")]).select("text", "lang")
    rows = sample.mapInPandas(_gram_counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    languages = [r["lang"] for r in sizes]
    counts = np.full((len(languages), BUCKETS), smoothing)
    counts[pd.Index(languages).get_indexer(table["lang"]), table["gram"]] += table["n"]
    prior = np.array([r["count"] for r in sizes], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def language_of(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of each text; ``und`` where it is null or has no letter."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    return per_texts(lambda: shared.value.identify, "struct<lang: string, score: double>", kind)(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, "text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
