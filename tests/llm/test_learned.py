"""Held-out accuracy of the learned operators, and what they do with odd texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import language, quality, rules, toxicity
from tagpulse.llm.statistics import counts_of
from texts_for_tests import frame, sentence

ODD = [None, "", "   ", "12 345 !?", "word " * 30_000]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: every fifth one holds insults, every seventh one is full of symbols."""
    rng = random.Random(5)
    texts = []
    for i in range(600):
        words = sentence(rng, rng.randint(60, 200)).split()
        if i % 5 == 0:
            for insult in ("nitwit", "nitwits", "blockhead"):
                words.insert(rng.randrange(len(words)), insult)
        texts.append("### ".join(words) if i % 7 == 0 else " ".join(words))
    labels = spark.createDataFrame([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    return frame(spark, texts), labels


def test_toxic_texts_are_found(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit(docs, labels.where("doc_id < 400"))
    got = docs.where("doc_id >= 400").select("doc_id", toxicity.scores(spark, "text", model)["score"].alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 5 == 0) for r in got)


def test_nearest_examples_are_exact(corpus):
    docs, labels = corpus
    model = toxicity.fit(docs, labels, neighbours=7)
    dense = np.zeros((len(model.toxic), len(model.idf) + 1))
    for term in range(len(model.idf) + 1):
        at = slice(model.starts[term], model.starts[term + 1])
        dense[model.members[at], term] = model.weights[at]
    for row in docs.limit(80).collect():
        term, weight = model.vector(row.text)
        cosine = dense[:, term] @ weight
        best, found = next(model.nearest([row.text]))
        assert np.allclose(found, np.sort(cosine)[::-1][:7]) and np.allclose(cosine[best], found)


def test_copy_of_a_toxic_example_without_telling_words_is_toxic(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 40) for _ in range(200)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), labels)
    got = model.score(texts)
    assert all((r["score"] >= 0.5) == (i % 10 == 0) and r["evidence"][0] == i for i, r in enumerate(got))


def test_toxicity_without_labels_is_zero(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit(docs, labels.limit(0))
    assert docs.limit(3).select(toxicity.scores(spark, "text", model)["score"]).distinct().collect() == [(0.0,)]


def test_quality_models_tell_symbols_from_prose(spark, corpus):
    docs, labels = corpus
    learn = labels.where("doc_id < 400")
    densities, listed = quality.fit(docs, learn), rules.fit(docs, learn)
    from tagpulse.llm.statistics import FEATURES, text_counts

    counts = docs.where("doc_id >= 400").select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*")
    features = [quality.squashed(F.expr(sql)) for sql in FEATURES.values()]
    got = counts.select("doc_id", quality.score(features, densities).alias("score"), rules.verdict(listed).alias("kept")).collect()
    assert len(got) == 200
    assert all((r.score >= 0.3) == r.kept == (r.doc_id % 7 > 0) for r in got)


def test_quality_score_matches_the_normal_densities(spark):
    rng = np.random.default_rng(6)
    x = np.abs(np.concatenate([rng.normal(1, 0.2, (80, 3)), rng.normal(2, 0.4, (120, 3))]))
    model = quality.learn(x, np.repeat([0, 1], [80, 120]))
    point = quality.squashed(x[:5])
    log = [d.constant - (((point - d.mean) @ d.whitener.T) ** 2).sum(axis=1) / 2 for d in model]
    rows = spark.createDataFrame(point.tolist(), "a double, b double, c double")
    got = [r[0] for r in rows.select(quality.score([F.col(c) for c in "abc"], model)).collect()]
    assert np.allclose(got, 1 / (1 + np.exp(log[0] - log[1])))
    assert quality.learn(x[:0], np.array([])) == 0.5


def test_counts_of_a_small_text():
    text = "a b c\n\na b c\nx# a b c\n \n"
    got = counts_of(text)
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (10, 11, 1, 1, 9)
    assert set(counts_of(None).values()) == {0}


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(7)
    words = {"xx": "schaf haus über nicht und".split(), "yy": "the house was not and".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(60) for lang in words]
    model = language.fit(spark.createDataFrame([*rows[:80], (0, None, "xx"), (1, "the", None)], "doc_id long, text string, lang string"))
    held = spark.createDataFrame(rows[80:], "doc_id long, text string, lang string")
    found = held.select("lang", language.language_of(spark, "text", model).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)
    odd = frame(spark, ODD).orderBy("doc_id").select(language.language_of(spark, "text", model)["lang"]).collect()
    assert [r[0] for r in odd][:4] == ["und"] * 4 and odd[4][0] != "und"


def test_long_texts_are_scored_like_their_parts(monkeypatch):
    texts = ["the house was not there " * 50, None, "und"]
    whole = np.bincount(np.concatenate([g for g, _ in language._chunks(texts)]), minlength=language.BUCKETS)
    monkeypatch.setattr(language, "CHUNK", 64)
    parts = np.bincount(np.concatenate([g for g, _ in language._chunks(texts)]), minlength=language.BUCKETS)
    # A cut counts its space twice and loses the n-grams that span two words.
    assert np.abs(whole - parts).sum() <= 4 * len(texts[0]) / 40
