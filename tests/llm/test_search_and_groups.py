"""Top-k search and near-duplicate groups against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm import simhash, topk
from texts_for_tests import frame, sentence


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-2, 2) for _ in range(3)]) for i in range(400)]
    rows += [(500 + i, [1, 1, 1]) for i in range(60)] + [(7, [9, 9, 9]), (600, [5]), (None, [1, 1, 1])]
    for name, size in (("TILE", 4), ("SHARD", 50), ("STRIP", 16), ("FAN_IN", 3)):
        monkeypatch.setattr(topk, name, size)
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("other"))
    got = topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    want = set()
    for query, q in rows:
        if query is not None and query % 50 == 0:
            scored = sorted((-np.dot(q, v), i) for i, v in rows if i not in (None, query) and len(v) == len(q))
            want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_large_components_are_multiplied_exactly(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(vectors.where("vec_id = 0"), vectors, 5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2**62 + 1), (0, 2, 2, 2**62)]


def test_components_that_are_null_or_not_finite_drop_a_vector(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "e array<float>").select(topk.quantised(F.col("e"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]


def _brute_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= distance:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [sentence(rng, 120) for _ in range(12)]
    texts = [None, "", "one", " \n ", "ONE", "x" * 50_000, *base, *base[:3]]
    for text in base[:6]:
        words = text.split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = frame(spark, texts, fp="clash", component_id="clash")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == _brute_groups({i: simhash.fingerprint_of(t, 4) for i, t in enumerate(texts)}, 4)


def test_links_join_everything_within_the_distance(spark):
    # Fingerprints close to a few centres fill cells that are searched as trees.
    rng = random.Random(3)
    prints = set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        for _ in range(80):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    edges = [tuple(r) for r in simhash.links(table, 4).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in edges)
    group = {p: p for p in signed}
    for _ in signed:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    assert group == _brute_groups({p: p for p in signed}, 4)


def test_one_document_of_each_group_stays(spark):
    text, other, third = (sentence(random.Random(seed), 80) for seed in (4, 5, 6))
    rows = [(0, text), (0, text), (1, text + " "), (3, text), (None, text), (2, other), (2, third), (None, None), (None, ""), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("content", F.lit("clash"))
    kept = simhash.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    want = [(0, text), (2, other), (2, third), (None, "alone")]
    assert [r for r in got if r[1]] == sorted(want, key=str) and len(got) == len(want) + 1


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(frame(spark, ["x"]).limit(0)).count() == 0
