"""Merged spellings and split hashtags against brute force on made-up hashtags."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tagpulse.operators import compounds, spellings
from tagpulse.plans import spellings as plans
from tagpulse.plans import trends


def _misspells(a, b):
    """One character other than a digit inserted, deleted or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1 and not any(x != y and (x + y).strip("0123456789") != x + y for x, y in zip(a, b))
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a and not b[i].isdigit() for i in range(len(b)))


def test_misspellings_equal_brute_force(spark):
    rng = random.Random(1)
    counts = {"#" * rng.randint(1, 2) + "".join(rng.choices("ab1", k=rng.randint(4, 7))): rng.choice([1, 2, 5, 30, 400]) for _ in range(250)}
    into = {}
    for a, n in counts.items():
        better = [b for b in counts if counts[b] >= 10 * n and min(len(a.lstrip("#")), len(b.lstrip("#"))) >= 5 and _misspells(a, b)]
        if better:
            into[a] = min(better, key=lambda b: (-counts[b], b))
    last = lambda a: last(into[a]) if a in into else a
    table = spark.createDataFrame(list(counts.items()), "hashtag string, n long")
    merged = spellings.misspellings(table)
    assert {r.hashtag: r.merged_into for r in merged.collect()} == {a: last(a) for a in into} and len(into) > 20
    got = {r.hashtag: tuple(r)[1:] for r in spellings.merged_counts(table, merged).collect()}
    ends = {b: [a for a in counts if last(a) == b] for b in counts if b not in into}
    assert got == {b: (sum(counts[a] for a in all_), counts[b], len(all_)) for b, all_ in ends.items()}


def test_merged_counts_keep_every_occurrence(spark, sf0001, tmp_path):
    total = lambda df: df.selectExpr("sum(n)").first()[0]
    merged = plans.trending_merged_spellings(spark, sf0001, ratio=2, out_path=f"{tmp_path}/merged")
    assert total(merged) == total(trends.trending_topics(spark, sf0001))
    with pytest.raises(ValueError):
        plans.trending_merged_spellings(spark, sf0001, ratio=1)


def _likeliest(run, known, total):
    options = []
    for k in range(len(run)):
        for cuts in combinations(range(1, len(run)), k):
            words = [run[a:b] for a, b in zip((0, *cuts), (*cuts, len(run)))]
            chance = Fraction(1)
            for w in words:
                chance *= Fraction(known[w], total) if w in known else Fraction(10, total * 10 ** len(w))
            options.append((chance, -len(words), [len(w) for w in words], words))
    return max(options)[3]


def test_runs_are_split_into_the_likeliest_words(spark):
    rng = random.Random(2)
    known = {"".join(rng.choices("ab", k=rng.randint(1, 4))): rng.choice([1, 5, 20]) for _ in range(12)} | {"gracias": 40, "maestro": 9}
    total = sum(known.values())
    runs = ["".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(60)]
    want = {run: _likeliest(run, known, total) for run in runs} | {"graciasmaestro": ["gracias", "maestro"]}
    table = spark.createDataFrame([(r,) for r in [*runs, "graciasmaestro"]], "run string")
    got = compounds.split_runs(table, spark.createDataFrame(list(known.items()), "word string, n long")).collect()
    assert {r.run: r.words for r in got} == want and len(got) == len(want)


def test_words_of_hashtags_are_scored(spark, tmp_path):
    from test_posts_and_labels import line, tweet_lines

    texts = ["#GraciasMaestro_2024 #2024 gracias maestro", "#malagente gracias mala gente", "mala gente #x"] * 3
    base = tweet_lines(spark, tmp_path, [(i, "f", None, line(t)) for i, t in enumerate(texts)])
    words = [("positive_words_es.txt", 1, "gracias"), ("negative_words_es.txt", 1, "mala")]
    spark.createDataFrame(words, "list_file string, line_no int, value string").write.parquet(f"{base}/word_lines.parquet")
    got = {r.hashtag: (r.words, r.polarity) for r in plans.hashtag_word_sentiment(spark, base).collect()}
    assert got == {"#graciasmaestro_2024": (["gracias", "maestro"], 1), "#2024": ([], 0), "#malagente": (["mala", "gente"], -1), "#x": (["x"], 0)}
