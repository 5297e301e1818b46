"""Frequent hashtag sets against every combination tried, and against the pair counts."""

import random
from itertools import combinations

import pytest

from tagpulse.operators import tag_sets
from tagpulse.plans import graph


@pytest.mark.parametrize("common", [0, 3, 200])
def test_sets_equal_every_combination_tried(spark, monkeypatch, common):
    monkeypatch.setattr(tag_sets, "COMMON", common)
    rng = random.Random(6)
    lists = [[t for t in "abcdefg" if rng.random() < 0.2 + 0.1 * (t < "d")] * rng.randint(1, 2) for _ in range(80)] + [[], None]
    rows = [set(tags or ()) for tags in lists]
    uses = {c: sum(set(c) <= r for r in rows) for k in range(2, 8) for c in combinations("abcdefg", k)}
    more = lambda c: [uses[tuple(sorted({*c, t}))] for t in "abcdefg" if t not in c]
    for least in (1, 4):
        want = {c: n for c, n in uses.items() if n >= least and n > max(more(c), default=0)}
        got = tag_sets.frequent_sets(spark.createDataFrame([(t,) for t in lists], "tags array<string>"), least).collect()
        assert {tuple(r.hashtags): r.tweets for r in got} == want and len(got) == len(want)


def test_a_repeated_tweet_of_many_hashtags_is_one_set(spark):
    tags = [f"#t{i:02}" for i in range(60)]
    lists = spark.createDataFrame([(tags,)] * 9 + [(tags[:2],)] * 3, "tags array<string>")
    assert sorted(map(tuple, tag_sets.frequent_sets(lists).collect())) == [(tags[:2], 12), (tags, 9)]
    with pytest.raises(ValueError):
        tag_sets.frequent_sets(lists, 0)


def test_each_frequent_pair_lies_in_a_set_with_as_many_tweets(spark, sf001):
    pairs = {(r.tag_a, r.tag_b, r.tweets) for r in graph.hashtag_cooccurrence(spark, sf001).where("tweets >= 5").collect()}
    sets = graph.frequent_hashtag_sets(spark, sf001).collect()
    assert pairs and pairs <= {(*pair, r.tweets) for r in sets for pair in combinations(r.hashtags, 2)}
