"""Approximate, graph, label and incremental jobs against brute-force answers."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.operators import approx as A
from tagpulse.operators import graph as G
from tagpulse.plans import approx, cleaning, common, graph, incremental, labels, sentiment, trends


def _exact_counts(spark, base):
    return {r.hashtag: r.n for r in trends.trending_topics(spark, base).collect()}


def test_approx_distinct_within_bound(spark, sf001):
    exact = len(_exact_counts(spark, sf001))
    est = approx.approx_distinct_hashtags(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_by_language(spark, sf001):
    exact = Counter(r.lang for r in trends.trending_by_language(spark, sf001).collect())
    got = {r.lang: r.distinct_hashtags for r in approx.approx_distinct_hashtags_by_language(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for lang, n in exact.items():
        assert got[lang] == n if n < 100 else abs(got[lang] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001):
    counts = _exact_counts(spark, sf001)
    total = sum(counts.values())
    n, eps = 20, 0.001
    top = approx.approx_top_n_hashtags(spark, sf001, n, eps).collect()
    c_n = sorted(counts.values(), reverse=True)[n - 1]
    returned = {r.hashtag: r.n_est for r in top}
    assert len(top) <= n
    for tag, est in returned.items():
        assert abs(est - counts[tag]) <= eps * total
        assert counts[tag] >= c_n - 2 * eps * total
    for tag, c in counts.items():
        if c > c_n + 2 * eps * total:
            assert tag in returned


def test_frequent_values_are_exact_when_few(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [(f"x{i}",) for i in range(20)] + [(None,)] * 9
    df = spark.createDataFrame(rows, "hashtag string").repartition(3)
    assert [tuple(r) for r in A.frequent_values(df, "hashtag", 2, 0.01).collect()] == [("a", 50), ("b", 30)]


def test_long_chain_is_one_component(spark):
    nodes = spark.range(302).select(F.col("id").alias("node"))
    chain = spark.range(1, 300).select((F.col("id") * 7 % 300).alias("src"), ((F.col("id") - 1) * 7 % 300).alias("dst"))
    found = {r.node: r.component for r in G.connected_components(nodes, chain).collect()}
    assert found == {i: 0 if i < 300 else i for i in range(302)}


def test_length_quantiles_rank_bound(spark, sf001):
    lengths = defaultdict(list)
    for r in cleaning.parse_raw_lines(spark, sf001).where("text IS NOT NULL").collect():
        lengths[r.lang].append(len(r.text))
    for r in approx.approx_tweet_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r.lang])
        target = math.ceil(r.p * len(xs))
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.length]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(xs))


def test_sample_estimate_bound(spark, sf001):
    # Whole tweets are drawn, so a tag's spread follows from the squares of its uses in each tweet.
    squares, largest, counts = Counter(), Counter(), Counter()
    for r in trends.extract_hashtag_occurrences(spark, sf001).groupBy("line_id", "hashtag").count().collect():
        counts[r.hashtag] += r["count"]
        squares[r.hashtag] += r["count"] ** 2
        largest[r.hashtag] = max(largest[r.hashtag], r["count"])
    f = 0.1
    got = {r.hashtag: r.n_est for r in approx.sampled_trending_estimate(spark, sf001, f, seed=3).collect()}
    assert 0 < len(got) < len(counts)
    for tag, n in counts.items():
        assert abs(got.get(tag, 0) - n) <= 6 * math.sqrt(squares[tag] / f) + 6 * largest[tag] / f


def test_components_match_union_find(spark, sf0001):
    pairs = [(r.tag_a, r.tag_b) for r in graph.hashtag_cooccurrence(spark, sf0001).where("tweets >= 2").collect()]
    nodes = list(_exact_counts(spark, sf0001))
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.hashtag: (r.component, r.size) for r in graph.hashtag_cooccurrence_components(spark, sf0001).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    # A made-up weighted graph with a hub.
    edges = [("#a", "#b", 3), ("#a", "#c", 1), ("#a", "#d", 2), ("#b", "#c", 1), ("#d", "#e", 5)]
    pairs = spark.createDataFrame(edges, "tag_a string, tag_b string, tweets long")
    e = G.undirected(pairs, "tag_a", "tag_b", "tweets").withColumnRenamed("tweets", "w")
    got = {r.node: r.rank for r in G.pagerank(e, tol=1e-13).collect()}
    names = sorted(got)
    idx = {v: i for i, v in enumerate(names)}
    w = np.zeros((5, 5))
    for a, b, x in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(5, 0.2)
    for _ in range(2000):
        r = 0.03 + 0.85 * p.T @ r
    assert abs(sum(got.values()) - 1) <= 1e-9
    for v in names:
        assert abs(got[v] - r[idx[v]]) <= 1e-10


def test_consensus_rules(spark):
    # Made-up judgements: a relabel, a tie, an all-null annotator.
    rows = [
        (1, 10, "ann_01", 1, "2024-05-01 00:00:00"),
        (2, 10, "ann_01", -1, "2024-05-02 00:00:00"),
        (3, 10, "ann_02", -1, "2024-05-01 00:00:00"),
        (4, 11, "ann_01", 1, "2024-05-01 00:00:00"),
        (5, 11, "ann_02", 0, "2024-05-01 00:00:00"),
        (6, 12, "ann_03", None, "2024-05-01 00:00:00"),
        (7, 13, "ann_01", 0, "2024-05-01 00:00:00"),
        (8, 13, "ann_01", 1, "2024-05-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "label_id long, line_id long, annotator string, label int, t string") \
        .withColumn("labeled_at", F.to_timestamp_ntz("t")).drop("t")
    got = {r.line_id: (r.judgements, r.consensus, r.agreement) for r in
           labels.consensus_of(labels.counted_labels(df)).collect()}
    assert got == {10: (2, -1, 1.0), 11: (2, None, None), 12: (0, None, None), 13: (1, 1, 1.0)}


def test_learned_sentiment_is_bounded(spark, sf0001):
    learned = {r.hashtag: r.sentiment for r in labels.learned_hashtag_sentiment(spark, sf0001).collect()}
    obs = sentiment.hashtag_observations(spark, sf0001)
    bound = {r.hashtag: r.b for r in obs.groupBy("hashtag").agg(F.sum(1 / F.col("tweet_length")).alias("b")).collect()}
    assert learned.keys() == bound.keys()
    assert all(abs(learned[k]) <= bound[k] + 1e-12 for k in learned)


def test_incremental_runs_in_groups(spark, sf0001, tmp_path):
    raw = common.raw_lines(spark, sf0001, "dump_file", "value")
    files = sorted(r.dump_file for r in raw.select("dump_file").distinct().collect())
    counter = incremental.IncrementalCounter(spark, str(tmp_path / "state"))
    first = raw.where(F.col("dump_file").isin(*files[: len(files) // 2]))
    assert counter.run(first) == len(files) // 2
    assert counter.run(raw) == len(files) - len(files) // 2
    assert counter.run(raw) == 0
    assert {r.hashtag: r.n for r in counter.totals().collect()} == _exact_counts(spark, sf0001)


def _dump(spark, files):
    line = "('hola #uno', ' ; ', u'ana', ' ; ', u'es', ' ; ', 1, ' ; ', '2024-05-01')"  # made up for the test
    return spark.createDataFrame([(f, line) for f in files], "dump_file string, value string")


def test_incremental_run_writes_no_folder_per_dump_file(spark, tmp_path):
    counter = incremental.IncrementalCounter(spark, str(tmp_path))
    assert counter.run(_dump(spark, [f"h{i}.txt" for i in range(60)]), "monday") == 60
    assert counter.run(_dump(spark, [f"h{i}.txt" for i in range(70)]), "monday") == 10
    assert [tuple(r) for r in counter.totals().collect()] == [("#uno", 70)]
    assert sum(len(folders) for _, folders, _ in os.walk(tmp_path)) < 10


def test_incremental_totals_leave_out_failed_runs_and_keep_earlier_layouts(spark, tmp_path, monkeypatch):
    # Two files were counted in the layout with a folder per dump file; b.txt was never recorded.
    spark.createDataFrame([("a.txt", "#uno", 5), ("a.txt", None, 0), ("b.txt", "#uno", 7)], "dump_file string, hashtag string, n long") \
        .write.partitionBy("dump_file").parquet(f"{tmp_path}/counts")
    spark.sql("SELECT 'a.txt' AS dump_file, 'old' AS run_id, current_timestamp() AS processed_at").write.parquet(f"{tmp_path}/processed")
    counter = incremental.IncrementalCounter(spark, str(tmp_path))
    dump = _dump(spark, ["a.txt", "b.txt", "c.txt"])
    with monkeypatch.context() as failing:
        failing.setattr(counter, "processed_path", "no-such-scheme://x")
        failing.setattr(counter, "processed", lambda: spark.read.parquet(f"{tmp_path}/processed"))
        with pytest.raises(Exception, match="no-such-scheme"):
            counter.run(dump)
    assert [tuple(r) for r in counter.totals().collect()] == [("#uno", 5)]
    assert counter.run(dump) == 2 and counter.run(dump) == 0
    assert [tuple(r) for r in counter.totals().collect()] == [("#uno", 7)]


def test_sentiment_quantiles_rank_bound(spark, sf001):
    values = sorted(r.sentiment for r in sentiment.hashtag_sentiment(spark, sf001).collect())
    for r in approx.approx_sentiment_quantiles(spark, sf001).collect():
        target = math.ceil(r.p * len(values))
        ranks = [i + 1 for i, x in enumerate(values) if x == r.sentiment]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
