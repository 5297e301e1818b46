"""Laws that hold between jobs, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from tagpulse.operators import parsing
from tagpulse.operators import sentiment as S
from tagpulse.plans import cleaning, common, graph, sentiment, trends
from tagpulse.sources.word_lists import words_from_lines


def test_counts_sum_to_occurrences(spark, sf001):
    total = trends.trending_topics(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == trends.extract_hashtag_occurrences(spark, sf001).count() > 0


def test_each_tag_in_one_bucket(spark, sf001):
    b = trends.alpha_bucket_counts(spark, sf001)
    assert b.select("hashtag").distinct().count() == b.count()
    assert set(r.bucket for r in b.select("bucket").distinct().collect()) <= {0, 1, 2}


def test_swapping_disjoint_lists_negates_sentiment(spark, sf001):
    words = common.word_table(spark, sf001)
    pos = words.where("weight = 1").select(F.col("word").alias("value"))
    neg = words.where("weight = -1").select(F.col("word").alias("value"))
    cleaned = common.cleaned(spark, sf001, keep=())
    a = {r.hashtag: r.sentiment for r in S.hashtag_sentiment(cleaned, S.WordScorer(words_from_lines(pos, neg))).collect()}
    b = {r.hashtag: r.sentiment for r in S.hashtag_sentiment(cleaned, S.WordScorer(words_from_lines(neg, pos))).collect()}
    assert a and a.keys() == b.keys()
    assert all(abs(a[k] + b[k]) <= 1e-12 for k in a)


def test_repartitioning_changes_nothing(spark, sf001):
    raw = common.raw_lines(spark, sf001, "value")
    a = {tuple(r) for r in parsing.clean_tweets(raw, keep=()).groupBy("text").count().collect()}
    b = {tuple(r) for r in parsing.clean_tweets(raw.repartition(13), keep=()).groupBy("text").count().collect()}
    assert a == b


def test_observations_sum_to_sentiment(spark, sf001):
    obs = sentiment.hashtag_observations(spark, sf001)
    summed = {r.hashtag: r.s for r in obs.groupBy("hashtag").agg(F.sum(F.col("polarity") / F.col("tweet_length")).alias("s")).collect()}
    direct = {r.hashtag: r.sentiment for r in sentiment.hashtag_sentiment(spark, sf001).collect()}
    assert summed.keys() == direct.keys()
    assert all(abs(summed[k] - direct[k]) <= 1e-12 for k in direct)


def test_by_language_matches_spanish_trend(spark, sf001):
    es = {r.hashtag: r.n for r in trends.trending_by_language(spark, sf001).where("lang = 'es'").collect()}
    direct = {r.hashtag: r.n for r in trends.trending_topics(spark, sf001).collect()}
    assert es == direct


def test_audit_rows_sum_to_table(spark, sf001):
    total = cleaning.dump_file_audit(spark, sf001).agg(F.sum("rows")).first()[0]
    assert total == common.raw_lines(spark, sf001).count()


def test_distinct_texts_never_exceed_counts(spark, sf001):
    d = {r.hashtag: r.n for r in trends.trending_distinct_texts(spark, sf001).collect()}
    full = {r.hashtag: r.n for r in trends.trending_topics(spark, sf001).collect()}
    assert d and all(d[k] <= full[k] for k in d)


def test_components_share_labels(spark, sf0001):
    comp = graph.hashtag_cooccurrence_components(spark, sf0001)
    per = comp.groupBy("component").agg(F.count(F.lit(1)).alias("c"), F.min("size").alias("lo"),
                                         F.max("size").alias("hi"), F.min("hashtag").alias("m"))
    for r in per.collect():
        assert r.c == r.lo == r.hi and r.m == r.component
