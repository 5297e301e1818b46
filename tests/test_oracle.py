"""Each job against independent DuckDB SQL over the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys (``odd``) when it is present.
"""

import os

import pytest

from conftest import data_root
from oracle import assert_same
from tagpulse.plans import cleaning, incremental, keywords, labels, pipeline, posts, sentiment, spread, stored, trends
from tagpulse.plans import graph
from tagpulse.streaming import jobs as streams

CASES = [
    (cleaning.clean_tweets, cleaning.CLEAN_TWEETS_SQL, 0.0),
    (cleaning.parse_raw_lines, cleaning.PARSE_RAW_LINES_SQL, 0.0),
    (cleaning.quarantine_malformed_lines, cleaning.QUARANTINE_MALFORMED_LINES_SQL, 0.0),
    (cleaning.dedupe_replayed_lines, cleaning.DEDUPE_REPLAYED_LINES_SQL, 0.0),
    (cleaning.language_breakdown, cleaning.LANGUAGE_BREAKDOWN_SQL, 0.0),
    (cleaning.tweet_length_by_language, cleaning.TWEET_LENGTH_BY_LANGUAGE_SQL, 1e-9),
    (cleaning.duplicate_cleaned_texts, cleaning.DUPLICATE_CLEANED_TEXTS_SQL, 0.0),
    (cleaning.raw_case_variants, cleaning.RAW_CASE_VARIANTS_SQL, 0.0),
    (trends.trending_topics, trends.TRENDING_TOPICS_SQL, 0.0),
    (trends.trending_topics_uncleaned, trends.TRENDING_TOPICS_UNCLEANED_SQL, 0.0),
    (trends.trending_topics_english, trends.TRENDING_TOPICS_ENGLISH_SQL, 0.0),
    (trends.extract_hashtag_occurrences, trends.EXTRACT_HASHTAG_OCCURRENCES_SQL, 0.0),
    (trends.alpha_bucket_counts, trends.ALPHA_BUCKET_COUNTS_SQL, 0.0),
    (trends.modulo_bucket_counts, trends.MODULO_BUCKET_COUNTS_SQL, 0.0),
    (trends.bucketed_count_export, trends.BUCKETED_COUNT_EXPORT_SQL, 0.0),
    (trends.tags_per_tweet_histogram, trends.TAGS_PER_TWEET_HISTOGRAM_SQL, 0.0),
    (trends.trending_by_language, trends.TRENDING_BY_LANGUAGE_SQL, 0.0),
    (trends.trending_distinct_texts, trends.TRENDING_DISTINCT_TEXTS_SQL, 0.0),
    (trends.hashtag_first_last_seen, trends.HASHTAG_FIRST_LAST_SEEN_SQL, 0.0),
    (trends.counts_by_dump_file, trends.COUNTS_BY_DUMP_FILE_SQL, 0.0),
    (stored.consolidate_count_files, stored.CONSOLIDATE_COUNT_FILES_SQL, 0.0),
    (stored.validate_count_lines, stored.VALIDATE_COUNT_LINES_SQL, 0.0),
    (stored.trending_from_cleaned_files, stored.TRENDING_FROM_CLEANED_FILES_SQL, 0.0),
    (stored.sentiment_from_cleaned_files, stored.SENTIMENT_FROM_CLEANED_FILES_SQL, 1e-12),
    (sentiment.load_word_lists, sentiment.LOAD_WORD_LISTS_SQL, 0.0),
    (sentiment.hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL, 1e-12),
    (sentiment.tweet_polarity, sentiment.TWEET_POLARITY_SQL, 0.0),
    (sentiment.hashtag_observations, sentiment.HASHTAG_OBSERVATIONS_SQL, 0.0),
    (sentiment.word_list_token_hits, sentiment.WORD_LIST_TOKEN_HITS_SQL, 0.0),
    (sentiment.word_list_hits, sentiment.WORD_LIST_HITS_SQL, 0.0),
    (sentiment.word_list_coverage, sentiment.WORD_LIST_COVERAGE_SQL, 0.0),
    (sentiment.hashtag_sentiment_summary, sentiment.HASHTAG_SENTIMENT_SUMMARY_SQL, 1e-12),
    (sentiment.hashtag_token_variants, sentiment.HASHTAG_TOKEN_VARIANTS_SQL, 0.0),
    (sentiment.hashtag_sentiment_by_day, sentiment.HASHTAG_SENTIMENT_BY_DAY_SQL, 1e-12),
    (pipeline.compressed_cleaned_roundtrip, pipeline.COMPRESSED_CLEANED_ROUNDTRIP_SQL, 0.0),
    (pipeline.sequencefile_intermediates, trends.TRENDING_TOPICS_SQL, 0.0),
    (labels.label_consensus, labels.LABEL_CONSENSUS_SQL, 1e-12),
    (labels.annotator_agreement, labels.ANNOTATOR_AGREEMENT_SQL, 1e-12),
    (graph.hashtag_cooccurrence, graph.HASHTAG_COOCCURRENCE_SQL, 0.0),
    (incremental.merge_hashtag_counts, incremental.MERGE_HASHTAG_COUNTS_SQL, 0.0),
    (incremental.merge_sentiment_increment, incremental.MERGE_SENTIMENT_INCREMENT_SQL, 1e-12),
    (incremental.incremental_counts_new_dump_files, trends.TRENDING_TOPICS_SQL, 0.0),
    (cleaning.dump_file_audit, cleaning.DUMP_FILE_AUDIT_SQL, 0.0),
    (trends.daily_trending, trends.DAILY_TRENDING_SQL, 0.0),
    (trends.rising_hashtags, trends.RISING_HASHTAGS_SQL, 0.0),
    (trends.top_n_per_language, trends.TOP_N_PER_LANGUAGE_SQL, 0.0),
    (trends.top_n_per_bucket, trends.TOP_N_PER_BUCKET_SQL, 0.0),
    (trends.hashtag_language_share, trends.HASHTAG_LANGUAGE_SHARE_SQL, 1e-12),
    (sentiment.unmatched_frequent_words, sentiment.UNMATCHED_FREQUENT_WORDS_SQL, 0.0),
    (sentiment.sentiment_extremes, sentiment.SENTIMENT_EXTREMES_SQL, 1e-12),
    (sentiment.validate_word_lists, sentiment.VALIDATE_WORD_LISTS_SQL, 0.0),
    (trends.hashtag_reach, trends.HASHTAG_REACH_SQL, 0.0),
    (trends.trending_episodes, trends.TRENDING_EPISODES_SQL, 0.0),
    (posts.dump_file_lateness, posts.DUMP_FILE_LATENESS_SQL, 0.0),
    (posts.post_table, posts.POST_TABLE_SQL, 0.0),
    (spread.retweet_cascades, spread.RETWEET_CASCADES_SQL, 0.0),
    (keywords.trend_keywords, keywords.TREND_KEYWORDS_SQL, 1e-9),
    (stored.reconcile_stored_counts, stored.RECONCILE_STORED_COUNTS_SQL, 0.0),
    (sentiment.hashtag_sentiment_window, sentiment.HASHTAG_SENTIMENT_WINDOW_SQL, 1e-12),
    (sentiment.tweet_tokens, sentiment.TWEET_TOKENS_SQL, 0.0),
    (labels.word_label_log_odds, labels.WORD_LABEL_LOG_ODDS_SQL, 1e-12),
    (labels.word_list_label_agreement, labels.WORD_LIST_LABEL_AGREEMENT_SQL, 0.0),
    (labels.word_list_candidates, labels.WORD_LIST_CANDIDATES_SQL, 1e-12),
    (labels.word_list_extension_trial, labels.WORD_LIST_EXTENSION_TRIAL_SQL, 0.0),
    (streams.stream_clean_tweets, cleaning.CLEAN_TWEETS_SQL, 0.0),
    (streams.stream_trending_counts, trends.TRENDING_TOPICS_SQL, 0.0),
    (streams.stream_hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL, 1e-12),
    (streams.stream_hourly_trending, streams.STREAM_HOURLY_TRENDING_SQL, 0.0),
    (streams.stream_quarantine_malformed, cleaning.QUARANTINE_MALFORMED_LINES_SQL, 0.0),
]

ORDERED = [
    (trends.top_n_hashtags, trends.TOP_N_HASHTAGS_SQL),
    (stored.top_n_from_count_files, stored.TOP_N_FROM_COUNT_FILES_SQL),
    (pipeline.full_hashtag_run, trends.TOP_N_HASHTAGS_SQL),
    (sentiment.top_hashtags_with_sentiment, sentiment.TOP_HASHTAGS_WITH_SENTIMENT_SQL),
    (streams.stream_top_n_hashtags, trends.TOP_N_HASHTAGS_SQL),
]


def _dirs():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("fn,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, fn, sql, tol):
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), base, sql, tol=tol)


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("fn,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_matches_sql(spark, folder, fn, sql):
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), base, sql, ordered=True)


def test_sorted_sentiment_is_in_byte_order(spark, sf001):
    rows = sentiment.sorted_sentiment_output(spark, sf001).collect()
    keys = [r["hashtag"].encode("utf-8") for r in rows]
    assert keys == sorted(keys) and rows
    assert_same(sentiment.sorted_sentiment_output(spark, sf001), sf001, sentiment.SORTED_SENTIMENT_OUTPUT_SQL,
                tol=1e-12, ordered=True)
