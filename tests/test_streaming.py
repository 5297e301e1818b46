"""Streaming jobs over several micro-batches, with a stop and a restart in between."""

import os

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from tagpulse.plans import cleaning, common, sentiment, trends
from tagpulse.streaming import jobs as streams


@pytest.fixture(scope="module")
def split_dump(sf001, tmp_path_factory):
    """The sf0.01 tweet lines cut into six Parquet files, landed in two rounds."""
    src = pq.read_table(os.path.join(sf001, "tweet_lines.parquet"))
    step = (src.num_rows + 5) // 6
    parts = [src.slice(i * step, step) for i in range(6)]
    landing = tmp_path_factory.mktemp("landing")
    return landing, parts


def _land(landing, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(landing, f"tweet_lines_{i:02d}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def test_restart_resumes_without_loss_or_double_count(spark, sf001, split_dump, tmp_path):
    landing, parts = split_dump
    root = str(tmp_path)
    ck = os.path.join(root, "checkpoint")
    table, top = os.path.join(root, "counts"), os.path.join(root, "top")
    clean_out, clean_ck = os.path.join(root, "clean"), os.path.join(root, "clean_ck")
    hourly, hourly_ck = os.path.join(root, "hourly"), os.path.join(root, "hourly_ck")
    sent, sent_ck = os.path.join(root, "sent"), os.path.join(root, "sent_ck")
    scorer = common.word_scorer(spark, sf001)

    def run_all():
        src = streams.tweet_line_stream(spark, str(landing), max_files_per_trigger=1)
        streams.start_counts_stream(spark, src, table, ck, top_path=top, n=20).awaitTermination()
        streams.start_clean_stream(streams.tweet_line_stream(spark, str(landing), 1), clean_out, clean_ck).awaitTermination()
        streams.start_hourly_stream(streams.tweet_line_stream(spark, str(landing), 1), hourly, hourly_ck).awaitTermination()
        streams.start_sentiment_stream(spark, streams.tweet_line_stream(spark, str(landing), 1), scorer, sent,
                                       sent_ck).awaitTermination()

    _land(landing, parts, 3)
    run_all()  # first run stops after three files
    _land(landing, parts, 6)
    run_all()  # the restart picks up the remaining files only

    counts = streams.LatestValueTable(spark, table, ["hashtag"], ["n"]).current()
    assert_same(counts, sf001, trends.TRENDING_TOPICS_SQL)
    assert_same(streams.latest_published(spark, top).orderBy("n", "hashtag", ascending=[False, True]), sf001,
                trends.TOP_N_HASHTAGS_SQL, ordered=True)
    rows = spark.read.parquet(os.path.join(clean_out, "rows")).select("line_id", "text")
    assert_same(rows, sf001, cleaning.CLEAN_TWEETS_SQL)
    assert spark.read.text(os.path.join(clean_out, "text")).count() == rows.count()
    assert_same(streams.hourly_totals(spark, hourly), sf001, streams.STREAM_HOURLY_TRENDING_SQL)
    scores = streams.LatestValueTable(spark, sent, ["hashtag"], ["sentiment"]).current()
    assert_same(scores, sf001, sentiment.HASHTAG_SENTIMENT_SQL, tol=1e-12)
    batches = spark.read.parquet(table).select("batch_id").distinct().count()
    assert batches == 6


@pytest.mark.parametrize("job, sql, tol", [
    (streams.stream_clean_tweets, cleaning.CLEAN_TWEETS_SQL, 0),
    (streams.stream_quarantine_malformed, cleaning.QUARANTINE_MALFORMED_LINES_SQL, 0),
    (streams.stream_trending_counts, trends.TRENDING_TOPICS_SQL, 0),
    (streams.stream_top_n_hashtags, trends.TOP_N_HASHTAGS_SQL, 0),
    (streams.stream_hashtag_sentiment, sentiment.HASHTAG_SENTIMENT_SQL, 1e-12),
    (streams.stream_hourly_trending, streams.STREAM_HOURLY_TRENDING_SQL, 0),
])
def test_table_stored_as_a_folder_is_read_whole(spark, sf0001, tmp_path, job, sql, tol):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    read("tweet_lines").repartition(3).write.parquet(str(tmp_path / "tweet_lines.parquet"))
    read("word_lines").write.parquet(str(tmp_path / "word_lines.parquet"))
    assert_same(job(spark, str(tmp_path)), sf0001, sql, tol=tol)
