"""Structured Streaming jobs over tweet dump lines as they land.

Each job reads the dump as a file stream, applies the same column rules as the
batch jobs, and writes through ``foreachBatch`` into folders keyed by the
micro-batch id. A replayed micro-batch (after a crash between writing and
committing its offsets) overwrites its own folder, so together with the
query checkpoint every input row lands exactly once. Restarting a job with
the same checkpoint and output folders resumes where it stopped.

- cleaning and quarantine append per-batch rows;
- running counts and sentiment keep their totals in Spark's state store
  (``update`` mode) and upsert the changed keys into a ``LatestValueTable``;
- the published top N is recomputed from the previous top N and the keys
  that changed: counts only grow, so no other key can enter it;
- hourly counts are stateless per-batch deltas summed on read, so a row that
  lands days late still updates its own hour and no state is kept per hour.

The ``(spark, base_dir)`` functions run a job over everything available
(``availableNow``) and return the sink's content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.operators import sentiment as S
from tagpulse.plans import common
from tagpulse.plans.common import OCCURRENCES_CTE
from tagpulse.session import work_path
from tagpulse.sinks.tables import LatestValueTable, path_exists
from tagpulse.sources import tables

TWEET_LINES_SCHEMA = "line_id bigint, dump_file string, landed_at timestamp_ntz, value string"


def tweet_line_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tweet-line Parquet files of ``base_dir``, or folders of part files, as they appear."""
    r = spark.readStream.schema(TWEET_LINES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(os.path.join(base_dir, f"{tables.TWEET_LINES}*.parquet"))


def hour_start(ts):
    """The wall-clock hour of a zone-less timestamp, as a zone-less timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


def _start(df: DataFrame, fn, checkpoint: str, output_mode: str = "append", available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# --- cleaning and quarantine ------------------------------------------------


def start_clean_stream(stream: DataFrame, out_path: str, checkpoint: str, lang: str = "es",
                       available_now: bool = True) -> StreamingQuery:
    """Append cleaned ``<TAB>text`` lines (``text/``) and their rows (``rows/``) per micro-batch."""
    cleaned = parsing.clean_tweets(stream, lang=lang, keep=("line_id",))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(F.concat(F.lit("\t"), "text").alias("value")).write.mode("overwrite").text(
            _batch_dir(os.path.join(out_path, "text"), batch_id)
        )
        batch.write.mode("overwrite").parquet(_batch_dir(os.path.join(out_path, "rows"), batch_id))
        batch.unpersist()

    return _start(cleaned, write, checkpoint, available_now=available_now)


def stream_clean_tweets(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Clean the dump as a stream; returns the cleaned rows written (line_id, text)."""
    root = root or work_path(spark, "stream-clean")
    start_clean_stream(tweet_line_stream(spark, base_dir), os.path.join(root, "out"),
                       os.path.join(root, "checkpoint")).awaitTermination()
    return _read_or_empty(spark, os.path.join(root, "out", "rows"), "line_id bigint, text string").select(
        "line_id", "text"
    )


def start_quarantine_stream(stream: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append quarantined rows (line_id, dump_file, reason) per micro-batch."""
    bad = parsing.quarantine_malformed(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out_path, batch_id))

    return _start(bad, write, checkpoint, available_now=available_now)


def stream_quarantine_malformed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine malformed lines as a stream; returns the quarantined rows written."""
    root = root or work_path(spark, "stream-quarantine")
    start_quarantine_stream(tweet_line_stream(spark, base_dir), os.path.join(root, "out"),
                            os.path.join(root, "checkpoint")).awaitTermination()
    return _read_or_empty(spark, os.path.join(root, "out"), "line_id bigint, dump_file string, reason string").select(
        "line_id", "dump_file", "reason"
    )


# --- running counts, sentiment and top N -------------------------------------


def running_counts(stream: DataFrame, lang: str = "es") -> DataFrame:
    """Streaming hashtag counts over the cleaned tweets (stateful aggregation)."""
    return H.count_hashtags(H.hashtags_of(parsing.clean_tweets(stream, lang=lang, keep=())))


def start_counts_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                        top_path: str | None = None, n: int = 20, available_now: bool = True) -> StreamingQuery:
    """Upsert changed counts into a keyed table; optionally republish the top ``n``."""
    table = LatestValueTable(spark, table_path, ["hashtag"], ["n"])
    H.check_n(n)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        table.upsert(changed, batch_id)
        if top_path is not None:
            prev = latest_published(spark, top_path, before=batch_id)
            merged = changed.select("hashtag", "n")
            if prev is not None:
                # The published list holds at most n rows.
                prev_rows = spark.createDataFrame(prev.collect(), "hashtag string, n bigint")
                merged = merged.unionByName(prev_rows).groupBy("hashtag").agg(F.max("n").alias("n"))
            # Two folders take turns, so the list before this batch stays until this one is written.
            top = H.top_n(merged, n).coalesce(1).withColumn("batch_id", F.lit(int(batch_id)))
            top.write.mode("overwrite").parquet(os.path.join(top_path, f"turn={batch_id % 2}"))
        changed.unpersist()

    return _start(running_counts(stream), write, checkpoint, "update", available_now)


def latest_published(spark: SparkSession, top_path: str, before: int | None = None) -> DataFrame | None:
    """The most recently published top list (before batch ``before``), or None."""
    if not path_exists(spark, top_path):
        return None
    versions = spark.read.parquet(top_path)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).select("hashtag", "n")


def stream_trending_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running hashtag counts as a stream; returns the counts table after the last batch."""
    root = root or work_path(spark, "stream-counts")
    table = os.path.join(root, "counts")
    start_counts_stream(spark, tweet_line_stream(spark, base_dir), table,
                        os.path.join(root, "checkpoint")).awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "hashtag string, n bigint")
    return LatestValueTable(spark, table, ["hashtag"], ["n"]).current()


def stream_top_n_hashtags(spark: SparkSession, base_dir: str, n: int = 20, root: str | None = None) -> DataFrame:
    """The top ``n`` hashtags maintained over the stream; returns the last published list, ordered."""
    root = root or work_path(spark, "stream-top")
    top_path = os.path.join(root, "top")
    start_counts_stream(spark, tweet_line_stream(spark, base_dir), os.path.join(root, "counts"),
                        os.path.join(root, "checkpoint"), top_path=top_path, n=n).awaitTermination()
    top = latest_published(spark, top_path)
    if top is None:
        return spark.createDataFrame([], "hashtag string, n bigint")
    return H.top_n(top, n)


def start_sentiment_stream(spark: SparkSession, stream: DataFrame, scorer: S.WordScorer, table_path: str,
                           checkpoint: str, lang: str = "es", available_now: bool = True) -> StreamingQuery:
    """Upsert changed per-token sentiment sums into a keyed table per micro-batch."""
    cleaned = parsing.clean_tweets(stream, lang=lang, keep=())
    sums = S.hashtag_sentiment(cleaned, scorer)
    table = LatestValueTable(spark, table_path, ["hashtag"], ["sentiment"])
    return _start(sums, lambda b, i: table.upsert(b, i), checkpoint, "update", available_now)


def stream_hashtag_sentiment(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running hashtag sentiment as a stream, the word lists a fixed side input."""
    root = root or work_path(spark, "stream-sentiment")
    table = os.path.join(root, "sentiment")
    start_sentiment_stream(spark, tweet_line_stream(spark, base_dir), common.word_scorer(spark, base_dir), table,
                           os.path.join(root, "checkpoint")).awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "hashtag string, sentiment double")
    return LatestValueTable(spark, table, ["hashtag"], ["sentiment"]).current()


# --- hourly counts with late rows --------------------------------------------


def start_hourly_stream(stream: DataFrame, deltas_path: str, checkpoint: str, lang: str = "es",
                        available_now: bool = True) -> StreamingQuery:
    """Write per-batch (hour, hashtag) count deltas; late rows add to their own hour."""
    cleaned = parsing.clean_tweets(stream, lang=lang, keep=("landed_at",)).where(F.col("landed_at").isNotNull())
    occ = H.hashtags_of(cleaned, keep=("landed_at",)).select(
        hour_start(F.col("landed_at")).alias("window_start"), "hashtag"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        H.count_hashtags(batch, by=("window_start",)).write.mode("overwrite").parquet(
            _batch_dir(deltas_path, batch_id)
        )

    return _start(occ, write, checkpoint, available_now=available_now)


def hourly_totals(spark: SparkSession, deltas_path: str) -> DataFrame:
    d = _read_or_empty(spark, deltas_path, "window_start timestamp_ntz, hashtag string, n bigint")
    return d.groupBy("window_start", "hashtag").agg(F.sum("n").cast("bigint").alias("n"))


def stream_hourly_trending(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hashtag counts per landing hour over the stream: window_start, hashtag, n."""
    root = root or work_path(spark, "stream-hourly")
    deltas = os.path.join(root, "deltas")
    start_hourly_stream(tweet_line_stream(spark, base_dir), deltas, os.path.join(root, "checkpoint")).awaitTermination()
    return hourly_totals(spark, deltas)


STREAM_HOURLY_TRENDING_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT date_trunc('hour', landed_at) AS window_start, hashtag, count(*) AS n
FROM occurrences WHERE landed_at IS NOT NULL GROUP BY 1, 2
"""
