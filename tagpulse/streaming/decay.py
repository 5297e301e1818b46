"""Live trending scores in which old uses fade.

Uses are summed by hashtag and landing day, each weighed as of the day's end. This is
an ordinary windowed aggregation: partial sums come before the shuffle, so a hashtag
with a third of all rows costs its task no more than any other. The watermark trails
the newest row by the days that count as recent. Days behind it leave the state store,
and with the last of its days a hashtag leaves it too, whether or not it ever returns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.times import seconds_between, since_epoch
from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.session import work_path
from tagpulse.sinks.tables import LatestValueTable, path_exists
from tagpulse.streaming.jobs import tweet_line_stream

KEYS, VALUES = ["day_end", "hashtag"], ["score", "last_at", "last_seen"]


def _faded(until: Column, at: Column, half_life_hours: float) -> Column:
    return F.pow(F.lit(0.5), seconds_between(at, until).cast("double") / (3600 * half_life_hours))


def start_decay_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str, half_life_hours: float = 24,
                       keep_days: int = 7, lang: str = "es", available_now: bool = True) -> StreamingQuery:
    """Upsert the faded uses of each hashtag and day into a keyed table; a restart resumes from ``checkpoint``."""
    table = LatestValueTable(spark, table_path, KEYS, VALUES)
    cleaned = parsing.clean_tweets(stream, lang=lang, keep=("landed_at",)).where("landed_at IS NOT NULL")
    # Watermarks need a timestamp with a zone, so the landing time is also read as UTC.
    landed = F.timestamp_micros((since_epoch("landed_at") * 1_000_000).cast("bigint"))
    uses = H.hashtags_of(cleaned, keep=("landed_at",)).withColumn("at", landed).withWatermark("at", f"{keep_days} days")
    by_day = uses.withColumn("day", F.window("at", "1 day")).groupBy("day", "hashtag").agg(
        F.sum(_faded(F.col("day.end"), F.col("at"), half_life_hours)).alias("score"),
        F.max("at").alias("last_at"), F.max("landed_at").alias("last_seen"),
    )
    changed = by_day.select(F.col("day.end").alias("day_end"), "hashtag", *VALUES)
    w = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.upsert)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def decayed_scores(spark: SparkSession, table_path: str, half_life_hours: float = 24, keep_days: int = 7) -> DataFrame:
    """``hashtag, score, last_seen`` as of the newest use, for hashtags used in the last ``keep_days`` days."""
    days = LatestValueTable(spark, table_path, KEYS, VALUES).current()
    newest = days.agg(F.max("last_at").alias("newest"))
    scores = days.crossJoin(F.broadcast(newest)).groupBy("hashtag").agg(
        F.sum(F.col("score") * _faded(F.col("newest"), F.col("day_end"), half_life_hours)).alias("score"),
        F.max("last_seen").alias("last_seen"), F.min(seconds_between(F.col("last_at"), F.col("newest"))).alias("idle"),
    )
    return scores.where(F.col("idle") <= 86_400 * keep_days).drop("idle")


def stream_decayed_trending(spark: SparkSession, base_dir: str, half_life_hours: float = 24, keep_days: int = 7,
                            root: str | None = None) -> DataFrame:
    """Trending scores over the stream, in which a use counts half as much every ``half_life_hours``."""
    root = root or work_path(spark, "stream-decay")
    table = os.path.join(root, "days")
    start_decay_stream(spark, tweet_line_stream(spark, base_dir), table, os.path.join(root, "checkpoint"), half_life_hours, keep_days).awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], "hashtag string, score double, last_seen timestamp_ntz")
    return decayed_scores(spark, table, half_life_hours, keep_days)
