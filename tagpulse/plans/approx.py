"""Approximate jobs: distinct hashtags, heavy hitters, quantiles and sampling.

Each trades exactness for bounded memory and a single pass, and states the
error it keeps to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import approx as A
from tagpulse.operators import hashtags as H
from tagpulse.plans import common

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10,000 of the group size


def approx_distinct_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct hashtags in the cleaned tweets (HLL sketch)."""
    occ = H.hashtags_of(common.cleaned(spark, base_dir, keep=()))
    return occ.agg(A.approx_distinct("hashtag").cast("bigint").alias("distinct_hashtags"))


def approx_distinct_hashtags_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hashtags per declared language; sketches merge per task first."""
    p = common.parsed(spark, base_dir, keep=()).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    occ = H.hashtags_of(p.withColumn("text", F.lower("text")), keep=("lang",))
    return occ.groupBy("lang").agg(A.approx_distinct("hashtag").cast("bigint").alias("distinct_hashtags"))


def approx_top_n_hashtags(spark: SparkSession, base_dir: str, n: int = 20, eps: float = 0.001) -> DataFrame:
    """The ``n`` most used hashtags from a frequent-items sketch; each count within ``eps`` of all tags."""
    H.check_n(n)
    occ = H.hashtags_of(common.cleaned(spark, base_dir, keep=()))
    return H.top_n(A.frequent_values(occ, "hashtag", max(n, 1), eps), n, value="n_est")


def approx_tweet_length_quantiles(spark: SparkSession, base_dir: str,
                                  probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per declared language and p: an approximate p-quantile of text length."""
    p = common.parsed(spark, base_dir, keep=()).where(F.col("text").isNotNull())
    q = p.groupBy("lang").agg(
        F.percentile_approx(F.length("text"), list(probabilities), QUANTILE_ACCURACY).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in probabilities]).alias("p"), F.col("q").alias("length"))
    return q.select("lang", F.inline(pairs)).select("lang", F.col("p").cast("double"), F.col("length").cast("int"))


def approx_sentiment_quantiles(spark: SparkSession, base_dir: str,
                               probabilities: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of the hashtag sentiment scores."""
    from tagpulse.plans.sentiment import hashtag_sentiment

    s = hashtag_sentiment(spark, base_dir)
    q = s.agg(F.percentile_approx("sentiment", list(probabilities), QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in probabilities]).alias("p"), F.col("q").alias("sentiment"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("sentiment").cast("double"))


def sampled_trending_estimate(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                              seed: int = 42) -> DataFrame:
    """Hashtag counts estimated from a sample that keeps each cleaned tweet with probability ``fraction``.

    A hash of the line id and the seed decides, so the sample does not depend
    on how the scan is split. A tweet that repeats a tag many times can move
    that tag's estimate a lot.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    drawn = F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000))
    sample = common.cleaned(spark, base_dir).where(drawn < round(fraction * 1_000_000))
    counts = H.count_hashtags(H.hashtags_of(sample))
    return counts.select("hashtag", (F.col("n") / F.lit(fraction)).alias("n_est"))
