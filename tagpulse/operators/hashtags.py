"""Hashtag occurrences, counts, rankings and export buckets.

Counting is one ``groupBy`` whose partial aggregation runs before the shuffle,
so a hot hashtag (one tag may carry a large share of all rows) is collapsed to
one row per map task before it moves. Global top N uses ``orderBy().limit()``,
which Spark plans as ``TakeOrderedAndProject``: each task keeps N rows. Per
group top N uses ``row_number() <= N``, which Spark pre-limits per task
(``WindowGroupLimit``) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions import text as T


def check_n(n: int, name: str = "N") -> int:
    if n < 0:
        raise ValueError(f"{name} must not be negative, got {n}")
    return n


def hashtag_occurrences(
    df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("line_id",),
    pattern: str = T.HASHTAG_PATTERN,
) -> DataFrame:
    """One row per hashtag occurrence: the ``keep`` columns, ``pos`` and ``hashtag``."""
    return df.select(*keep, F.posexplode(T.extract_hashtags(text_col, pattern)).alias("pos", "hashtag")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def hashtags_of(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (),
                pattern: str = T.HASHTAG_PATTERN) -> DataFrame:
    """Like ``hashtag_occurrences`` without the position column."""
    return df.select(*keep, F.explode(T.extract_hashtags(text_col, pattern)).alias("hashtag"))


def count_hashtags(occurrences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by`` columns, ``hashtag`` and ``n``, the number of occurrences."""
    return occurrences.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("n"))


def rank_order(value: str = "n", key: str = "hashtag", descending: bool = True) -> list[Column]:
    """Order by value (descending by default), then key ascending by code point."""
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, F.col(key).asc()]


def top_n(df: DataFrame, n: int, value: str = "n", key: str = "hashtag") -> DataFrame:
    """The ``n`` rows with the highest ``value``; ties go to the smaller key."""
    check_n(n)
    return df.orderBy(*rank_order(value, key)).limit(n)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str] | str,
    n: int,
    value: str = "n",
    key: str = "hashtag",
    descending: bool = True,
) -> DataFrame:
    """Per group, the ``n`` best rows with a gap-free ``rank`` from 1."""
    check_n(n)
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*rank_order(value, key, descending))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def with_rank(top: DataFrame, value: str = "n", key: str = "hashtag") -> DataFrame:
    """Number the rows of an already-limited top list from 1 (it has at most N rows)."""
    w = Window.orderBy(*rank_order(value, key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def with_bucket(counts: DataFrame, k: int = 3, kind: str = "export") -> DataFrame:
    """Add the export ``bucket``: ``alpha`` (3 ways), ``modulo`` (k ways) or ``export``."""
    if kind == "alpha":
        b = T.alpha_bucket("hashtag")
    elif kind == "modulo":
        b = T.modulo_bucket("hashtag", k)
    else:
        b = T.export_bucket("hashtag", k)
    return counts.withColumn("bucket", b)


def bucket_summary(bucketed: DataFrame) -> DataFrame:
    """Per non-empty bucket: number of hashtags and their total occurrences."""
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("tags"), F.sum("n").cast("bigint").alias("occurrences")
    )


def tags_per_text_histogram(df: DataFrame, text_col: str = "text") -> DataFrame:
    """How many texts have each number of hashtag occurrences."""
    return (
        df.select(F.size(T.extract_hashtags(text_col)).cast("int").alias("tags"))
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
