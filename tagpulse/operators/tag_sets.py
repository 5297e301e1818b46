"""Whole sets of hashtags that many tweets use together.

Only complete sets are found: those that no further hashtag joins without losing tweets.
There are far fewer of them than of all frequent sets, whose number doubles with each
hashtag of a tweet that is repeated often.

Hashtags are ordered so that the most used ones come last. A set is looked for in the
group of its first hashtag, which sees only the hashtags after it. The group of a very
common hashtag therefore knows few others, and its tweets collapse into few different
rows before they are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.session import checkpointed

# Hashtags that are ordered by their use; each other one is in less than this share of all uses.
COMMON = 200


def frequent_sets(tag_lists: DataFrame, min_tweets: int = 5, tags_col: str = "tags") -> DataFrame:
    """``hashtags, tweets``: complete sets of two or more hashtags that at least ``min_tweets`` rows contain."""
    if min_tweets < 1:
        raise ValueError(f"min_tweets must be at least 1, got {min_tweets}")
    lists = tag_lists.select(F.array_sort(F.array_distinct(tags_col)).alias("tags")).where(F.size("tags") > 1)
    lists = checkpointed(lists.groupBy("tags").agg(F.count(F.lit(1)).alias("tweets")))
    uses = lists.select(F.explode("tags").alias("tag"), "tweets").groupBy("tag").agg(F.sum("tweets").alias("uses"))
    common = [r["tag"] for r in uses.orderBy(F.desc("uses"), "tag").limit(COMMON).collect()][::-1]
    # Position 0, before all common ones, is that of the others.
    place = lambda tag: F.array_position(F.array(*map(F.lit, common)).cast("array<string>"), tag)

    def ordered(tags: Column | str) -> Column:
        placed = F.array_sort(F.transform(tags, lambda t: F.struct(place(t).alias("place"), t.alias("tag"))))
        return F.transform(placed, lambda p: p["tag"])

    first = lists.select(ordered("tags").alias("tags"), "tweets").select("tags", "tweets", F.posexplode("tags").alias("at", "first"))
    rest = first.select("first", F.slice("tags", F.col("at") + 2, F.size("tags")).alias("rest"), "tweets").where(F.size("rest") > 0)
    groups = rest.groupBy("first", "rest").agg(F.sum("tweets").alias("tweets")).groupBy("first")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        tag = group["first"].iloc[0]
        found = complete_sets([(frozenset(r) | {tag}, n) for r, n in zip(group["rest"], group["tweets"])], min_tweets)
        return pd.DataFrame([(list(tags), n) for tags, n in found], columns=["tags", "tweets"])

    found = groups.applyInPandas(search, "tags array<string>, tweets long").select(ordered("tags").alias("tags"), "tweets")
    # A set that lacks only hashtags before its own first one is the end of the complete set with as many tweets.
    ends = F.transform(F.sequence(F.lit(1), F.size("tags") - 1), lambda i: F.struct(
        F.slice("tags", i, F.size("tags")).alias("tags"), (i == 1).alias("whole")
    ))
    sets = found.select(F.explode(ends).alias("end"), "tweets").groupBy("end.tags", "tweets").agg(F.min("end.whole").alias("complete"))
    return sets.where("complete").select(F.array_sort("tags").alias("hashtags"), "tweets")


def complete_sets(rows: list[tuple[frozenset[str], int]], least: int) -> Iterator[tuple[frozenset[str], int]]:
    """The complete sets of two or more tags in at least ``least`` of the weighted rows, each once.

    A set grows by one tag and then by all that its rows share. It is kept only if the
    shared ones come after the added tag, as it is reached from another set otherwise.
    """
    waiting = [(rows, "")] if sum(n for _, n in rows) >= least else []
    while waiting:
        rows, added = waiting.pop()
        shared = frozenset.intersection(*(tags for tags, _ in rows))
        if len(shared) > 1:
            yield shared, sum(n for _, n in rows)
        uses = Counter()
        for tags, n in rows:
            for tag in tags - shared:
                uses[tag] += n
        for tag, n in uses.items():
            if n >= least and tag > added:
                fewer = [row for row in rows if tag in row[0]]
                if all(t >= tag for t in frozenset.intersection(*(tags for tags, _ in fewer)) - shared):
                    waiting.append((fewer, tag))
