"""Misspelt hashtags and the spelling that most people use.

Two spellings that differ by one character have a form in common: the longer one
without a character is the shorter one, or both are equal without the character at
one place. Joining on these forms finds all pairs. A form leads to few spellings, one
for each character that can fill its gap, so no key is hot however popular a hashtag is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.graph import followed_steps

LEAST_LENGTH = 5


def _without_one(tag: Column) -> Column:
    """``form, place`` of a string without each of its characters in turn, digits excepted."""
    places = F.filter(F.sequence(F.lit(1), F.length(tag)), lambda i: ~F.substring(tag, i, 1).rlike("[0-9]"))
    cut = lambda i: F.concat(tag.substr(F.lit(1), i - 1), tag.substr(i + 1, F.length(tag)))
    return F.transform(places, lambda i: F.struct(cut(i).alias("form"), i.alias("place")))


def misspellings(counts: DataFrame, ratio: float = 10) -> DataFrame:
    """``hashtag, merged_into``: misspelt hashtags and the spelling that each stands for.

    ``counts`` has distinct ``hashtag`` and ``n``. One character inserted, deleted or
    replaced, but no digit, turns a misspelling into a hashtag that is at least
    ``ratio`` times as frequent. Both have at least five characters after their ``#``s.
    The most frequent such hashtag counts, ties going to the smaller one, and if it is
    misspelt itself, the one that it stands for.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio}")
    long = counts.where(F.length(F.regexp_replace("hashtag", "^#+", "")) >= LEAST_LENGTH).select("hashtag", "n")
    cut = long.select("hashtag", "n", F.explode(_without_one(F.col("hashtag"))).alias("cut")).select("hashtag", "n", "cut.*")
    other = [F.col("hashtag").alias("other"), F.col("n").alias("other_n")]
    longer = cut.join(long.select(*other), F.col("form") == F.col("other")).select("hashtag", "n", "other", "other_n")
    shorter = longer.select(F.col("other").alias("hashtag"), F.col("other_n").alias("n"), *other)
    replaced = cut.join(cut.select("form", "place", *other), ["form", "place"]).select("hashtag", "n", "other", "other_n")
    frequent = longer.unionByName(shorter).unionByName(replaced).where(F.col("other_n") >= ratio * F.col("n"))
    best = frequent.groupBy("hashtag").agg(F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    steps = best.select(F.col("hashtag").alias("node"), F.col("best.other").alias("last"))
    return followed_steps(steps).select(F.col("node").alias("hashtag"), F.col("last").alias("merged_into"))


def merged_counts(counts: DataFrame, merged: DataFrame) -> DataFrame:
    """``hashtag, n, own_n, spellings``: the counts with misspellings added to what they stand for."""
    target = F.coalesce("merged_into", "hashtag")
    own = F.when(F.col("merged_into").isNull(), F.col("n"))
    return counts.join(merged, "hashtag", "left").groupBy(target.alias("hashtag")).agg(
        F.sum("n").alias("n"), F.max(own).alias("own_n"), F.count(F.lit(1)).alias("spellings")
    )
