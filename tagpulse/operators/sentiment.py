"""Word-list scoring of tweets and hashtag sentiment.

A tweet's polarity is the number of its non-tag tokens equal to a positive
word minus those equal to a negative (and not positive) word. Each tag-token
occurrence adds ``polarity / length`` to its whole token, where the length is
the stored line's (text plus one tab).

The word lists are files of a few thousand entries that people maintain. They
become two hash sets inside the scoring expression (Spark's ``InSet``), so
scoring is a projection of each row, without a join or a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import text as T

def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class WordScorer:
    """The positive and negative words, as sets that score tokens."""

    def __init__(self, words: DataFrame):
        rows = words.select("word", "weight").collect()
        self._positive = _in_list([r["word"] for r in rows if r["weight"] > 0])
        self._negative = _in_list([r["word"] for r in rows if r["weight"] < 0])

    def score(self, df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        """Add ``positive``, ``negative`` and ``polarity`` from the non-tag tokens."""
        hits = lambda words: F.expr(f"size(filter(`{tokens_col}`, x -> x {words}))")
        return (
            df.withColumn("positive", hits(self._positive))
            .withColumn("negative", hits(self._negative))
            .withColumn("polarity", F.col("positive") - F.col("negative"))
        )

    def token_weights(self, tokens: DataFrame, token_col: str = "token") -> DataFrame:
        """Add ``weight`` (1, -1 or 0) to a frame of single tokens."""
        t = f"`{token_col}`"
        weight = f"CASE WHEN {t} {self._positive} THEN 1 WHEN {t} {self._negative} THEN -1 ELSE 0 END"
        return tokens.withColumn("weight", F.expr(weight))


def _in_list(words: list[str]) -> str:
    """SQL that tests a string against ``words``, built at once; entries like a tag never score."""
    plain = [w for w in words if not re.match(T.TAG_TOKEN_PATTERN, w)]
    return f"IN ({', '.join(map(sql_string, plain))})" if plain else "IN (NULL) IS TRUE"


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` (whitespace pieces) and ``tag_tokens`` (those starting like a tag)."""
    return df.withColumn("tokens", T.tokenize(text_col)).withColumn("tag_tokens", T.tag_tokens("tokens"))


def tweet_polarity(
    cleaned: DataFrame,
    scorer: WordScorer,
    text_col: str = "text",
    keep: Sequence[str] = ("line_id",),
    length: Column | None = None,
) -> DataFrame:
    """Per tweet: positive and negative hits, polarity, stored length and tag tokens.

    ``length`` defaults to the text's code points plus one, for the tab that
    starts each stored cleaned line.
    """
    scored = scorer.score(with_tokens(cleaned, text_col))
    length = T.stored_length(text_col) if length is None else length
    return scored.select(
        *keep,
        "positive",
        "negative",
        "polarity",
        length.cast("int").alias("tweet_length"),
        "tag_tokens",
    )


def hashtag_observations(polarity: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per tag-token occurrence with its tweet's polarity and length."""
    return polarity.select(*keep, F.explode("tag_tokens").alias("hashtag"), "polarity", "tweet_length")


def contribution() -> Column:
    return F.col("polarity").cast("double") / F.col("tweet_length").cast("double")


def sum_sentiment(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per hashtag token: the sum of ``polarity / tweet_length``; zero sums stay."""
    return observations.groupBy(*by, "hashtag").agg(F.sum(contribution()).alias("sentiment"))


def hashtag_sentiment(cleaned: DataFrame, scorer: WordScorer, text_col: str = "text",
                      length: Column | None = None) -> DataFrame:
    """Score every hashtag token of the cleaned tweets."""
    pol = tweet_polarity(cleaned, scorer, text_col, keep=(), length=length)
    return sum_sentiment(hashtag_observations(pol, keep=()))


def non_tag_tokens(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per non-tag token occurrence: the ``keep`` columns and ``token``."""
    return df.select(*keep, F.explode(T.word_tokens(T.tokenize(text_col))).alias("token"))


def sentiment_summary(observations: DataFrame) -> DataFrame:
    """Per hashtag token: tweets by polarity sign, summed sentiment and mean polarity."""
    p = F.col("polarity")
    return observations.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(p > 0, 1)).alias("positive"),
        F.count(F.when(p < 0, 1)).alias("negative"),
        F.count(F.when(p == 0, 1)).alias("neutral"),
        F.sum(contribution()).alias("sentiment"),
        F.avg(p.cast("double")).alias("mean_polarity"),
    )
