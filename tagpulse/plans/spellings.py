"""Jobs on how hashtags are written: misspelt ones and ones glued from several words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import compounds, spellings
from tagpulse.plans import common
from tagpulse.plans.trends import trending_topics
from tagpulse.session import stored, work_path
from tagpulse.sinks.tables import replaced_table


def trending_merged_spellings(spark: SparkSession, base_dir: str, ratio: float = 10, out_path: str | None = None) -> DataFrame:
    """Trending hashtags with misspelt variants counted under the spelling that most people use.

    Writes which hashtag was merged into which as a table, replacing an earlier one.
    """
    counts = stored(trending_topics(spark, base_dir), "counts")
    merged = replaced_table(spellings.misspellings(counts, ratio), out_path or work_path(spark, "misspellings"))
    return spellings.merged_counts(counts, merged)


def hashtag_word_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``hashtag, words, polarity``: each hashtag split into words, with the sum of their word-list weights.

    Known words are the plain a-z tokens of the cleaned tweets. Digits and signs only
    separate a hashtag's runs of letters.
    """
    tokens = common.cleaned(spark, base_dir, keep=()).select(F.explode(T.word_tokens(T.tokenize("text"))).alias("word"))
    words = tokens.where(F.col("word").rlike("^[a-z]+\\z")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    tags = stored(trending_topics(spark, base_dir).select("hashtag", F.regexp_extract_all("hashtag", F.lit("([a-z]+)"), 1).alias("runs")), "tags")
    placed = tags.select("hashtag", F.posexplode_outer("runs").alias("place", "run"))
    split = compounds.split_runs(placed.select("run").where("run IS NOT NULL"), words)
    parts = F.sort_array(F.collect_list(F.when(F.col("words").isNotNull(), F.struct("place", "words"))))
    joined = placed.join(split, "run", "left").groupBy("hashtag").agg(F.flatten(F.transform(parts, lambda p: p["words"])).alias("words"))
    return common.word_scorer(spark, base_dir).score(joined, "words").select("hashtag", "words", F.col("polarity").cast("int"))
