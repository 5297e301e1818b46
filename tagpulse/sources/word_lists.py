"""Loading the positive and negative word lists.

A word is a list line with one trailing carriage return removed, lower-cased;
nothing is trimmed. Empty words are dropped, case variants merge, and a word
on both lists is positive. A missing or empty list is an error rather than a
silently neutral score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import strip_trailing_cr

POSITIVE_ES = "positive_words_es.txt"
NEGATIVE_ES = "negative_words_es.txt"


class WordListError(ValueError):
    """A word-list file is missing or has no lines."""


def word_of(value) -> F.Column:
    return F.lower(strip_trailing_cr(value))


def words_from_lines(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Merge two frames of raw list lines (column ``value``) into ``word, weight``."""
    pos = positive.select(word_of("value").alias("word"), F.lit(1).alias("weight"))
    neg = negative.select(word_of("value").alias("word"), F.lit(-1).alias("weight"))
    return (
        pos.unionByName(neg)
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.max("weight").cast("int").alias("weight"))
    )


def load_word_lists(
    word_lines: DataFrame,
    positive_file: str = POSITIVE_ES,
    negative_file: str = NEGATIVE_ES,
    *,
    check: bool = True,
) -> DataFrame:
    """Words and weights from the ``word_lines`` table (one row per file line).

    ``check`` verifies that both files have lines; it runs one small aggregate
    over the word table, whose size does not grow with the tweet volume.
    """
    lines = word_lines.where(F.col("list_file").isin(positive_file, negative_file))
    if check:
        present = {r["list_file"] for r in lines.groupBy("list_file").count().collect()}
        missing = [f for f in (positive_file, negative_file) if f not in present]
        if missing:
            raise WordListError(f"word list file(s) missing or empty: {', '.join(missing)}")
    pos = lines.where(F.col("list_file") == positive_file)
    neg = lines.where(F.col("list_file") == negative_file)
    return words_from_lines(pos, neg)


def load_word_list_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Words and weights from two UTF-8 text files, one word per line."""
    frames = []
    for path in (positive_path, negative_path):
        try:
            df = spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path)
        except Exception as exc:  # Spark raises when the path does not exist
            raise WordListError(f"word list file missing: {path}") from exc
        if df.limit(1).count() == 0:
            raise WordListError(f"word list file empty: {path}")
        frames.append(df)
    return words_from_lines(*frames)
