"""The whole run from raw dump to four outputs, and the stored-intermediate jobs.

``full_hashtag_run`` reads ``tweet_lines`` once: the cleaned tweets are written
(deflate-compressed ``<TAB>text``) and every later step reads that written
folder, which also cuts the lineage, so a lost executor re-reads the stored
intermediate instead of re-parsing the dump. Counts are written over ``k``
bucket folders and read back for the top N; sentiment is written sorted by
token. The four output folders are replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import hashtags as H
from tagpulse.operators import sentiment as S
from tagpulse.plans import common
from tagpulse.session import work_path
from tagpulse.sinks.sequence import read_counts_sequence_file, write_counts_sequence_file
from tagpulse.sinks.text import read_cleaned, read_tsv_counts, write_bucketed, write_cleaned, write_tsv
from tagpulse.sources.word_lists import NEGATIVE_ES, POSITIVE_ES

DEFLATE = "deflate"


OUTPUTS = ("cleaned", "topics", "top", "sentiment")


def output_folders(out_root: str) -> dict[str, str]:
    return {name: os.path.join(out_root, name) for name in OUTPUTS}


def run_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    words: DataFrame,
    out: dict[str, str],
    k: int = 3,
    n: int = 20,
    lang: str = "es",
) -> dict[str, str]:
    """Clean, count, rank and score ``raw`` lines into the four folders of ``out``.

    ``out`` names the folders for cleaned, topics, top and sentiment; each is
    replaced by Spark's overwrite mode. Returns ``out``.
    """
    from tagpulse.operators.parsing import clean_tweets

    H.check_n(n)
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    scorer = S.WordScorer(words)  # fails early when a list is missing or empty
    missing = [name for name in OUTPUTS if name not in out]
    if missing:
        raise ValueError(f"output folders missing: {', '.join(missing)}")

    write_cleaned(clean_tweets(raw, lang=lang, keep=()), out["cleaned"], compression=DEFLATE)
    stored = read_cleaned(spark, out["cleaned"])

    counts = H.count_hashtags(H.hashtags_of(stored))
    write_bucketed(H.with_bucket(counts, k), out["topics"], compression=DEFLATE)
    stored_counts = read_tsv_counts(spark, out["topics"]).select("hashtag", "n")
    write_tsv(H.top_n(stored_counts, n).coalesce(1), out["top"], "hashtag", "n")

    write_tsv(S.hashtag_sentiment(stored, scorer), out["sentiment"], "hashtag", "sentiment", sort_by="hashtag")
    return out


def full_hashtag_run(
    spark: SparkSession,
    base_dir: str,
    k: int = 3,
    n: int = 20,
    positive_file: str = POSITIVE_ES,
    negative_file: str = NEGATIVE_ES,
    out_root: str | None = None,
) -> DataFrame:
    """Run the whole job and return the top ``n`` hashtags read back from the counts written."""
    raw = common.raw_lines(spark, base_dir, "value")
    words = common.word_table(spark, base_dir, positive_file, negative_file)
    out = run_pipeline(spark, raw, words, output_folders(out_root or work_path(spark, "full-run")), k=k, n=n)
    return H.top_n(read_tsv_counts(spark, out["topics"]).select("hashtag", "n"), n)


COMPRESSED_CLEANED_ROUNDTRIP_SQL = "WITH" + common.CLEANED_CTE + "\nSELECT text FROM cleaned"


def compressed_cleaned_roundtrip(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write cleaned tweets deflate-compressed, then read the folder back as ``text``."""
    path = out_path or work_path(spark, "cleaned-deflate")
    write_cleaned(common.cleaned(spark, base_dir, keep=()), path, compression=DEFLATE)
    return read_cleaned(spark, path)


def sequencefile_intermediates(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Store hashtag counts as compressed sequence files and read them back."""
    from tagpulse.plans.trends import trending_topics

    path = out_path or work_path(spark, "counts-seq")
    write_counts_sequence_file(trending_topics(spark, base_dir), path)
    return read_counts_sequence_file(spark, path)


def top_n_from_sequence_file(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The top ``n`` of counts stored as a sequence file."""
    return H.top_n(read_counts_sequence_file(spark, path), n)

