"""Incremental jobs: merging new counts and scores into stored totals.

Stored totals are ``ContributionTable``s: one Parquet partition per source,
replaced as a whole when the source is upserted again, so re-applying an
increment is harmless and a failed write leaves the earlier partitions as
they were. Totals are a ``groupBy`` over the contributions.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.plans import common
from tagpulse.plans.common import OCCURRENCES_CTE, TOKENS_CTE
from tagpulse.plans.stored import SENTIMENT_FROM_CLEANED_FILES_SQL, VALID_COUNT_LINES_CTE
from tagpulse.session import checkpointed, work_path
from tagpulse.sinks.tables import ContributionTable, path_exists

STORED_SOURCE = "stored"


def merge_increment(table: ContributionTable, stored: Callable[[], DataFrame], increment: DataFrame,
                    increment_id: str) -> DataFrame:
    """Add an increment to a table of totals and return them.

    ``stored`` gives the totals of earlier runs, which start a new table and
    are not asked for again. Another id adds another increment; the same id
    replaces the one merged before.
    """
    if not table.has_source(STORED_SOURCE):
        table.upsert(stored(), STORED_SOURCE)
    table.upsert(increment, increment_id)
    return table.totals()


def _increment_id(table_path: str | None, increment_id: str | None) -> str:
    if table_path and not increment_id:
        raise ValueError("merging into a lasting table needs an increment_id that names the dump")
    return increment_id or "increment"


def merge_hashtag_counts(spark: SparkSession, base_dir: str, table_path: str | None = None,
                         increment_id: str | None = None) -> DataFrame:
    """Stored count-file totals plus the counts of the dump: hashtag, n.

    ``table_path`` names a table that lasts over calls; ``increment_id`` then
    has to name the dump.
    """
    from tagpulse.plans.stored import consolidated_counts
    from tagpulse.plans.trends import trending_topics

    name = _increment_id(table_path, increment_id)
    table = ContributionTable(spark, table_path or work_path(spark, "count-totals"), ["hashtag"], ["n"])
    return merge_increment(table, lambda: consolidated_counts(spark, base_dir), trending_topics(spark, base_dir), name)


def merge_sentiment_increment(spark: SparkSession, base_dir: str, table_path: str | None = None,
                              increment_id: str | None = None) -> DataFrame:
    """Stored per-token sentiment of cleaned files plus the sentiment of the dump; as for the counts."""
    from tagpulse.plans.sentiment import hashtag_sentiment
    from tagpulse.plans.stored import sentiment_from_cleaned_files

    name = _increment_id(table_path, increment_id)
    table = ContributionTable(spark, table_path or work_path(spark, "sentiment-totals"), ["hashtag"], ["sentiment"])
    return merge_increment(table, lambda: sentiment_from_cleaned_files(spark, base_dir), hashtag_sentiment(spark, base_dir), name)


MERGE_HASHTAG_COUNTS_SQL = "WITH" + OCCURRENCES_CTE + ",\n" + VALID_COUNT_LINES_CTE.strip() + """,
inc AS (SELECT hashtag, count(*) AS n FROM occurrences GROUP BY hashtag),
st AS (SELECT hashtag, sum(n) AS n FROM valid GROUP BY hashtag)
SELECT coalesce(inc.hashtag, st.hashtag) AS hashtag, CAST(coalesce(st.n, 0) + coalesce(inc.n, 0) AS BIGINT) AS n
FROM inc FULL OUTER JOIN st ON inc.hashtag = st.hashtag
"""


def _merge_sentiment_sql() -> str:
    return "WITH" + TOKENS_CTE + f""",
inc AS (SELECT hashtag, sum(polarity / tweet_length) AS sentiment FROM observations GROUP BY hashtag),
st AS ({SENTIMENT_FROM_CLEANED_FILES_SQL})
SELECT coalesce(inc.hashtag, st.hashtag) AS hashtag, coalesce(st.sentiment, 0) + coalesce(inc.sentiment, 0) AS sentiment
FROM inc FULL OUTER JOIN st ON inc.hashtag = st.hashtag
"""


MERGE_SENTIMENT_INCREMENT_SQL = _merge_sentiment_sql()


# --- counting only dump files not processed before ---------------------------


class IncrementalCounter:
    """Hashtag totals kept per dump file, with a record of processed files.

    Layout under ``state_path``: ``runs/`` with one folder of counts per run and
    ``processed/`` with one row per processed file, its run and that folder's
    name. A run counts only files missing from ``processed``, writes their
    counts, then appends their records. Totals read only folders that a record
    names, so a run that fails before recording changes neither totals nor
    records; its rerun writes a folder of its own. A run writes as many files
    as its counts fill, however many dump files they come from.

    State kept in the earlier layout, ``counts/`` with one folder per dump
    file, still counts: its records name no folder.
    """

    COUNTS = "dump_file string, hashtag string, n bigint"

    def __init__(self, spark: SparkSession, state_path: str, lang: str = "es"):
        self.spark, self.lang = spark, lang
        self.runs_path = os.path.join(state_path, "runs")
        self.counts_path = os.path.join(state_path, "counts")
        self.processed_path = os.path.join(state_path, "processed")

    def _read(self, path: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def processed(self) -> DataFrame:
        return self._read(self.processed_path, "dump_file string, run_id string, processed_at timestamp, folder string")

    def run(self, raw: DataFrame, run_id: str | None = None) -> int:
        """Count the rows of files not yet processed; returns how many files were new."""
        folder = uuid.uuid4().hex  # callers may use a run_id again, so it names no folder
        known = self.processed().select("dump_file")
        new_files = checkpointed(raw.select("dump_file").distinct().join(known, "dump_file", "left_anti"))
        n_new = new_files.count()
        if n_new == 0:
            return 0
        rows = raw.join(new_files, "dump_file", "left_semi")
        cleaned = parsing.clean_tweets(rows, lang=self.lang, keep=("dump_file",))
        counts = H.count_hashtags(H.hashtags_of(cleaned, keep=("dump_file",)), by=("dump_file",))
        counts.write.parquet(os.path.join(self.runs_path, f"folder={folder}"))
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        records = new_files.select(
            "dump_file", F.lit(run_id or folder).alias("run_id"), F.lit(now).alias("processed_at"), F.lit(folder).alias("folder")
        )
        records.write.mode("append").parquet(self.processed_path)
        return n_new

    def totals(self) -> DataFrame:
        done = self.processed()
        counts = self._read(self.runs_path, f"{self.COUNTS}, folder string").join(done.select("folder").distinct(), "folder", "left_semi")
        earlier = self._read(self.counts_path, self.COUNTS).where(F.col("hashtag").isNotNull()).join(
            done.where(F.col("folder").isNull()), "dump_file", "left_semi"
        )
        return (
            counts.select("hashtag", "n").unionByName(earlier.select("hashtag", "n"))
            .groupBy("hashtag")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )


def incremental_counts_new_dump_files(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """Count the dump files not processed before into the stored totals, then return the totals.

    The job is meant to run repeatedly over a growing dump; each call is one
    run. Without ``state_path`` it starts from empty state under the session's
    checkpoint folder, so the run covers every file of ``base_dir``.
    """
    counter = IncrementalCounter(spark, state_path or work_path(spark, "incremental-counts"))
    counter.run(common.raw_lines(spark, base_dir, "dump_file", "value"))
    return counter.totals()
