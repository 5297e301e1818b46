"""Jobs over stored outputs of earlier runs: count files and cleaned files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import hashtags as H
from tagpulse.operators import sentiment as S
from tagpulse.operators import stored
from tagpulse.plans import common
from tagpulse.session import checkpointed, work_path
from tagpulse.sinks.tables import replaced_table
from tagpulse.sources import tables

# Valid stored count lines as (part_file, line_no, hashtag, n).
VALID_COUNT_LINES_CTE = r"""
trimmed AS (
  SELECT part_file, line_no,
         regexp_replace(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                        '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM count_lines
),
split_lines AS (
  SELECT part_file, line_no, CASE WHEN t = '' THEN [] ELSE string_split_regex(t, '[ \t\n\x0B\f\r]+') END AS f
  FROM trimmed
),
checked AS (
  SELECT part_file, line_no, f,
         CASE WHEN len(f) = 0 THEN 'empty' WHEN len(f) = 1 THEN 'no_count' WHEN len(f) > 2 THEN 'extra_fields'
              WHEN NOT regexp_matches(f[2], '^[0-9]+$') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_count'
         END AS reason
  FROM split_lines
),
valid AS (SELECT part_file, line_no, f[1] AS hashtag, CAST(f[2] AS BIGINT) AS n FROM checked WHERE reason IS NULL)"""


def consolidated_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One total per tag over all valid stored count lines: hashtag, n, lines."""
    return stored.consolidate_counts(tables.count_lines(spark, base_dir))


def consolidate_count_files(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the consolidated counts as a table with one row per hashtag, and return it."""
    return replaced_table(consolidated_counts(spark, base_dir), out_path or work_path(spark, "consolidated-counts"))


CONSOLIDATE_COUNT_FILES_SQL = "WITH" + VALID_COUNT_LINES_CTE + """
SELECT hashtag, CAST(sum(n) AS BIGINT) AS n, count(*) AS lines FROM valid GROUP BY hashtag
"""


def top_n_from_count_files(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` tags with the highest totals over the stored count files; ordered."""
    totals = consolidated_counts(spark, base_dir).select("hashtag", "n")
    return H.top_n(totals, n)


TOP_N_FROM_COUNT_FILES_SQL = "WITH" + VALID_COUNT_LINES_CTE + """
SELECT hashtag, CAST(sum(n) AS BIGINT) AS n FROM valid GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 20
"""


def validate_count_lines(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the count lines that are not ``tag count`` to a quarantine table, with the reason, and return it."""
    invalid = stored.invalid_count_lines(tables.count_lines(spark, base_dir))
    return replaced_table(invalid, quarantine_path or work_path(spark, "count-lines-quarantine"))


VALIDATE_COUNT_LINES_SQL = "WITH" + VALID_COUNT_LINES_CTE + """
SELECT part_file, line_no, reason FROM checked WHERE reason IS NOT NULL
"""


def _cleaned_file_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored.cleaned_file_texts(tables.cleaned_lines(spark, base_dir))


def trending_from_cleaned_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts over stored cleaned lines, case kept."""
    return H.count_hashtags(H.hashtags_of(_cleaned_file_texts(spark, base_dir)))


CLEANED_FILE_TEXTS_CTE = r"""
cl AS (SELECT CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
       FROM cleaned_lines),
ct AS (SELECT CASE WHEN prefix(line, chr(9)) THEN substr(line, 2) ELSE line END AS text,
              length(line) AS line_length FROM cl)"""

TRENDING_FROM_CLEANED_FILES_SQL = "WITH" + CLEANED_FILE_TEXTS_CTE + r"""
SELECT hashtag, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag FROM ct
) GROUP BY hashtag
"""


def sentiment_from_cleaned_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag-token sentiment over stored cleaned lines, the length including the tab."""
    texts = _cleaned_file_texts(spark, base_dir)
    return S.hashtag_sentiment(texts, common.word_scorer(spark, base_dir), length=F.col("line_length"))


SENTIMENT_FROM_CLEANED_FILES_SQL = "WITH" + CLEANED_FILE_TEXTS_CTE + ",\n" + common.WORDS_CTE.strip() + r""",
rows_ AS (SELECT row_number() OVER () AS row_id, text, line_length FROM ct),
tokens AS (
  SELECT row_id, token, regexp_matches(token, '^#+[A-Za-z0-9_-]') AS is_tag
  FROM (SELECT row_id, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')) AS token FROM rows_)
  WHERE token <> ''
),
pol AS (
  SELECT r.row_id, r.line_length, coalesce(sum(coalesce(w.weight, 0)), 0) AS polarity
  FROM rows_ r LEFT JOIN tokens t ON t.row_id = r.row_id AND NOT t.is_tag
  LEFT JOIN words w ON w.word = t.token
  GROUP BY r.row_id, r.line_length
)
SELECT t.token AS hashtag, sum(p.polarity / p.line_length) AS sentiment
FROM pol p JOIN tokens t ON t.row_id = p.row_id AND t.is_tag
GROUP BY t.token
"""


# --- stored counts against stored tweets --------------------------------------


def _run_of(kind: str):
    """The run in a ``<kind>-<run>/...`` file name, or null for a file named otherwise."""
    return F.when(F.col("part_file").rlike(f"^{kind}-[^/]*/"), F.regexp_extract("part_file", f"^{kind}-([^/]*)/", 1))


def _lines_by_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored cleaned lines and count lines, each with its ``run``."""
    cleaned = tables.cleaned_lines(spark, base_dir).withColumn("run", _run_of("cleaned"))
    counts = tables.count_lines(spark, base_dir).withColumn("run", _run_of("topics"))
    return cleaned.where("run IS NOT NULL"), counts.where("run IS NOT NULL")


def stored_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that left cleaned tweets or counts, and which of the two: run, has_tweets, has_counts."""
    cleaned, counts = _lines_by_run(spark, base_dir)
    kinds = cleaned.select("run", F.lit("tweets").alias("kind")).unionByName(counts.select("run", F.lit("counts").alias("kind")))
    return kinds.groupBy("run").agg(*[F.bool_or(F.col("kind") == k).alias(f"has_{k}") for k in ("tweets", "counts")])


def reconcile_stored_counts(spark: SparkSession, base_dir: str, unchecked_path: str | None = None) -> DataFrame:
    """Hashtags whose stored count differs from a recount of the same run's stored tweets.

    Only runs that left both tweets and counts can be compared. The others are
    written to a table of unchecked runs, at ``unchecked_path`` or in the work
    folder, so that a run without rows here is either confirmed or listed there.
    """
    runs = checkpointed(stored_runs(spark, base_dir))
    both = F.col("has_tweets") & F.col("has_counts")
    replaced_table(runs.where(~both), unchecked_path or work_path(spark, "unchecked-runs"))
    cleaned, counts = _lines_by_run(spark, base_dir)
    texts = cleaned.select("run", T.stored_text("value").alias("text"))
    recounted = H.count_hashtags(H.hashtags_of(texts, keep=("run",)), by=("run",))
    claimed = stored.parse_count_lines(counts).where("reason IS NULL")
    sides = recounted.select("run", "hashtag", F.lit(0).cast("bigint").alias("stored"), F.col("n").alias("recounted")).unionByName(
        claimed.select("run", "hashtag", F.col("n").alias("stored"), F.lit(0).cast("bigint").alias("recounted"))
    )
    totals = sides.groupBy("run", "hashtag").agg(F.sum("stored").alias("stored"), F.sum("recounted").alias("recounted"))
    return totals.where("stored <> recounted").join(runs.where(both).select("run"), "run", "left_semi")


RECONCILE_STORED_COUNTS_SQL = "WITH" + VALID_COUNT_LINES_CTE + r""",
recount AS (
  SELECT run, hashtag, count(*) AS n FROM (
    SELECT regexp_extract(part_file, '^cleaned-([^/]*)/', 1) AS run,
           unnest(regexp_extract_all(regexp_replace(value, '^\t', ''), '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
    FROM cleaned_lines WHERE regexp_matches(part_file, '^cleaned-[^/]*/')
  ) GROUP BY ALL
),
claimed AS (
  SELECT regexp_extract(part_file, '^topics-([^/]*)/', 1) AS run, hashtag, CAST(sum(n) AS BIGINT) AS n
  FROM valid WHERE regexp_matches(part_file, '^topics-[^/]*/') GROUP BY ALL
)
SELECT coalesce(c.run, r.run) AS run, coalesce(c.hashtag, r.hashtag) AS hashtag,
       coalesce(c.n, 0) AS stored, coalesce(r.n, 0) AS recounted
FROM claimed c FULL JOIN recount r ON c.run = r.run AND c.hashtag = r.hashtag
WHERE coalesce(c.n, 0) <> coalesce(r.n, 0)
  AND coalesce(c.run, r.run) IN (SELECT regexp_extract(part_file, '^cleaned-([^/]*)/', 1) FROM cleaned_lines
                                 WHERE regexp_matches(part_file, '^cleaned-[^/]*/'))
  AND coalesce(c.run, r.run) IN (SELECT regexp_extract(part_file, '^topics-([^/]*)/', 1) FROM count_lines
                                 WHERE regexp_matches(part_file, '^topics-[^/]*/'))
"""
