"""Jobs over the raw dump lines: cleaning, parsing, quarantine and audits.

All of them are one scan of ``tweet_lines`` followed by narrow projections;
the audits add one aggregation whose partial phase runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import parsing
from tagpulse.plans import common
from tagpulse.plans.common import CLEANED_CTE, PARSED_CTE
from tagpulse.sinks.text import write_cleaned


def clean_tweets(spark: SparkSession, base_dir: str, lang: str = "es") -> DataFrame:
    """Lower-case tweets declared in ``lang`` that carry a hashtag: line_id, text."""
    return common.cleaned(spark, base_dir, keep=("line_id",), lang=lang)


def run_clean(spark: SparkSession, base_dir: str, out_path: str, lang: str = "es",
              compression: str | None = None) -> None:
    """Write the cleaned tweets as ``<TAB>text`` lines, replacing ``out_path``."""
    write_cleaned(clean_tweets(spark, base_dir, lang), out_path, compression=compression)


CLEAN_TWEETS_SQL = "WITH" + CLEANED_CTE + "\nSELECT line_id, text FROM cleaned"


def parse_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line as line_id, user, lang and text, case kept."""
    return common.parsed(spark, base_dir).select("line_id", "user", "lang", "text")


PARSE_RAW_LINES_SQL = "WITH" + PARSED_CTE + '\nSELECT line_id, "user", lang, text FROM parsed'


def quarantine_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that cannot be parsed: line_id, dump_file, reason."""
    raw = common.raw_lines(spark, base_dir, "line_id", "dump_file", "value")
    return parsing.quarantine_malformed(raw)


def run_quarantine(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the quarantined lines as their own Parquet table."""
    quarantine_malformed_lines(spark, base_dir).write.mode("overwrite").parquet(out_path)


QUARANTINE_MALFORMED_LINES_SQL = r"""
WITH s AS (
  SELECT line_id, dump_file, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                      ', '' ; '',') AS f
  FROM tweet_lines
)
SELECT line_id, dump_file, reason FROM (
  SELECT line_id, dump_file,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN length(f[1]) < 3 THEN 'short_text_field'
              WHEN NOT regexp_matches(f[3], '^ u''[^'']+''$') THEN 'bad_lang_field' END AS reason
  FROM s
) WHERE reason IS NOT NULL
"""


def dedupe_replayed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line_id; copies delivered twice are identical, so any one is kept."""
    raw = common.raw_lines(spark, base_dir, "line_id", "dump_file", "landed_at", "value")
    return raw.groupBy("line_id").agg(
        F.first("dump_file").alias("dump_file"),
        F.first("landed_at").alias("landed_at"),
        F.first("value").alias("value"),
    )


def run_dedupe(spark: SparkSession, base_dir: str, out_path: str) -> None:
    dedupe_replayed_lines(spark, base_dir).write.mode("overwrite").parquet(out_path)


DEDUPE_REPLAYED_LINES_SQL = """
SELECT DISTINCT line_id, dump_file, landed_at, value FROM tweet_lines
"""


def dump_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file: rows, distinct lines, lost values, malformed, Spanish and kept rows, landing span."""
    raw = common.raw_lines(spark, base_dir, "line_id", "dump_file", "landed_at", "value")
    p = parsing.parse_columns("value")
    flags = raw.select(
        "dump_file",
        "line_id",
        "landed_at",
        F.col("value").isNull().alias("is_null"),
        parsing.quarantine_reason("value").isNotNull().alias("is_malformed"),
        (F.coalesce(p["lang"], F.lit("")) == "es").alias("is_spanish"),
        parsing.is_kept("value").alias("is_kept"),
    )

    def count_if(c: str):
        return F.count(F.when(F.col(c), 1))

    return flags.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("distinct_lines"),
        count_if("is_null").alias("null_values"),
        count_if("is_malformed").alias("malformed"),
        count_if("is_spanish").alias("spanish"),
        count_if("is_kept").alias("kept"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def language_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared language (null its own group): lines and lines carrying a hashtag."""
    p = common.parsed(spark, base_dir, keep=())
    tagged = F.coalesce(T.has_hashtag(F.lower("text")), F.lit(False))
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(tagged, 1)).alias("tagged_lines")
    )


LANGUAGE_BREAKDOWN_SQL = "WITH" + PARSED_CTE + r"""
SELECT lang, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(lower(text), '(^|[ \t\n\x0B\f\r])#+[A-Za-z0-9_-]')) AS tagged_lines
FROM parsed GROUP BY lang
"""


def tweet_length_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared language: lines with text and min, max and mean text length."""
    p = common.parsed(spark, base_dir, keep=()).where(F.col("text").isNotNull())
    length = F.length("text")
    return p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.avg(length).alias("avg_length"),
    )


TWEET_LENGTH_BY_LANGUAGE_SQL = "WITH" + PARSED_CTE + """
SELECT lang, count(*) AS lines, CAST(min(length(text)) AS INTEGER) AS min_length,
       CAST(max(length(text)) AS INTEGER) AS max_length, avg(length(text)) AS avg_length
FROM parsed WHERE text IS NOT NULL GROUP BY lang
"""


def duplicate_cleaned_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned texts seen at least twice: copies and distinct line ids."""
    c = clean_tweets(spark, base_dir)
    return (
        c.groupBy("text")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("line_id").alias("lines"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_CLEANED_TEXTS_SQL = "WITH" + CLEANED_CTE + """
SELECT text, count(*) AS copies, count(DISTINCT line_id) AS lines FROM cleaned GROUP BY text HAVING count(*) >= 2
"""


def raw_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spanish hashtags typed in more than one letter case, with each spelling's count."""
    from pyspark.sql.window import Window

    p = common.parsed(spark, base_dir, keep=()).where((F.col("lang") == "es") & F.col("text").isNotNull())
    occ = p.select(F.explode(T.extract_hashtags("text")).alias("spelling"))
    counts = occ.groupBy(F.lower("spelling").alias("hashtag"), "spelling").agg(F.count(F.lit(1)).alias("n"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("hashtag"))
    return counts.withColumn("_k", spellings).where(F.col("_k") >= 2).select("hashtag", "spelling", "n")


RAW_CASE_VARIANTS_SQL = "WITH" + PARSED_CTE + r""",
occ AS (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS spelling
  FROM parsed WHERE lang = 'es' AND text IS NOT NULL
),
c AS (SELECT lower(spelling) AS hashtag, spelling, count(*) AS n FROM occ GROUP BY 1, 2)
SELECT hashtag, spelling, n FROM c
WHERE hashtag IN (SELECT hashtag FROM c GROUP BY hashtag HAVING count(*) >= 2)
"""


DUMP_FILE_AUDIT_SQL = r"""
WITH base AS (
  SELECT line_id, dump_file, landed_at, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                      ', '' ; '',') AS f,
         string_split(lower(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END),
                      ', '' ; '',') AS lf
  FROM tweet_lines
)
SELECT dump_file, count(*) AS rows, count(DISTINCT line_id) AS distinct_lines,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NULL OR len(f) < 3 OR length(f[1]) < 3
                        OR NOT regexp_matches(f[3], '^ u''[^'']+''$')) AS malformed,
       count(*) FILTER (WHERE regexp_matches(f[3], '^ u''[^'']+''$')
                        AND lower(substr(f[3], 4, length(f[3]) - 4)) = 'es') AS spanish,
       count(*) FILTER (WHERE lf[3] = ' u''es''' AND length(lf[1]) >= 3
                        AND regexp_matches(substr(lf[1], 3, length(lf[1]) - 3),
                                           '(^|[ \t\n\x0B\f\r])#+[A-Za-z0-9_-]')) AS kept,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM base GROUP BY dump_file
"""
