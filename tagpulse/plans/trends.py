"""Hashtag counting jobs: trends, rankings, buckets, languages and days.

Counting keys on the regex match (``#sol!`` counts as ``#sol``). Every count
is one aggregation with map-side partial aggregation, so even a hashtag that
carries a large share of all rows leaves each task as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.plans import common
from tagpulse.plans.common import CLEANED_CTE, OCCURRENCES_CTE, PARSED_CTE
from tagpulse.sinks.text import write_bucketed, write_tsv


def trending_topics(spark: SparkSession, base_dir: str, lang: str = "es") -> DataFrame:
    """Occurrences of each hashtag in the cleaned tweets: hashtag, n."""
    c = common.cleaned(spark, base_dir, keep=(), lang=lang)
    return H.count_hashtags(H.hashtags_of(c))


def run_trending(spark: SparkSession, base_dir: str, out_path: str, k: int = 3,
                 compression: str | None = None) -> None:
    """Write ``tag<TAB>n`` lines over ``k`` bucket folders."""
    write_bucketed(H.with_bucket(trending_topics(spark, base_dir), k), out_path, compression=compression)


TRENDING_TOPICS_SQL = "WITH" + OCCURRENCES_CTE + "\nSELECT hashtag, count(*) AS n FROM occurrences GROUP BY hashtag"


def trending_topics_english(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts of the English tweets (the language parameter set to ``en``)."""
    return trending_topics(spark, base_dir, lang="en")


TRENDING_TOPICS_ENGLISH_SQL = TRENDING_TOPICS_SQL.replace("' u''es'''", "' u''en'''")


def top_n_hashtags(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most used hashtags, by count then tag; ordered."""
    return H.top_n(trending_topics(spark, base_dir), n)


def run_top_n(spark: SparkSession, base_dir: str, out_path: str, n: int = 20) -> None:
    """Write the top ``n`` as ``tag<TAB>n`` lines, in order, to one folder."""
    write_tsv(top_n_hashtags(spark, base_dir, n).coalesce(1), out_path, "hashtag", "n")


TOP_N_HASHTAGS_SQL = TRENDING_TOPICS_SQL + "\nORDER BY n DESC, hashtag LIMIT 20"


def trending_topics_uncleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts over whole raw lines, with no parsing or lower-casing."""
    raw = common.raw_lines(spark, base_dir, "value").where(F.col("value").isNotNull())
    lines = raw.select(T.strip_trailing_cr("value").alias("text"))
    return H.count_hashtags(H.hashtags_of(lines))


TRENDING_TOPICS_UNCLEANED_SQL = r"""
SELECT hashtag, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                                   '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
  FROM tweet_lines WHERE value IS NOT NULL
) GROUP BY hashtag
"""


def extract_hashtag_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag occurrence of the cleaned tweets: line_id, pos, hashtag."""
    c = common.cleaned(spark, base_dir)
    return H.hashtag_occurrences(c).select("line_id", "pos", "hashtag")


EXTRACT_HASHTAG_OCCURRENCES_SQL = "WITH" + OCCURRENCES_CTE + "\nSELECT line_id, pos, hashtag FROM occurrences"


def alpha_bucket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted hashtag with its alphabetical bucket (0: to g, 1: to p, 2: rest)."""
    return H.with_bucket(trending_topics(spark, base_dir), kind="alpha")


ALPHA_BUCKET_COUNTS_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT hashtag, count(*) AS n,
       CAST(CASE WHEN lower(substr(hashtag, 2, 1)) <= 'g' THEN 0
                 WHEN lower(substr(hashtag, 2, 1)) <= 'p' THEN 1 ELSE 2 END AS INTEGER) AS bucket
FROM occurrences GROUP BY hashtag
"""


def modulo_bucket_counts(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Each counted hashtag with bucket (code of its second character - 32) mod k."""
    return H.with_bucket(trending_topics(spark, base_dir), k, kind="modulo")


MODULO_BUCKET_COUNTS_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT hashtag, count(*) AS n, CAST(((unicode(substr(hashtag, 2, 1)) - 32) % 4 + 4) % 4 AS INTEGER) AS bucket
FROM occurrences GROUP BY hashtag
"""


def bucketed_count_export(spark: SparkSession, base_dir: str, k: int = 3,
                          out_path: str | None = None) -> DataFrame:
    """Write counts into ``k`` bucket folders and report tags and occurrences per bucket.

    Without ``out_path`` the export goes to a fresh folder under the session's
    checkpoint folder. The report is computed from the written files, so it
    describes what the folders hold.
    """
    from tagpulse.session import work_path
    from tagpulse.sinks.text import read_tsv_counts

    path = out_path or work_path(spark, "bucketed-counts")
    write_bucketed(H.with_bucket(trending_topics(spark, base_dir), k), path)
    written = read_tsv_counts(spark, path).withColumn("bucket", F.col("bucket").cast("int"))
    return H.bucket_summary(written)


BUCKETED_COUNT_EXPORT_SQL = "WITH" + OCCURRENCES_CTE + """,
c AS (SELECT hashtag, count(*) AS n FROM occurrences GROUP BY hashtag),
b AS (SELECT n, CAST(CASE WHEN lower(substr(hashtag, 2, 1)) <= 'g' THEN 0
                          WHEN lower(substr(hashtag, 2, 1)) <= 'p' THEN 1 ELSE 2 END AS INTEGER) AS bucket FROM c)
SELECT bucket, count(*) AS tags, sum(n) AS occurrences FROM b GROUP BY bucket
"""


def top_n_per_bucket(spark: SparkSession, base_dir: str, n: int = 10, k: int = 3) -> DataFrame:
    """Per export bucket, the ``n`` most used hashtags with their rank."""
    b = H.with_bucket(trending_topics(spark, base_dir), k)
    return H.top_n_per_group(b, "bucket", n).select("bucket", "rank", "hashtag", "n")


def tags_per_tweet_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cleaned tweets have each number of hashtag occurrences."""
    return H.tags_per_text_histogram(common.cleaned(spark, base_dir, keep=()))


TAGS_PER_TWEET_HISTOGRAM_SQL = "WITH" + CLEANED_CTE + r"""
SELECT CAST(len(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS INTEGER) AS tags,
       count(*) AS tweets
FROM cleaned GROUP BY 1
"""


def trending_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts for every declared language: lang, hashtag, n."""
    p = common.parsed(spark, base_dir, keep=()).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    occ = p.select("lang", F.explode(T.extract_hashtags(F.lower("text"))).alias("hashtag"))
    return H.count_hashtags(occ, by=("lang",))


TRENDING_BY_LANGUAGE_SQL = "WITH" + PARSED_CTE + r"""
SELECT lang, hashtag, count(*) AS n FROM (
  SELECT lang, unnest(regexp_extract_all(lower(text), '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
  FROM parsed WHERE lang IS NOT NULL AND text IS NOT NULL
) GROUP BY lang, hashtag
"""


def top_n_per_language(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per declared language, the ``n`` most used hashtags with their rank."""
    return H.top_n_per_group(trending_by_language(spark, base_dir), "lang", n).select("lang", "rank", "hashtag", "n")


def hashtag_language_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag: total uses, languages using it, the dominant language and its share."""
    t = trending_by_language(spark, base_dir)
    return t.groupBy("hashtag").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("int").alias("languages"),
        F.min_by("lang", F.struct((-F.col("n")).alias("neg_n"), F.col("lang"))).alias("top_lang"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def trending_distinct_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts when each distinct cleaned text counts once."""
    texts = common.cleaned(spark, base_dir, keep=()).distinct()
    return H.count_hashtags(H.hashtags_of(texts))


TRENDING_DISTINCT_TEXTS_SQL = "WITH" + CLEANED_CTE + r"""
SELECT hashtag, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
  FROM (SELECT DISTINCT text FROM cleaned)
) GROUP BY hashtag
"""


def _occurrences_with(spark: SparkSession, base_dir: str, *context: str) -> DataFrame:
    c = common.cleaned(spark, base_dir, keep=context)
    return H.hashtags_of(c, keep=context)


def hashtag_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag: occurrences and the first and last landing time of its lines."""
    occ = _occurrences_with(spark, base_dir, "landed_at")
    return occ.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen")
    )


HASHTAG_FIRST_LAST_SEEN_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT hashtag, count(*) AS n, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM occurrences GROUP BY hashtag
"""


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per landing day and hashtag (lines without a landing time left out)."""
    occ = _occurrences_with(spark, base_dir, "landed_at").where(F.col("landed_at").isNotNull())
    return H.count_hashtags(occ.select(F.to_date("landed_at").alias("day"), "hashtag"), by=("day",))


def daily_trending(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per landing day, the ``n`` most used hashtags with their rank."""
    return H.top_n_per_group(daily_counts(spark, base_dir), "day", n).select("day", "rank", "hashtag", "n")


def rising_hashtags(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per day, the ``n`` hashtags whose count grew most over the previous calendar day."""
    H.check_n(n)
    days = Window.partitionBy("hashtag").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    previous = F.when(follows, F.lag("n").over(days)).otherwise(0).cast("bigint")
    counted = daily_counts(spark, base_dir).withColumn("previous_n", previous)
    grown = counted.withColumn("growth", F.col("n") - F.col("previous_n")).where(F.col("growth") > 0)
    return H.top_n_per_group(grown, "day", n, value="growth").select("day", "rank", "hashtag", "n", "previous_n")


def counts_by_dump_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts per dump file: dump_file, hashtag, n."""
    occ = _occurrences_with(spark, base_dir, "dump_file")
    return H.count_hashtags(occ, by=("dump_file",))


COUNTS_BY_DUMP_FILE_SQL = "WITH" + OCCURRENCES_CTE + """
SELECT dump_file, hashtag, count(*) AS n FROM occurrences GROUP BY dump_file, hashtag
"""


def run_counts_by_dump_file(spark: SparkSession, base_dir: str, out_path: str,
                            dump_files: list[str] | None = None) -> None:
    """Write counts split by dump file; re-running some files replaces only theirs.

    Each file also gets a row without a hashtag, so a reprocessed file that has
    no tags left replaces its old rows too. ``read_counts_by_dump_file`` leaves
    these rows out.
    """
    from tagpulse.sinks.tables import replace_partitions

    counts = counts_by_dump_file(spark, base_dir)
    files = common.raw_lines(spark, base_dir, "dump_file").distinct()
    if dump_files is not None:
        counts = counts.where(F.col("dump_file").isin(*dump_files))
        files = spark.createDataFrame([(f,) for f in dump_files], "dump_file string")
    replace_partitions(counts.unionByName(files, allowMissingColumns=True), out_path, "dump_file")


def read_counts_by_dump_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("hashtag").isNotNull()).select("dump_file", "hashtag", "n")


def hashtag_counts_of_rows(rows: DataFrame, lang: str = "es") -> DataFrame:
    """Clean then count a frame of raw lines (column ``value``)."""
    return H.count_hashtags(H.hashtags_of(parsing.clean_tweets(rows, lang=lang, keep=())))



DAILY_COUNTS_CTE = OCCURRENCES_CTE + """,
daily AS (
  SELECT CAST(landed_at AS DATE) AS day, hashtag, count(*) AS n
  FROM occurrences WHERE landed_at IS NOT NULL GROUP BY 1, 2
)"""

DAILY_TRENDING_SQL = "WITH" + DAILY_COUNTS_CTE + """
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS rank FROM daily
) WHERE rank <= 10
"""

RISING_HASHTAGS_SQL = "WITH" + DAILY_COUNTS_CTE + """,
grown AS (
  SELECT a.day, a.hashtag, a.n, coalesce(b.n, 0) AS previous_n
  FROM daily a LEFT JOIN daily b ON b.hashtag = a.hashtag AND b.day = a.day - 1
)
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, n, previous_n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n - previous_n DESC, hashtag) AS rank
  FROM grown WHERE n - previous_n > 0
) WHERE rank <= 10
"""

LANGUAGE_COUNTS_CTE = PARSED_CTE + r""",
lang_counts AS (
  SELECT lang, hashtag, count(*) AS n FROM (
    SELECT lang, unnest(regexp_extract_all(lower(text), '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
    FROM parsed WHERE lang IS NOT NULL AND text IS NOT NULL
  ) GROUP BY lang, hashtag
)"""

TOP_N_PER_LANGUAGE_SQL = "WITH" + LANGUAGE_COUNTS_CTE + """
SELECT lang, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, hashtag) AS rank FROM lang_counts
) WHERE rank <= 10
"""

HASHTAG_LANGUAGE_SHARE_SQL = "WITH" + LANGUAGE_COUNTS_CTE + """
SELECT hashtag, CAST(sum(n) AS BIGINT) AS total, CAST(count(*) AS INTEGER) AS languages,
       first(lang ORDER BY n DESC, lang) AS top_lang, max(n) / sum(n) AS top_share
FROM lang_counts GROUP BY hashtag
"""

TOP_N_PER_BUCKET_SQL = "WITH" + OCCURRENCES_CTE + """,
c AS (
  SELECT hashtag, count(*) AS n,
         CAST(CASE WHEN lower(substr(hashtag, 2, 1)) <= 'g' THEN 0
                   WHEN lower(substr(hashtag, 2, 1)) <= 'p' THEN 1 ELSE 2 END AS INTEGER) AS bucket
  FROM occurrences GROUP BY hashtag
)
SELECT bucket, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, hashtag) AS rank FROM c
) WHERE rank <= 10
"""


def hashtag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts use each hashtag, and how much of its count one account or retweets make up.

    Occurrences are first counted by hashtag and account, so a hashtag of
    millions of tweets needs no set of its accounts.
    """
    raw = common.raw_lines(spark, base_dir, "value").withColumn("user", F.lower(parsing.parse_columns("value")["user"]))
    cleaned = parsing.clean_tweets(raw, keep=("user",)).withColumn("retweet", F.col("text").startswith("rt @"))
    per_user = H.hashtags_of(cleaned, keep=("user", "retweet")).groupBy("hashtag", "user").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("retweet").alias("retweets")
    )
    return per_user.groupBy("hashtag").agg(
        F.sum("n").alias("n"),
        F.count("user").alias("users"),
        F.coalesce(F.max(F.when(F.col("user").isNotNull(), F.col("n"))), F.lit(0)).alias("top_user_n"),
        F.sum("retweets").alias("retweets"),
    )


HASHTAG_REACH_SQL = "WITH" + PARSED_CTE + ",\n" + OCCURRENCES_CTE.strip() + """,
users AS (SELECT line_id, lower(any_value("user")) AS "user" FROM parsed GROUP BY line_id),
retweeted AS (SELECT line_id, bool_or(starts_with(text, 'rt @')) AS retweet FROM cleaned GROUP BY line_id),
used AS (
  SELECT hashtag, "user", count(*) AS n, count(*) FILTER (WHERE retweet) AS retweets
  FROM occurrences JOIN users USING (line_id) JOIN retweeted USING (line_id) GROUP BY hashtag, "user"
)
SELECT hashtag, CAST(sum(n) AS BIGINT) AS n, count("user") AS users,
       coalesce(max(n) FILTER (WHERE "user" IS NOT NULL), 0) AS top_user_n, CAST(sum(retweets) AS BIGINT) AS retweets
FROM used GROUP BY hashtag
"""


def trending_episodes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The unbroken spells of days that each hashtag spent among the day's ``n`` most used."""
    listed = daily_trending(spark, base_dir, n)
    # Consecutive days less their place in order give the same date.
    place = F.row_number().over(Window.partitionBy("hashtag").orderBy("day"))
    spells = listed.withColumn("spell", F.date_sub("day", place)).groupBy("hashtag", "spell")
    return spells.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.min("rank").alias("best_rank"), F.sum("n").alias("n"),
    ).drop("spell")


TRENDING_EPISODES_SQL = f"""
WITH RECURSIVE listed AS MATERIALIZED ({DAILY_TRENDING_SQL}),
spells AS (
  SELECT hashtag, day AS first_day, day, rank, n FROM listed l
  WHERE NOT EXISTS (SELECT 1 FROM listed p WHERE p.hashtag = l.hashtag AND p.day = l.day - 1)
  UNION ALL
  SELECT s.hashtag, s.first_day, l.day, l.rank, l.n FROM spells s JOIN listed l ON l.hashtag = s.hashtag AND l.day = s.day + 1
)
SELECT hashtag, first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, min(rank) AS best_rank, CAST(sum(n) AS BIGINT) AS n
FROM spells GROUP BY hashtag, first_day
"""
