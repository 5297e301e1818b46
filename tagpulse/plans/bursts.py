"""Jobs that find bursts: coordinated accounts and days of unusual use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import bursts
from tagpulse.plans import common
from tagpulse.plans.posts import POST_TABLE_SQL, posts


def hashtag_burst_accounts(spark: SparkSession, base_dir: str, minutes: int = 10, min_accounts: int = 3) -> DataFrame:
    """Accounts that posted a hashtag within minutes of others, which may be a coordinated push.

    Counts each Spanish post once, retweets included, and compares accounts in lower case.
    """
    written = posts(common.raw_lines(spark, base_dir, "line_id", "landed_at", "value")).where("lang = 'es'")
    tags = F.explode(F.array_distinct(T.extract_hashtags(F.lower("text"))))
    uses = written.select(tags.alias("hashtag"), F.lower("user").alias("user"), F.col("created_at").alias("at"))
    return bursts.burst_accounts(uses, minutes, min_accounts)


HASHTAG_BURST_ACCOUNTS_SQL = "WITH posts AS (" + POST_TABLE_SQL + r"""),
uses AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(text), '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1))) AS hashtag,
         lower("user") AS account, created_at AS used, post_id
  FROM posts WHERE lang = 'es'
),
starts AS (
  SELECT s.hashtag, s.used, count(DISTINCT u.account) AS accounts
  FROM (SELECT DISTINCT hashtag, used FROM uses) s
  JOIN uses u ON u.hashtag = s.hashtag AND u.used BETWEEN s.used AND s.used + INTERVAL 10 MINUTE
  GROUP BY s.hashtag, s.used
),
peaks AS (
  SELECT u.hashtag, u.account, u.post_id, max(s.accounts) AS peak
  FROM uses u JOIN starts s ON s.hashtag = u.hashtag AND s.used BETWEEN u.used - INTERVAL 10 MINUTE AND u.used
  GROUP BY u.hashtag, u.account, u.post_id
)
SELECT hashtag, account AS "user", count(*) AS posts, count(*) FILTER (WHERE peak >= 3) AS burst_posts, max(peak) AS peak_accounts
FROM peaks GROUP BY hashtag, account HAVING max(peak) >= 3
"""


def hashtag_burst_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days on which a hashtag was used far above its own usual level."""
    cleaned = common.cleaned(spark, base_dir, keep=("landed_at",)).where("landed_at IS NOT NULL")
    dated = cleaned.select(F.to_date("landed_at").alias("day"), "text")
    tagged = dated.select("day", F.explode(F.array_distinct(T.extract_hashtags("text"))).alias("hashtag"))
    count = F.count(F.lit(1)).alias("tweets")
    return bursts.burst_periods(tagged.groupBy("hashtag", "day").agg(count), dated.groupBy("day").agg(count))
