"""Jobs that follow messages from post to post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import cascades
from tagpulse.plans import common
from tagpulse.plans.posts import POST_TABLE_SQL, posts
from tagpulse.session import stored


def retweet_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many retweets each original post drew, directly and through other retweets, and for how long."""
    written = posts(common.raw_lines(spark, base_dir, "line_id", "landed_at", "value"))
    return cascades.cascades(stored(written.select("post_id", "user", "created_at", "text"), "posts"))


RETWEET_CASCADES_SQL = "WITH RECURSIVE posts AS MATERIALIZED (" + POST_TABLE_SQL + r"""),
retweets AS (
  SELECT post_id, created_at, regexp_extract(text, '(?is)^RT @[^ \t\n\x0B\f\r:]+: (.+)$', 1) AS original FROM posts
),
links AS MATERIALIZED (
  SELECT r.post_id, r.created_at, max({'at': p.created_at, 'id': p.post_id}).id AS parent
  FROM retweets r JOIN posts p ON p.text = r.original AND p.created_at <= r.created_at
  WHERE r.original <> '' GROUP BY r.post_id, r.created_at
),
tree AS (
  SELECT post_id AS root, post_id, created_at, 0 AS depth FROM posts WHERE post_id NOT IN (SELECT post_id FROM links)
  UNION ALL
  SELECT t.root, l.post_id, l.created_at, t.depth + 1 FROM tree t JOIN links l ON l.parent = t.post_id
)
SELECT p.post_id, p."user", p.created_at, count(*) AS retweets, max(t.depth) AS depth, max(t.created_at) AS last_retweet_at
FROM tree t JOIN posts p ON p.post_id = t.root WHERE t.depth > 0 GROUP BY p.post_id, p."user", p.created_at
"""
