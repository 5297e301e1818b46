"""How posts spread through retweets that repeat their text.

One text may make up a third of all posts, and one post may draw as many retweets.
Posts and retweets of a text are therefore counted by second before anything is ordered,
a text's timeline is ordered day by day, and retweets that nobody retweeted are added up
before chains are followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.session import checkpointed, stored

# RT, an account, a colon and a space; group 1 is the text that is repeated.
RETWEET_PATTERN = "(?is)^RT @[^ \\t\\n\\x0B\\f\\r:]+: (.+)\\z"


def retweeted_text(text: Column | str) -> Column:
    """The text that a retweet repeats, or null for any other text."""
    return F.nullif(F.regexp_extract(text, RETWEET_PATTERN, 1), F.lit(""))


def parents(posts: DataFrame) -> DataFrame:
    """``post_id, created_at, parent`` for each retweet of a post that is there.

    ``posts`` has unique ``post_id`` with ``created_at`` and ``text``. The parent is the
    latest post, created no later than the retweet, with exactly the repeated text;
    of several in one second it is the one with the largest id.
    """
    retweets = posts.select("post_id", "created_at", retweeted_text("text").alias("text")).where("text IS NOT NULL")
    seen = posts.select("text", "created_at", F.col("post_id").alias("post"), F.lit(False).alias("asked"))
    asked = retweets.select("text", "created_at", F.lit(None).cast("bigint").alias("post"), F.lit(True).alias("asked"))
    moments = seen.unionByName(asked).groupBy("text", "created_at", F.to_date("created_at").alias("day")).agg(
        F.max("post").alias("post"), F.max("asked").alias("asked")
    )
    so_far = Window.partitionBy("text", "day").orderBy("created_at")
    today = moments.withColumn("latest", F.last("post", ignorenulls=True).over(so_far))
    # The last post of each day, carried over to the days that follow.
    days = today.groupBy("text", "day").agg(F.max_by("latest", "created_at").alias("latest"), F.max("asked").alias("asked"))
    before = Window.partitionBy("text").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.last("latest", ignorenulls=True).over(before)).where("asked")
    found = today.where("asked").join(days.select("text", "day", "earlier"), ["text", "day"])
    found = found.select("text", "created_at", F.coalesce("latest", "earlier").alias("parent")).where("parent IS NOT NULL")
    return retweets.join(found, ["text", "created_at"]).select("post_id", "created_at", "parent")


def _roots(links: DataFrame) -> DataFrame:
    """``post_id, root, steps``: where the chain of parents of each linked post ends.

    Every round doubles the steps taken. A repeated text is shorter than its retweet, so there are no circles.
    """
    links = links.select("post_id", F.col("parent").alias("root"), F.lit(1).alias("steps"))
    while True:
        onward = links.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        moved = checkpointed(links.join(onward, "root", "left").select(
            "post_id", F.coalesce("next", "root").alias("root"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved"),
        ))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def cascades(posts: DataFrame) -> DataFrame:
    """``post_id, user, created_at, retweets, depth, last_retweet_at`` for each post that starts a cascade.

    ``retweets`` counts all posts below it, ``depth`` the most steps down to one of them.
    """
    links = stored(parents(posts), "retweets")
    direct = links.groupBy(F.col("parent").alias("post_id")).agg(F.count(F.lit(1)).alias("retweets"), F.max("created_at").alias("last"))
    inner = checkpointed(direct.join(links.select("post_id", "parent"), "post_id", "left"))
    trees = inner.join(_roots(inner.where("parent IS NOT NULL")), "post_id", "left").groupBy(F.coalesce("root", "post_id").alias("post_id")).agg(
        F.sum("retweets").alias("retweets"), (F.max(F.coalesce("steps", F.lit(0))) + 1).alias("depth"), F.max("last").alias("last_retweet_at")
    )
    return posts.select("post_id", "user", "created_at").join(trees, "post_id")
