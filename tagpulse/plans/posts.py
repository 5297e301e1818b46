"""Jobs on posts and the time they were written, which only the raw line holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions import text as T
from tagpulse.operators import parsing
from tagpulse.plans import common
from tagpulse.plans.common import PARSED_CTE
from tagpulse.session import work_path
from tagpulse.sinks.tables import replaced_table


def dump_file_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file, how many seconds after their creation its lines landed.

    The percentiles are exact: lines are first counted by file and lag, so a
    file's running total covers one row per distinct second, however many
    lines the file has.
    """
    raw = common.raw_lines(spark, base_dir, "dump_file", "landed_at", "value")
    created = T.created_at(T.field(T.split_fields(T.strip_trailing_cr("value")), 4))
    late = (F.col("landed_at") - created).cast("interval second").cast("decimal(18, 6)")
    lags = raw.select("dump_file", F.floor(late).cast("bigint").alias("lag")).groupBy("dump_file", "lag").agg(
        F.count("lag").alias("lines")
    )
    file = Window.partitionBy("dump_file")
    ranked = lags.withColumn("total", F.sum("lines").over(file)).withColumn("upto", F.sum("lines").over(file.orderBy("lag")))

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("lag"))).alias(f"p{p}_lag")

    return ranked.groupBy("dump_file").agg(
        F.sum("lines").alias("timed_rows"), F.min("lag").alias("min_lag"), percentile(50), percentile(99), F.max("lag").alias("max_lag")
    )


# Creation time and post id of the raw lines, beside their parsed fields.
POST_LINES_CTE = PARSED_CTE + r""",
post_lines AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(f[4], '^ ([0-9]+)$', 1), '') AS BIGINT) AS post_id,
         TRY_CAST(nullif(regexp_extract(f[5], '^ ''([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})''\)$', 1), '')
                  AS TIMESTAMP) AS created_at
  FROM parsed
)"""

DUMP_FILE_LATENESS_SQL = "WITH" + POST_LINES_CTE + """,
lags AS (
  SELECT dump_file, CAST(floor((epoch_us(landed_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag FROM post_lines
)
SELECT dump_file, count(lag) AS timed_rows, min(lag) AS min_lag, quantile_disc(lag, 0.5) AS p50_lag,
       quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM lags GROUP BY dump_file
"""


def posts(raw: DataFrame) -> DataFrame:
    """One typed row per post id of the well-formed lines, from the line that landed first.

    Replayed and repeated lines of a post only add to ``lines``, the number of
    its distinct line ids.
    """
    fields = T.split_fields(T.strip_trailing_cr("value"))
    typed = raw.select(
        "line_id", "landed_at", *[c.alias(name) for name, c in parsing.parse_columns("value").items()],
        F.size(fields).alias("n_fields"), T.post_id(T.field(fields, 3)).alias("post_id"), T.created_at(T.field(fields, 4)).alias("created_at"),
    )
    good = typed.where("n_fields = 5").dropna(subset=["user", "lang", "text", "post_id", "created_at"])
    content = ["created_at", "user", "lang", "text", "landed_at"]
    landing_order = F.struct(F.col("landed_at").isNull(), "landed_at", "line_id")
    # Copies of a line go first, so that lines can be counted without a set per post.
    by_line = good.groupBy("post_id", "line_id").agg(F.min_by(F.struct(*content), landing_order).alias("first"))
    order = F.struct(F.col("first.landed_at").isNull(), F.col("first.landed_at"), F.col("line_id"))
    per_post = by_line.groupBy("post_id").agg(F.min_by("first", order).alias("first"), F.count(F.lit(1)).alias("lines"))
    return per_post.select("post_id", *[f"first.{c}" for c in content], "lines")


def post_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the posts of the dump as a typed table, replacing an earlier one, and return it."""
    raw = common.raw_lines(spark, base_dir, "line_id", "landed_at", "value")
    return replaced_table(posts(raw), out_path or work_path(spark, "posts"))


POST_TABLE_SQL = "WITH" + POST_LINES_CTE + """,
good AS (
  SELECT * FROM post_lines
  WHERE len(f) = 5 AND "user" IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL AND post_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT post_id, created_at, "user", lang, text, landed_at, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at NULLS LAST, line_id) AS place FROM good
) JOIN (SELECT post_id, count(DISTINCT line_id) AS lines FROM good GROUP BY post_id) USING (post_id)
WHERE place = 1
"""
