"""Reading the stored outputs of earlier runs: count lines and cleaned lines.

Count lines are ``tag<TAB>n``, sometimes with a leading tab or space. A line
is valid when, after trimming, it splits on whitespace into exactly two fields
and the second is ASCII digits that fit a signed 64-bit integer. Malformed
lines are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import text as T

EMPTY = "empty"
NO_COUNT = "no_count"
EXTRA_FIELDS = "extra_fields"
BAD_COUNT = "bad_count"


def parse_count_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``hashtag``, ``n`` and ``reason`` (null for a valid line) to count lines."""
    fields = T.parse_count_fields(value_col)
    parsed = df.withColumn("_fields", fields)
    size = F.size("_fields")
    n = T.digits_to_long(T.field(F.col("_fields"), 1))
    reason = (
        F.when(size == 0, F.lit(EMPTY))
        .when(size == 1, F.lit(NO_COUNT))
        .when(size > 2, F.lit(EXTRA_FIELDS))
        .when(n.isNull(), F.lit(BAD_COUNT))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("hashtag", F.when(F.col("reason").isNull(), T.field(F.col("_fields"), 0)))
        .withColumn("n", F.when(F.col("reason").isNull(), n))
        .drop("_fields")
    )


def valid_counts(df: DataFrame) -> DataFrame:
    return parse_count_lines(df).where(F.col("reason").isNull()).select("hashtag", "n")


def consolidate_counts(df: DataFrame) -> DataFrame:
    """One total per tag over every valid line of every stored file."""
    return valid_counts(df).groupBy("hashtag").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("lines")
    )


def invalid_count_lines(df: DataFrame) -> DataFrame:
    return parse_count_lines(df).where(F.col("reason").isNotNull()).select("part_file", "line_no", "reason")


def cleaned_file_texts(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Text of stored cleaned lines, without the one leading tab, plus the line length.

    ``line_length`` is measured on the stored line (after removing a trailing
    carriage return), so it includes the tab when there is one.
    """
    line = T.strip_trailing_cr(value_col)
    return df.select(
        T.stored_text(value_col).alias("text"),
        F.length(line).cast("int").alias("line_length"),
    )
