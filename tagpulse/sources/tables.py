"""Reading the input tables.

Each table is one Parquet dataset under a base folder, named after the table.
Readers select only the columns a job uses, so the scan reads just those
(``ReadSchema`` in the plan) and Catalyst pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TWEET_LINES = "tweet_lines"
WORD_LINES = "word_lines"
COUNT_LINES = "count_lines"
CLEANED_LINES = "cleaned_lines"
POST_LABELS = "post_labels"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` under ``base_dir``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def tweet_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, TWEET_LINES, *columns)


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WORD_LINES, "list_file", "line_no", "value")


def count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COUNT_LINES, "part_file", "line_no", "value")


def cleaned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CLEANED_LINES, "part_file", "line_no", "value")


def post_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, POST_LABELS)
