"""Reading folders of text lines, the storage form of the batch jobs.

``read_lines`` gives one row per line with column ``value``. Lines end at
``\\n`` only, so a carriage return inside a line survives a round trip; the
readers of stored files strip one trailing carriage return themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, *, with_file: bool = False) -> DataFrame:
    """Every line of every file under ``path`` (compressed files included)."""
    df = spark.read.option("lineSep", "\n").text(path)
    if with_file:
        df = df.withColumn("file", F.input_file_name())
    return df

