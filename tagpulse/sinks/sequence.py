"""Compressed key-value sequence files for intermediate counts.

Sequence files are a Hadoop container that Spark reaches only through the RDD
API; this is the one place the package uses it. Rows are converted per
partition, so nothing is gathered on the driver. Counts are stored as text: the
API picks one number type from the first row, which a larger count overflows.

Each write goes to a new folder below the given path, and a small file then
names it as the current one. Readers never see a half-written or mixed state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFLATE = "org.apache.hadoop.io.compress.DefaultCodec"


def write_counts_sequence_file(counts: DataFrame, path: str, codec: str = DEFLATE) -> None:
    """Write ``(hashtag, n)`` as compressed sequence files that replace the earlier ones of ``path``."""
    version = uuid.uuid4().hex
    rows = counts.select("hashtag", F.col("n").cast("string")).rdd.map(tuple)
    rows.saveAsSequenceFile(os.path.join(path, version), compressionCodecClass=codec)
    named = counts.sparkSession.createDataFrame([(version,)], "value string")
    named.write.mode("overwrite").text(os.path.join(path, "current"))


def read_counts_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the current counts of ``path`` back as ``hashtag string, n bigint``."""
    version = spark.read.text(os.path.join(path, "current")).first()["value"]
    text = "org.apache.hadoop.io.Text"
    rows = spark.createDataFrame(spark.sparkContext.sequenceFile(os.path.join(path, version), text, text), "hashtag string, n string")
    return rows.select("hashtag", F.col("n").cast("bigint"))
