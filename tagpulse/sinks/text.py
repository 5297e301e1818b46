"""Text outputs in the ``key<TAB>value`` form of the batch jobs.

Lines are built with ``concat_ws`` and written with the text writer, which
adds no quoting or escaping (the CSV writer would). Outputs replace their
folder. Sorted outputs are range-partitioned on the sort key first, so each
part file is sorted and the part files follow each other in key order; no
single task receives the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_line(*cols: Column | str) -> Column:
    """Columns joined by tabs; doubles print as Spark casts them (``1.0E-4``)."""
    return F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def write_lines(lines: DataFrame, path: str, *, compression: str | None = None) -> None:
    """Write a one-column frame as text lines, replacing ``path``."""
    w = lines.write.mode("overwrite").option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_tsv(df: DataFrame, path: str, *cols: str, sort_by: str | None = None,
              compression: str | None = None) -> None:
    """Write ``cols`` as tab-separated lines; ``sort_by`` orders the files by that key."""
    if sort_by:
        df = df.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    write_lines(df.select(tsv_line(*cols).alias("value")), path, compression=compression)


def write_cleaned(cleaned: DataFrame, path: str, *, text_col: str = "text",
                  compression: str | None = None) -> None:
    """Write cleaned tweets as ``<TAB>text`` lines (an empty key, then the text)."""
    write_lines(cleaned.select(F.concat(F.lit("\t"), F.col(text_col)).alias("value")), path,
                compression=compression)


def read_cleaned(spark, path: str) -> DataFrame:
    """Read ``<TAB>text`` lines back as ``text``, removing the one leading tab."""
    v = F.col("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.when(v.startswith("\t"), v.substr(F.lit(2), F.length(v))).otherwise(v).alias("text")
    )


def write_bucketed(counts: DataFrame, path: str, *, compression: str | None = None) -> None:
    """Write ``hashtag<TAB>n`` lines into one folder per ``bucket`` (``bucket=<b>``).

    Rows are range-partitioned on (bucket, hashtag) and sorted, so every part
    file inside a bucket folder is sorted by tag and the files follow in order.
    """
    lines = (
        counts.repartitionByRange("bucket", "hashtag")
        .sortWithinPartitions("bucket", "hashtag")
        .select("bucket", tsv_line("hashtag", "n").alias("value"))
    )
    # Static mode also replaces the buckets of an earlier run that this one does not have.
    w = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    w = w.partitionBy("bucket").option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_tsv_counts(spark, path: str) -> DataFrame:
    """Read ``hashtag<TAB>n`` lines (bucket folders included) back as ``hashtag, n``."""
    v = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\t", 2)
    extra = [c for c in v.columns if c != "value"]
    return v.select(F.get(parts, 0).alias("hashtag"), F.get(parts, 1).cast("bigint").alias("n"), *extra)
