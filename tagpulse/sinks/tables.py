"""Keyed tables kept as Parquet folders, with idempotent replacement.

No transactional table format is assumed. Instead every writer replaces whole
partitions with Spark's dynamic partition overwrite, which stages the new
files and swaps the touched partitions in at job commit:

- ``replace_partitions``: rewrite only the partitions present in the frame
  (re-running one dump file replaces just that file's rows);
- ``ContributionTable``: a keyed total stored as one partition per source
  (a run, a dump file, a stored batch). Upserting a source replaces its
  partition, so applying the same increment twice equals applying it once,
  and the total per key is a ``groupBy`` over the contributions;
- ``LatestValueTable``: a keyed table updated by micro-batches; each batch
  writes its changed rows under its batch id, and readers take the newest
  row per key. Replaying a batch rewrites the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only its partitions."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replaced_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return what was written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class ContributionTable:
    """Totals per key, stored as replaceable per-source contributions."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                 source_col: str = "source"):
        self.spark, self.path = spark, path
        self.keys, self.values, self.source_col = list(keys), list(values), source_col

    def upsert(self, df: DataFrame, source: str) -> None:
        """Set the contribution of ``source`` to ``df`` (replacing any earlier one)."""
        rows = df.select(*self.keys, *self.values)
        # One row without a key makes sure that an empty contribution also replaces the earlier one.
        marker = self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
        replace_partitions(rows.unionByName(marker).withColumn(self.source_col, F.lit(source)), self.path, self.source_col)

    def contributions(self) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        return rows.where(F.coalesce(*self.keys).isNotNull())

    def has_source(self, source: str) -> bool:
        if not path_exists(self.spark, self.path):
            return False
        return not self.spark.read.parquet(self.path).where(F.col(self.source_col) == source).isEmpty()

    def totals(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        c = self.contributions()
        return c.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])


class LatestValueTable:
    """A keyed table whose rows are replaced by the newest micro-batch that changed them.

    Every ``SNAPSHOT_EVERY``-th batch stores the whole table rather than its
    changes. Readers start at the newest snapshot, so they read as much after a
    year as after a day. Batches before it may be deleted at any time.
    """

    SNAPSHOT_EVERY = 100

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]):
        self.spark, self.path = spark, path
        self.keys, self.values = list(keys), list(values)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*self.keys, *self.values)
        if batch_id > 0 and batch_id % self.SNAPSHOT_EVERY == 0 and path_exists(self.spark, self.path):
            unchanged = self.current(before=batch_id).join(rows, self.keys, "left_anti")
            rows = unchanged.unionByName(rows)
        replace_partitions(rows.withColumn("batch_id", F.lit(int(batch_id))), self.path, "batch_id")

    def current(self, before: int | None = None) -> DataFrame:
        """The newest value of every key (as it was before the batch ``before``)."""
        df = self.spark.read.parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        # Batch ids are folder names, so this reads no rows.
        snapshot = df.where(F.col("batch_id") % self.SNAPSHOT_EVERY == 0).select("batch_id").distinct().agg(F.max("batch_id")).first()[0]
        df = df.where(F.col("batch_id") >= (snapshot or 0))
        latest = F.max_by(F.struct(*self.values), F.col("batch_id")).alias("_v")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])
