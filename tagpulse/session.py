"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system path), never
under a machine-local temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own values take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "tagpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    This is ``spark.checkpoint.dir``, or the folder set on the SparkContext. A
    single-machine session without one gets a temporary folder, which its
    driver and executor threads share. A cluster session without one is an
    error: no folder of one machine is visible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagpulse-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, name: str, *, unique: bool = True) -> str:
    """A folder for job output under the shared checkpoint folder."""
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return os.path.join(checkpoint_root(spark), "tagpulse", leaf)
