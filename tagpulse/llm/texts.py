"""What the text operators share: reading tables and running code on texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Texts turned into Python strings at a time.
SLICE = 256


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def per_texts(make: Callable[[], Callable[[list[str | None]], list]], returns: str, arrow: pa.DataType) -> Callable:
    """A column function that gives lists of texts to a Python function, which returns as many results.

    ``make`` runs once in each task and returns that function, so models are
    unpacked once. ``returns`` and ``arrow`` name the result's type for Spark
    and for Arrow.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            parts = [pa.array(apply(batch.slice(i, SLICE).to_pylist()), arrow) for i in range(0, len(batch), SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)


def per_text(make: Callable[[], Callable[[str | None], object]], returns: str, arrow: pa.DataType) -> Callable:
    """As ``per_texts``, for a function of one text."""

    def each() -> Callable[[list[str | None]], list]:
        apply = make()
        return lambda texts: [apply(text) for text in texts]

    return per_texts(each, returns, arrow)


def id_bucket(doc_id: Column | str, buckets: int) -> Column:
    """The CRC-32 of the id as text, modulo ``buckets``; a null id counts as an empty text."""
    return F.crc32(F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))) % buckets


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and with ``n_chars``, where it exists, counted anew."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def sample_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, label`` of at most ``limit`` labelled documents, picked by a hash of their id.

    Rows without an id or a label are left out. A document labelled more than
    once counts as 1 if any of its labels is 1.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    share = min(1.0, 1.2 * limit / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    return known.where(drawn < int(share * 1_000_000)).orderBy(drawn, "doc_id").limit(limit)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, text, label`` of the sampled documents; a repeated id gives one row for each text."""
    sample = sample_labels(labels, label, limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
