"""From raw documents to packed training sequences.

Each stage reads what its predecessor wrote, so a failed run loses one stage at
most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.llm import mixing, packing, pii, simhash, toxicity
from tagpulse.llm.texts import read_table
from tagpulse.session import stored

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", simhash.without_near_duplicates),
    ("personal_data", pii.without_personal_data),
    ("mixing", mixing.to_target_weights),
    ("packing", packing.into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``, after all stages."""
    docs = read_table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
