"""The whole way from raw documents to packed sequences, over a small made-up corpus."""

import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tagpulse.llm.packing import SPECIAL, byte_bpe, read_ranks
from texts_for_tests import sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: toxic ones, copies, an invented address, a very long text and odd rows."""
    rng = random.Random(9)
    texts = [sentence(rng, rng.randint(20, 120)) for _ in range(300)]
    for i in range(0, 300, 10):
        texts[i] = f"nitwit {texts[i]} blockhead nitwit"
    texts[11] = texts[12] = texts[13]
    texts[21] += " write to made.up@example.com"
    texts[31] = sentence(rng, 4000)
    rows = [(i, text, f"source {i % 3}", "en") for i, text in enumerate(texts)]
    rows += [rows[5], (41, sentence(rng, 50), None, None), (None, texts[13], "source 1", "en"), (900, None, "source 0", "en"), (901, "", None, "en")]
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.withColumn("row", F.lit("clash")).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_sequences_hold_clean_documents_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert not ids & {*range(0, 300, 10)}, "toxic documents go"
    assert ids & {11, 12, 13} == {11} and None not in ids, "one of each group of copies stays"
    # Two of the sources have targets above their size, so every clean document of theirs is taken.
    assert {i for i in range(300) if i % 10 and i % 3 != 1} - {12} <= ids

    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) <= 1024
        assert max(Counter(r.doc_id for r in pieces).values()) == 1, "copies of a document lie apart"
    assert len({(r.row, r.piece) for r in rows}) == len(rows)

    encoding = byte_bpe(read_ranks(), SPECIAL)
    written = {r.doc_id: encoding.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows if r.doc_id == 21}
    assert all("made.up" not in text for text in written.values())


def test_empty_tables_give_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
