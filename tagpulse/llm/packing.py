"""Packing tokenized documents into training sequences of one length.

Documents become token ids with an end mark. Those longer than a sequence are
cut so that all pieces but the first fill a sequence. The pieces are packed
best-fit decreasing: the longest first, each into the open sequence whose free
space it fills most tightly. A segment tree over free spaces finds that
sequence in a number of steps that grows with the logarithm of its length.

Every task packs its own share of the pieces, which leaves it at most a few
sequences that are not full.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagpulse.llm.texts import SLICE, read_table

LENGTH = 1024
END_ID = 2

# How byte_bpe_50k.tiktoken splits texts before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# The token that byte_bpe_50k.json adds to the ranks. Where a text holds it, it is one token.
SPECIAL = {"<|endoftext|>": 50256}


def byte_bpe(ranks: str, special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the lines of a ``.tiktoken`` file, with no special tokens by default."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT, mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs}, special_tokens=special or {}
    )


def tokenized(docs: DataFrame, ranks: str, length: int = LENGTH, end_id: int = END_ID, row: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's pieces of at most ``length`` tokens.

    ``ranks`` is the content of a ``.tiktoken`` file. ``ids`` holds the token
    ids as little-endian unsigned 32-bit integers; ``start`` counts the tokens
    before a piece. A null or empty text is one piece with just the end mark.
    The whole-number column ``row``, if named, is kept in front of these.
    """
    own = [row] if row else []
    fields = [*((name, pa.int64()) for name in [*own, "doc_id"]), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(byte_bpe(shared.value, SPECIAL).encode, allowed_special="all")
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                rows = []
                for *key, text in zip(*(c.to_pylist() for c in batch.slice(i, SLICE).columns)):
                    ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                    edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    rows += [(*key, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    schema = "".join(f"`{name}` long, " for name in [*own, "doc_id"]) + "piece int, start long, length long, ids binary"
    return docs.select(*(F.col(name).cast("long") for name in [*own, "doc_id"]), "text").mapInArrow(pieces, schema)


class OpenSequences:
    """Open sequences by free space, with a segment tree that knows which spaces occur."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, space: int, sequence: int) -> None:
        self._open[space].append(sequence)
        self._count(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes a sequence with the least free space of at least ``size``; its space and number."""
        node = self._leaves + size
        if not self._tree[node]:
            # Up to the first subtree on the right that has a sequence, then down to its leftmost one.
            while node & 1 or not self._tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._tree[2 * node] else 2 * node + 1
        space = node - self._leaves
        self._count(space, -1)
        return space, self._open[space].pop()

    def _count(self, space: int, change: int) -> None:
        node = self._leaves + space
        while node:
            self._tree[node] += change
            node >>= 1


def packed(pieces: DataFrame, length: int = LENGTH, apart: bool = False) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of ``length`` tokens.

    Pieces have ``doc_id, piece, length`` and may have more columns. Every
    sequence is filled from 0 without gaps. Spark's settings for shuffle
    partitions and their advisory size decide how many pieces a task packs.
    With ``apart``, pieces with the same ``doc_id`` never share a sequence, so that
    none repeats the text of a document that comes more than once.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*columns).repartition("doc_id", "piece", "length")
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    places = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([*ordered.schema.fields, *places])
    return ordered.mapInArrow(_best_fit(length, apart), schema)


def _best_fit(length: int, apart: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = OpenSequences(length)
        next_id = TaskContext.get().partitionId() << 33
        used: defaultdict[int, set[int]] = defaultdict(set)
        for batch in batches:
            places = []
            doc_ids = batch.column("doc_id").to_pylist() if apart else repeat(None)
            for size, doc_id in zip(batch.column("length").to_pylist(), doc_ids):
                others = used[doc_id] if doc_id is not None and size < length else set()
                passed = []
                while (found := free.take(size)) and found[1] in others:
                    passed.append(found)
                for space, sequence in passed:
                    free.add(space, sequence)
                if found:
                    space, sequence = found
                else:
                    space, sequence = length, next_id
                    next_id += 1
                others.add(sequence)
                places.append((sequence, length - space))
                if space > size:
                    free.add(space - size, sequence)
            sequences, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    return pack


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = tokenized(read_table(spark, folder, "documents", "doc_id", "text"), read_ranks())
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids.

    ``row`` tells rows with the same ``doc_id`` apart, such as the copies that a
    mix takes of a document. Their pieces lie in different sequences.
    """
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    return packed(tokenized(numbered, read_ranks(), row="row"), apart=True)
