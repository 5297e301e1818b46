"""Aligning the tokens that two tokenizers cut from the same texts.

Both token lists of a text cover the same bytes. A dictionary for each list maps
the byte offsets at which tokens end to their places in the list. The offsets in
both dictionaries, in order, cut the lists into groups that cover the same bytes.
Tokens of a group are linked where their bytes overlap.

Neither tokenizer joins what stands before a space to the space, so texts are cut
there, and parts that repeat are encoded once in a task.

How many texts link a pair of tokens is counted over the whole corpus. Texts are
held in blocks, and only the distinct pairs of a block are shuffled to be counted
and back, so a pair that nearly all texts hold costs one row for each block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagpulse.llm.packing import byte_bpe, read_ranks
from tagpulse.llm.texts import SLICE, read_table, tokenizer_file
from tagpulse.session import stored

# Characters of distinct parts after which a task starts to collect them anew.
CACHED = 6_000_000
# Distinct links of the texts in one block.
BLOCK = 1 << 22
_CUT = re.compile(r"(?<=[\w!-~])(?= )")


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of parts of texts, each of which begins with a space; ``tokens`` holds each id's bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_level(ranks: str) -> Tokenizer:
    """A byte-level BPE from the content of a ``.tiktoken`` file."""
    encoding = byte_bpe(ranks)
    return Tokenizer(lambda parts: [*map(encoding.encode_ordinary, parts)], [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)])


def pieces(model: bytes) -> Tokenizer:
    """A sentencepiece model, which puts a space before a text itself."""
    own = SentencePieceProcessor(model_proto=model)
    names = map(own.id_to_piece, range(own.get_piece_size()))
    tokens = [bytes([int(n[3:5], 16)]) if own.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    space = own.piece_to_id("▁")
    # Alone, a space gives no token.
    encode = lambda parts: [ids or [space] for ids in own.encode([part[1:] for part in parts], num_threads=1)]
    return Tokenizer(encode, tokens)


def shared_ends(left_ends: list[int], right_ends: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list lie before each offset at which tokens of both end."""
    left, right = dict(zip(left_ends, count(1))), dict(zip(right_ends, count(1)))
    ends = sorted(left.keys() & right.keys())
    return [left[end] for end in ends], [right[end] for end in ends]


class Alignment(NamedTuple):
    """Numbers of tokens and groups, the ids of each group as text, and the links as 64-bit integers.

    A link is ``left id * size of the right vocabulary + right id``.
    """

    n_left: int
    n_right: int
    n_groups: int
    listed: str
    links: bytes


class Aligner:
    """Aligns texts part by part. Parts that are new to it are aligned together, as one long text."""

    def __init__(self, left: Tokenizer, right: Tokenizer):
        self.sides, self.size = (left, right), len(right.tokens)
        self.lengths = [np.array([*map(len, side.tokens)]) for side in self.sides]
        # Each id as text inside and at the end of its side of a group.
        self.names = [f"{i}{mark}" for side, last in ((left, "|"), (right, ";")) for i in range(len(side.tokens)) for mark in (",", last)]
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def align(self, texts: list[str | None]) -> Iterator[Alignment]:
        """The tokens of each text with a space before it; none where its bytes are not kept."""
        cut = [_CUT.split(f" {text}") if text else [] for text in texts]
        every = {part for parts in cut for part in parts}
        if self.held > CACHED:
            self.known, self.held = {}, 0
        self._learn([part for part in every if part not in self.known])
        for parts in cut:
            found = [*map(self.known.__getitem__, parts)]
            if not found or None in found:
                yield Alignment(0, 0, 0, "", b"")
                continue
            n_left, n_right, n_groups, listed, links = zip(*found)
            yield Alignment(sum(n_left), sum(n_right), sum(n_groups), "".join(listed)[:-1], b"".join(links))

    def _learn(self, parts: list[str]) -> None:
        self.held += sum(map(len, parts))
        encoded = [side.encode(parts) for side in self.sides]
        spelled = [[b"".join(map(side.tokens.__getitem__, ids)) for ids in found] for side, found in zip(self.sides, encoded)]
        self.known.update(dict.fromkeys(parts))
        kept = [i for i, part in enumerate(parts) if spelled[0][i] == spelled[1][i] == part.encode()]
        if not kept:
            return
        sizes = [np.array([len(found[i]) for i in kept]) for found in encoded]
        left, right = (np.fromiter(chain.from_iterable(found[i] for i in kept), np.int64, n.sum()) for found, n in zip(encoded, sizes))
        left_ends, right_ends = (np.cumsum(n[ids]) for n, ids in zip(self.lengths, (left, right)))
        left_cut, right_cut = map(np.array, shared_ends(left_ends.tolist(), right_ends.tolist()))
        # Between two ends of any tokens lie bytes that exactly one pair of tokens shares.
        ends = np.union1d(left_ends, right_ends)
        links = (left[np.searchsorted(left_ends, ends)] * self.size + right[np.searchsorted(right_ends, ends)]).tobytes()
        # Every group lists its left ids before its right ones.
        names = np.empty(len(left) + len(right), dtype=np.int64)
        at_left = np.arange(len(left)) + np.repeat(np.append(0, right_cut[:-1]), np.diff(left_cut, prepend=0))
        at_right = np.arange(len(right)) + np.repeat(left_cut, np.diff(right_cut, prepend=0))
        names[at_left], names[at_right] = 2 * left, 2 * (len(self.lengths[0]) + right)
        names[at_left[left_cut - 1]] += 1
        names[at_right[right_cut - 1]] += 1
        names = [*map(self.names.__getitem__, names.tolist())]
        # Where each part ends among the tokens, groups and links.
        last = np.cumsum(sizes[0])
        groups = np.diff(np.searchsorted(left_cut, last, side="right"), prepend=0).tolist()
        linked = (8 * np.searchsorted(ends, left_ends[last - 1], side="right")).tolist()
        listed = np.cumsum(sizes[0] + sizes[1]).tolist()
        for i, a, b, n_left, n_right, n, c, d in zip(kept, [0, *listed], listed, *(n.tolist() for n in sizes), groups, [0, *linked], linked):
            self.known[parts[i]] = (n_left, n_right, n, "".join(names[a:b]), links[c:d])


def _aligned(files: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
    types = [*[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary()]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = files.value
        aligner = Aligner(byte_level(ranks), pieces(model))
        block, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for i in range(0, len(batch), SLICE):
                rows = []
                ids, texts = (c.to_pylist() for c in batch.slice(i, SLICE).columns)
                for doc_id, (*numbers, listed, links) in zip(ids, aligner.align(texts)):
                    distinct, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                    digest = sha256(listed.encode()).hexdigest() if listed else ""
                    rows.append((block, doc_id, *numbers, len(links) // 8, digest, distinct.tobytes(), times.astype(np.uint32).tobytes()))
                    held += len(distinct)
                    if held >= BLOCK:
                        block, held = block + 1, 0
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return align


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each block hold each link; a block that is read in parts gives rows for each part."""
    held, size, block = [], 0, None

    def counted() -> pa.RecordBatch:
        link, docs = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(link), block)), pa.array(link), pa.array(docs)], ["block", "link", "docs"])

    for batch in batches:
        for number, links in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and (number != block or size >= BLOCK):
                yield counted()
                held, size = [], 0
            block = number
            held.append(np.frombuffer(links.as_buffer(), np.int64))
            size += len(held[-1])
    if held:
        yield counted()


def _link_sums(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of the texts of a block, from the counts of all its links."""
    kept = docs.drop_columns(["block", "links", "times"])
    n_best, count_sum = np.zeros(len(docs), dtype=np.int64), np.zeros(len(docs), dtype=np.int64)
    if len(counts):
        link, first = np.unique(counts["link"].to_numpy(), return_index=True)
        total, best = counts["total"].to_numpy()[first], counts["best"].to_numpy()[first]
        for i, (links, times) in enumerate(zip(docs["links"], docs["times"])):
            at = np.searchsorted(link, np.frombuffer(links.as_buffer(), np.int64))
            times = np.frombuffer(times.as_buffer(), np.uint32).astype(np.int64)
            n_best[i], count_sum[i] = times @ best[at], times @ total[at]
    return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def aligned(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers, A and B, correspond in each of ``docs`` (``doc_id, text``).

    ``ranks`` is the content of a ``.tiktoken`` file, which makes A, and ``model``
    that of a sentencepiece file, which makes B. Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256,
    n_best, count_sum``. A link's count is the number of texts that hold its pair
    of ids. ``count_sum`` adds the counts of a text's links up, and ``n_best`` is
    the number of links with the highest count of their A token. Null and empty
    texts, and those whose bytes a tokenizer does not keep, have no tokens.
    """
    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary"
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligned(files), schema), "aligned")
    in_block = texts.select("block", "links").mapInArrow(_block_links, "block long, link long, docs long")
    total = in_block.groupBy("link").agg(F.sum("docs").alias("total"))
    left = Window.partitionBy(F.expr(f"link div {len(pieces(model).tokens)}"))
    total = total.withColumn("best", F.col("total") == F.max("total").over(left))
    counts = in_block.select("block", "link").join(total, "link")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_link_sums, result)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level and sentencepiece tokens of every document correspond."""
    found = aligned(read_table(spark, folder, "documents", "doc_id", "text"), read_ranks(), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
