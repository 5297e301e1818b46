"""Words of a corpus grouped with their likely misspellings.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Comparing all words is out of the question, and so is a join on all possible
edits, as nearly none of them is a word. So the vocabulary is put into Bloom
filters, one for each word length, which tasks hold in memory. Each word's edits
are generated and probed there, and only those that may be words are shuffled to a
join with the vocabulary, which removes the filters' false positives.

A filter consists of blocks of 64 bits, and a word sets a few bits of one block, so
a probe reads memory once. Edits are never spelled out for probing: the hash of a
word is a sum over its letters, and that of an edit follows from it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import SLICE
from tagpulse.operators.graph import followed_steps
from tagpulse.session import stored

# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
# The filters that tasks hold at a time: 32 MB, for as many words as leave few false positives.
MOST_BLOCKS = 1 << 22
WORDS_PER_BLOCK = 2.5
# Words whose edits are probed together.
PROBED = 4096

# Letters of Latin-1 stay, A-Z in lower case; × and ÷ count as letters.
_LETTERS = bytes(c if c >= 0xC0 or chr(c).isascii() and chr(c).isalpha() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1: runs of the letters A-Z, a-z and À-ÿ, of which A-Z become lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def vocabulary(texts: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: the words of a column ``text`` with their occurrences, without short and rare ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for i in range(0, len(batch), SLICE):
                for text in batch.column(0).slice(i, SLICE).to_pylist():
                    counts.update(words_of(text))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = texts.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


# An odd base has an inverse modulo 2**64, which moves the letters behind a deleted one.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(length: int) -> np.ndarray:
    return np.array([pow(_BASE, i, 1 << 64) for i in range(length)], dtype=np.uint64)


def _letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash."""
    x = _mixed(hashes)
    one, low = np.uint64(1), np.uint64(63)
    bits = (one << (x & low)) | (one << ((x >> np.uint64(6)) & low)) | (one << ((x >> np.uint64(12)) & low)) | (one << ((x >> np.uint64(18)) & low))
    return ((x >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


class Filters(NamedTuple):
    """Blocked Bloom filters of the words of each length, and all letters that occur."""

    blocks: dict[int, np.ndarray]
    letters: np.ndarray

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        block, bits = _places(hashes, len(self.blocks[length]))
        return self.blocks[length][block] & bits == bits

    def edits(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Number of a word and an edit that may be a word too.

        Only deletions and replacements by later letters are tried: other edits
        lead from the other word of a pair to this one.
        """
        length = len(words[0])
        codes, powers = _letters(words, length), _powers(length)
        values = _mixed(codes.astype(np.uint64) + np.uint64(1)) * powers
        until = np.cumsum(values, axis=1, dtype=np.uint64)
        whole = until[:, -1]
        if length - 1 in self.blocks:
            for i in range(length):
                shorter = until[:, i] - values[:, i] + (whole - until[:, i]) * _INVERSE
                found = self.may_hold(length - 1, shorter)
                if i + 1 < length:
                    # Of equal letters in a row, one deletion is enough.
                    found &= codes[:, i] != codes[:, i + 1]
                yield from ((w, words[w][:i] + words[w][i + 1:]) for w in np.flatnonzero(found).tolist())
        if length not in self.blocks:
            return
        replacing = _mixed(self.letters.astype(np.uint64) + np.uint64(1))
        for i in range(length):
            hashes = (whole - values[:, i])[:, None] + replacing * powers[i]
            found = self.may_hold(length, hashes) & (self.letters > codes[:, i, None])
            yield from ((w, words[w][:i] + chr(self.letters[c]) + words[w][i + 1:]) for w, c in np.argwhere(found).tolist())


def _filters(words: DataFrame, total: int) -> Filters:
    """Filters of ``words``, whose size follows from the words of each length."""
    share = min(1.0, MOST_BLOCKS * WORDS_PER_BLOCK / total) / WORDS_PER_BLOCK
    sizes = {r["length"]: max(1, int(r["count"] * share)) for r in words.groupBy(F.length("word").alias("length")).count().collect()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in chain.from_iterable(_by_length(batch.column(0).to_pylist()) for batch in batches):
            length = len(found[0])
            hashes = (_mixed(_letters(found, length).astype(np.uint64) + np.uint64(1)) * _powers(length)).sum(axis=1, dtype=np.uint64)
            block, bits = _places(hashes, sizes[length])
            columns = pa.array(np.full(len(found), length)), pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))
            yield pa.RecordBatch.from_arrays(list(columns), ["length", "block", "bits"])

    placed = words.select("word").mapInArrow(place, "length long, block long, bits long")
    used = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (used[c].to_numpy() for c in ("length", "block", "bits"))
    blocks = {n: np.zeros(size, dtype=np.uint64) for n, size in sizes.items()}
    for n, filled in blocks.items():
        filled[block[length == n]] = bits[length == n].view(np.uint64)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().toArrow()["letter"].to_pylist()
    return Filters(blocks, np.array(sorted(map(ord, filter(None, letters))), dtype=np.uint32))


def _by_length(words: Iterable[str]) -> Iterator[list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for found in groups.values():
        yield from (found[i:i + PROBED] for i in range(0, len(found), PROBED))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words that differ by one letter, once.

    ``words`` has distinct ``word`` and ``n``. A vocabulary too large for one set
    of filters is split over several, and the edits are probed in each of them.
    """
    spark, total = words.sparkSession, words.count()
    rounds = -(-total // int(MOST_BLOCKS * WORDS_PER_BLOCK)) or 1

    def run(part: int) -> DataFrame:
        members = words.where(F.pmod(F.xxhash64("word"), F.lit(rounds)) == part)
        shared = spark.sparkContext.broadcast(_filters(members, max(1, -(-total // rounds))))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_of = dict(zip(*(c.to_pylist() for c in batch.columns)))
                for found in _by_length(n_of):
                    pairs = [(found[w], edit) for w, edit in shared.value.edits(found)]
                    columns = [[w for w, _ in pairs], [n_of[w] for w, _ in pairs], [edit for _, edit in pairs]]
                    types = pa.string(), pa.int64(), pa.string()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "near"])

        # Probing takes far longer than reading, so even a small vocabulary is spread over many tasks.
        spread = words.select("word", "n").repartition(-(-total // (4 * PROBED)) or 1)
        possible = spread.mapInArrow(probe, "word string, n long, near string")
        return possible.join(members.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")

    return reduce(DataFrame.unionByName, map(run, range(rounds))).select("word", "n", "near", "near_n")


def variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word with the spelling it probably stands for.

    ``words`` has distinct ``word`` and ``n``; without rows there is no result.
    ``form`` is the most frequent word near to it, ties going to the first in
    code-point order, if that is at least ``ratio`` times as frequent; otherwise it
    is null. Forms may have forms themselves: ``root`` is the last of them.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio}")
    words = stored(words.select("word", "n"), "vocabulary")
    sides = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    both = near_words(words).select(F.explode(F.array(sides("word", "near", "near_n"), sides("near", "word", "n"))).alias("pair")).select("pair.*")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.less")).alias("near_n"))
    misspelt = F.col("near_n") >= ratio * F.col("n")
    found = stored(near.select("word", "n", "n_near", *[F.when(misspelt, F.col(a)).alias(b) for a, b in (("near", "form"), ("near_n", "form_n"))]), "forms")
    roots = followed_steps(found.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("last")))
    return found.join(roots.toDF("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

