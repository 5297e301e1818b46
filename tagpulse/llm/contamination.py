"""Passages of a test set in training texts, found with a positional inverted index.

The index is a table of segments. A segment covers the texts of about a million
words and lists, for each of its terms, the positions of that term. Any number of
test sets can be searched in the same index.

A test item is cut into windows of consecutive words. In each segment the search
starts from a window's rarest term: each of its positions, less the term's place in
the window, is a possible start. These starts are intersected with the lists of the
next rarest terms, moved in the same way, until none or only true occurrences are
left. A tolerance on the lists gives proximity matches.

Texts stay where they are read: neither building nor searching shuffles anything,
and a word or passage of very many texts has a list in each segment, never one list.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.texts import SLICE, read_table
from tagpulse.session import stored

WIDTH = 10
SLOP = 2
SEGMENT = 1 << 20
# Free positions between two texts, so that no window spans them.
GAP = 16
# Words of the test items that tasks hold at a time.
BLOCK = 1 << 21
# Possible starts that are looked at together.
STARTS = 1 << 20

# Letters and digits stay, A-Z in lower case, as do the bytes of all characters beyond ASCII.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of ASCII letters, digits and characters beyond ASCII, in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (``doc_id, text``), stored in the shared folder.

    One row for each segment: its documents with their numbers of words, its
    terms, and the positions of each term. Null texts have no words.
    """
    schema = "segment long, doc_ids array<bigint>, sizes array<bigint>, terms binary, counts binary, positions binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(texts.mapInArrow(_segments, schema), "positions")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = count(TaskContext.get().partitionId() << 33)
    numbers, ids, words, total = defaultdict(count().__next__), [], [], 0
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(i, SLICE).columns)):
                found = words_of(text)
                ids.append(doc_id)
                words.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
                total += len(found)
                if total >= SEGMENT:
                    yield _segment(next(number), numbers, ids, words)
                    numbers, ids, words, total = defaultdict(count().__next__), [], [], 0
    if ids:
        yield _segment(next(number), numbers, ids, words)


def _segment(number: int, numbers: dict[bytes, int], ids: list[int | None], words: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(w) for w in words])
    terms = np.concatenate(words)
    positions = np.arange(len(terms)) + GAP * np.repeat(np.arange(1, len(words) + 1), sizes)
    row = {
        "segment": pa.array([number], pa.int64()),
        "doc_ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "terms": pa.array([b" ".join(numbers)], pa.binary()),
        "counts": pa.array([np.bincount(terms, minlength=len(numbers)).astype("<u4").tobytes()], pa.binary()),
        "positions": pa.array([positions[np.argsort(terms, kind="stable")].astype("<u4").tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


class Windows(NamedTuple):
    """The distinct windows of test items.

    A row of ``terms`` holds term numbers; the last number fills up windows of
    short items. Window ``w`` occurs in ``items[starts[w]:starts[w + 1]]``.
    """

    numbers: dict[bytes, int]
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    ids: list[str]


def windows(ids: list[str], texts: list[bytes | None], width: int = WIDTH) -> Windows:
    """All windows of ``width`` words; an item of fewer words, but not none, is one window."""
    numbers = defaultdict(count().__next__)
    names, item_of = np.unique(np.array(ids, dtype=object).astype(str), return_inverse=True)
    rows, items = [np.zeros((0, width), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for item, text in zip(item_of, texts):
        found = np.array([numbers[w] for w in words_of(text)], dtype=np.int64)
        if len(found):
            padded = np.pad(found, (0, max(0, width - len(found))), constant_values=-1)
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, width))
            items.append(np.full(len(rows[-1]), item))
    terms, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([window.ravel(), np.concatenate(items)]), axis=1)
    terms[terms < 0] = len(numbers)
    return Windows(dict(numbers), terms, np.searchsorted(pairs[0], np.arange(len(terms) + 1)), pairs[1], names.tolist())


def _occurrences(lists: np.ndarray, span: int, tests: Windows, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Window, start, a position inside and exactness of each match in a segment.

    ``lists`` holds ``term * span + position`` in ascending order, so a term's
    list is a range of it and a binary search tells whether a position is there.
    """
    filler = len(tests.numbers)
    first = np.searchsorted(lists, np.arange(filler + 1) * span)
    size = np.append(np.diff(first), np.iinfo(np.int64).max)
    window = np.flatnonzero((size[tests.terms] > 0).all(axis=1))
    place = np.argsort(size[tests.terms[window]], axis=1, kind="stable")
    rarest = tests.terms[window, place[:, 0]]
    lists = np.append(lists, np.iinfo(np.int64).max)
    shifts = np.arange(-slop, slop + 1)
    load = np.cumsum(size[rarest]) * len(shifts) // STARTS
    for part in np.split(np.arange(len(window)), np.flatnonzero(np.diff(load)) + 1):
        n = size[rarest[part]]
        at = np.arange(n.sum()) + np.repeat(first[rarest[part]] - np.cumsum(n) + n, n)
        row, inside = np.repeat(part, n), lists[at] % span
        start = np.add.outer(shifts, inside - place[row, 0]).ravel()
        row, inside = np.tile(row, len(shifts)), np.tile(inside, len(shifts))
        exact = np.ones(len(row), dtype=bool)
        for rank in range(place.shape[1]):
            term = tests.terms[window[row], place[row, rank]]
            wanted = term * span + start + place[row, rank]
            near = lists[np.searchsorted(lists, wanted - slop)] <= wanted + slop
            exact &= (lists[np.searchsorted(lists, wanted)] == wanted) | (term == filler)
            keep = near | (term == filler)
            row, start, inside, exact = row[keep], start[keep], inside[keep], exact[keep]
        yield window[row], start, inside, exact


def _item_lists(doc: np.ndarray, window: np.ndarray, docs: int, tests: Windows) -> pa.Array:
    """For each document the ids of the items whose windows it holds."""
    n = tests.starts[window + 1] - tests.starts[window]
    at = np.arange(n.sum()) + np.repeat(tests.starts[window] - np.cumsum(n) + n, n)
    pairs = np.unique(np.stack([np.repeat(doc, n), tests.items[at]]), axis=1)
    edges = np.searchsorted(pairs[0], np.arange(docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(tests.ids, pa.string()).take(pa.array(pairs[1])))


def _search(segment: dict, tests: Windows, slop: int) -> pa.RecordBatch:
    sizes = np.array(segment["sizes"], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes + GAP * np.arange(1, len(sizes) + 1)
    # A window moved to a wrong start may reach beyond the positions, but not into those of another term.
    span = int(begins[-1] + sizes[-1]) + 2 * GAP + tests.terms.shape[1]
    numbers = np.array([tests.numbers.get(t, -1) for t in segment["terms"].split()], dtype=np.int64)
    term = np.repeat(numbers, np.frombuffer(segment["counts"], "<u4"))
    known = term >= 0
    lists = np.sort(term[known] * span + np.frombuffer(segment["positions"], "<u4")[known])
    found = [np.zeros(0, dtype=np.int64)] * 3, *_occurrences(lists, span, tests, slop)
    window, start, inside = (np.concatenate([f[i] for f in found]) for i in range(3))
    exact = np.concatenate([np.zeros(0, dtype=bool), *(f[3] for f in found[1:])])
    doc = np.searchsorted(begins, inside, side="right") - 1
    # Where windows begin less where they end, added up, is above 0 inside of them.
    length = (tests.terms < len(tests.numbers)).sum(axis=1)[window[exact]]
    change = np.bincount(start[exact], minlength=span + 1) - np.bincount(start[exact] + length, minlength=span + 1)
    covered = np.diff(np.cumsum(change) > 0, prepend=False)
    edges = np.flatnonzero(covered).reshape(-1, 2)
    of = np.searchsorted(begins, edges[:, 0], side="right") - 1
    edges = edges - begins[of, None]
    spans = pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["start", "end"])
    offsets = np.searchsorted(of, np.arange(len(sizes) + 1)).astype(np.int32)
    row = {
        "segment": pa.array(np.full(len(sizes), segment["segment"])), "place": pa.array(np.arange(len(sizes))),
        "doc_id": pa.array(segment["doc_ids"], pa.int64()), "n_words": pa.array(sizes),
        "spans": pa.ListArray.from_arrays(pa.array(offsets), spans),
        "items": _item_lists(doc[exact], window[exact], len(sizes), tests),
        "near_items": _item_lists(doc, window, len(sizes), tests),
    }
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def search(segments: DataFrame, tests: DataFrame, width: int = WIDTH, slop: int = SLOP) -> DataFrame:
    """``doc_id, n_words, spans, items, near_items`` for each document of an index.

    ``tests`` has ``item_id, text``. ``spans`` lists the stretches of words,
    counted from 0, that windows of ``width`` words cover, and ``items`` the ids,
    as text, of the items they come from. ``near_items`` also lists items that have
    a window whose words all stand within ``slop`` words of their places. Rows
    without an item id or a text are left out; rows that share an id are one item.

    A large test set is searched in blocks of items, each of which tasks can hold.
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must be from 0 to {GAP - 1}, got {slop}")
    spark = segments.sparkSession
    tests = tests.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    blocks = -(-(tests.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * BLOCK)) or 1
    schema = "segment long, place long, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>, near_items array<string>"

    def run(block: int) -> DataFrame:
        rows = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(windows(rows["item_id"].to_pylist(), rows["text"].to_pylist(), width))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield _search(batch.slice(i, 1).to_pylist()[0], shared.value, slop)

        return segments.mapInArrow(found, schema)

    found = [run(block) for block in range(blocks)]
    if blocks == 1:
        return found[0].drop("segment", "place")
    every = reduce(DataFrame.unionByName, found).groupBy("segment", "place")
    joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
    return every.agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        _merged(F.flatten(F.collect_list("spans"))).alias("spans"), joined("items"), joined("near_items"),
    ).drop("segment", "place")


def _merged(spans: Column) -> Column:
    """Spans in order, with those that touch joined."""

    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = F.coalesce(last["end"] >= s["start"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: bigint, end: bigint>>"), add)


def n_covered(spans: Column | str) -> Column:
    """The number of words in spans that do not overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the table ``benchmark``.

    ``n_near_items`` counts the items with a passage whose words may be moved a little.
    """
    segments = index(read_table(spark, folder, "documents", "doc_id", "text"))
    found = search(segments, read_table(spark, folder, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", n_covered("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
