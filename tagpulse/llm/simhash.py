"""Near-duplicates by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked texts
form groups. Finding the links needs no comparison of all pairs:

- A fingerprint is cut into 32 segments of two bits. Its embedding holds how
  many bits are set in each segment, as 00, 01 or 11, so the Manhattan distance
  of two embeddings is the number of bits in which they differ. It is never
  larger than the distance of the fingerprints.
- The segments form ``GROUPS`` groups. At distance ``d`` at most ``d`` groups
  differ, so two near embeddings agree in at least ``GROUPS - d`` of them and
  share a cell of the grid that these groups span.
- Within a cell, the Manhattan distance rules out most pairs, and the
  fingerprints themselves decide the rest.

Only distinct fingerprints are compared, and a cell gives a tree of links, not
all its pairs, so thousands of copies cost no more than their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.texts import per_text, read_table
from tagpulse.operators.graph import connected_components
from tagpulse.session import stored

HASH_SEED = 42
SMALL_CELL = 32
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at a time.
_CHUNK = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A text shorter than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _CHUNK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[i:i + _CHUNK], stops[i:i + _CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    return per_text(lambda: lambda t: fingerprint_of(t, shingle), "bigint", pa.int64())(text)


def _embedding(fp: Column) -> Column:
    """Each two-bit segment's number of set bits, written as 00, 01 or 11."""
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))


def _cells(embedding: Column, distance: int, groups: int) -> Column:
    """The grid cells of an embedding: one for each choice of groups that must agree."""
    edges = [2 * round(32 * g / groups) for g in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    picks = [signed(sum(pick)) for pick in combinations(masks, groups - distance)]
    return F.array(*[F.xxhash64(embedding.bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(picks)])


def links(fingerprints: DataFrame, distance: int = 4, groups: int | None = None) -> DataFrame:
    """``src, dst``: links that join all fingerprints reachable over at most ``distance`` bits.

    ``fingerprints`` has distinct values ``fp``. More ``groups`` give smaller
    cells and more copies of each fingerprint; the default is ``distance + 2``.
    """
    embedding = _embedding(F.col("fp"))
    placed = fingerprints.select("fp", embedding.alias("counts"))
    placed = placed.select("fp", "counts", F.explode(_cells(F.col("counts"), distance, groups or distance + 2)).alias("cell"))
    found = placed.repartition("cell").sortWithinPartitions("cell", "fp").mapInArrow(_link_cells(distance), "src long, dst long")
    return found.distinct()


def _link_cells(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the members of each cell; rows come sorted by cell, and a cell may span batches."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("cell", "fp", "counts")])
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            if last:
                yield _edges(np.concatenate([*held, rows[:, :last]], axis=1), distance)
                held = []
            held.append(rows[:, last:])
        if held:
            yield _edges(np.concatenate(held, axis=1), distance)

    return link


def _edges(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    cell, fp, counts = rows
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    src, dst = [], []
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for step in range(1, min(SMALL_CELL, int(sizes.max(initial=0)))):
        at = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
        at = at[np.bitwise_count((counts[at] ^ counts[at + step]).view(np.uint64)) <= distance]
        at = at[np.bitwise_count((fp[at] ^ fp[at + step]).view(np.uint64)) <= distance]
        src.append(fp[at])
        dst.append(fp[at + step])
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        for a, near in _trees(fp[start:start + size], counts[start:start + size], distance):
            src.append(np.full(len(near), a))
            dst.append(near)
    empty = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *x])) for x in (src, dst)], ["src", "dst"])


def _trees(fp: np.ndarray, counts: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that span each connected part of a cell; a linked member is not compared with later ones."""
    while len(fp):
        waiting = [(fp[0], counts[0])]
        fp, counts = fp[1:], counts[1:]
        while waiting and len(fp):
            a, a_counts = waiting.pop()
            near = np.bitwise_count((counts ^ a_counts).view(np.uint64)) <= distance
            if near.any():
                near[near] = np.bitwise_count((fp[near] ^ a).view(np.uint64)) <= distance
            if near.any():
                yield a, fp[near]
                waiting.extend(zip(fp[near], counts[near]))
                fp, counts = fp[~near], counts[~near]


def _with_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with ``component``, the smallest fingerprint that links lead to, and ``component_id``, the smallest id."""
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    found = connected_components(first.select(F.col("fp").alias("node")), links(first.select("fp"), distance))
    named = first.join(found.withColumnRenamed("node", "fp"), "fp")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "component").drop("first"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits. ``component_id`` is the smallest ``doc_id`` that links lead to. Null
    and empty texts have fingerprint 0; a repeated id keeps one row for each of
    its rows. A group whose ids are all null has a null ``component_id``.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fp")), "fingerprints")
    return _with_groups(prints, distance).select("doc_id", "fp", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicate_groups(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    An id may stand for several texts, and each of them counts as a document of
    its own. One without an id stays only where none of its group has an id.
    """
    content = F.xxhash64("text")
    prints = stored(docs.select("doc_id", content.alias("content"), fingerprint("text").alias("fp")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content"))
    keep = _with_groups(prints, 4).groupBy("component").agg(first.alias("first")).select("first.doc_id", "first.content")
    same = docs["doc_id"].eqNullSafe(keep["doc_id"]) & (content == keep["content"])
    kept = docs.join(keep, same, "left_semi").withColumn("content of text", content)
    return kept.dropDuplicates(["doc_id", "content of text"]).select(*docs.columns)
