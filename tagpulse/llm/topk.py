"""Exact top-k search by inner product.

Queries are dealt into tiles and candidates into shards of bounded size. Every
tile meets every shard in one cell, where matrix products give the scores and
a partial selection keeps each query's best. The short lists are then merged
in a tree, so no task gathers the lists of all shards at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import read_table

TILE = 1024
SHARD = 16_384
# Candidates scored in one matrix product.
STRIP = 4096
FAN_IN = 32
_OWN = np.iinfo(np.int64).min


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query.

    Both inputs have ``vec_id`` and a vector of integers ``vector``; other
    columns are ignored. Candidates with the query's own id, or with vectors of
    another length, take no part. Ties go to the smaller ``vec_id``. Repeated
    candidate rows count as rows of their own; a repeated query id is asked
    once, with its smallest vector. Scores must fit in 64 bits.
    """
    queries = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where("vec_id IS NOT NULL").select("vec_id", "vector")
    tiles = -(-queries.count() // TILE) or 1
    shards = -(-candidates.count() // SHARD) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    left = queries.select(F.col("vec_id").alias("id"), F.col("vector").alias("components"), dealt(tiles).alias("tile"), every(shards).alias("shard"))
    # New names keep the two sides apart where both come from one table.
    right = candidates.select(F.col("vec_id").alias("id"), F.col("vector").alias("components"), dealt(shards).alias("shard"), every(tiles).alias("tile"))
    cells = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard"))
    lists = cells.applyInArrow(_cell(k), "query_id long, node int, vec_id long, score long")
    while True:
        lists = _merged(lists.withColumn("node", (F.col("node") / FAN_IN).cast("int")), k)
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")


def _merged(lists: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _cell(k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), dtype=np.int64)]
        # A side without rows comes without columns.
        asked, offered = (_by_length(side) if len(side) else {} for side in (left, right))
        for length in asked.keys() & offered.keys():
            ids, vectors = offered[length]
            for i in range(0, len(ids), STRIP):
                found.append(_best(*asked[length], ids[i:i + STRIP], vectors[i:i + STRIP], k))
        query, vec, score = np.concatenate(found, axis=1)
        shard = np.full(len(query), key[1].as_py(), dtype=np.int32)
        return pa.table({"query_id": query, "node": shard, "vec_id": vec, "score": score})

    return search


def _by_length(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length, in order of the ids."""
    ids, vectors = rows["id"].to_numpy(), rows["components"].combine_chunks()
    lengths, order = vectors.value_lengths().to_numpy(), np.argsort(ids, kind="stable")
    groups = {}
    for length in np.unique(lengths):
        mine = order[lengths[order] == length]
        groups[int(length)] = ids[mine], vectors.take(pa.array(mine)).flatten().to_numpy().reshape(len(mine), length)
    return groups


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Query, candidate and score of each query's best in one strip, whose ids ascend."""
    largest = lambda m: np.abs(m.astype(float)).max(initial=0)
    if largest(queries) * largest(vectors) * queries.shape[1] < 2**53:
        scores = (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    else:
        scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = _OWN
    k = min(k, len(ids))
    last = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
    above, equal = scores > last, scores == last
    room = k - above.sum(axis=1, keepdims=True)
    row, column = np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room)))
    found = np.stack([query_ids[row], ids[column], scores[row, column]])
    return found[:, found[2] != _OWN]


def quantised(embedding: Column) -> Column:
    """Each component x as floor(256 x), or null where a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    rows = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    rows = rows.select("vec_id", quantised(F.col("embedding")).alias("vector")).where("vector IS NOT NULL")
    return top_k(rows.where("vec_id % 50 = 0"), rows, 5)
