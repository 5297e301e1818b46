"""Mixing sources to target weights in blocks of equal size.

Each source gets a target number of words from its weight. Targets are handed
out as whole blocks by the Sainte-Laguë method: the next block always goes to
the highest quotient ``claim / (2 * blocks so far + 1)``, first among sources,
then among the shards of a source. A shard lays its documents end to end in a
seeded order on a circle and takes its quota as one run of blocks from a seeded
start, so a document is taken at most once more than any other of its shard.

Only one row for each source and shard reaches Spark's driver. The number of
shards does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import WORD, read_table, with_text
from tagpulse.session import stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK = 16
SHARDS = 256


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MOST_COPIES) -> np.ndarray:
    """``total`` shared by weight; what a source cannot take beyond ``most`` times its size goes to the others."""
    limit = most * sizes
    full = sizes == 0
    while True:
        left = np.where(full, 0.0, weights)
        share = np.where(full, limit, (total - limit[full].sum()) * left / max(left.sum(), 1e-300))
        over = ~full & (share > limit)
        if not over.any():
            return share
        full |= over


def apportion(claims: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Laguë seats for ``claims``, none above ``most``; ties go to the earlier claim.

    Halving finds a divisor that gives all seats but those of equal last
    quotients, which are then handed out in order.
    """
    most = np.where(claims > 0, most, 0)
    seats = int(min(seats, most.sum()))
    given = lambda divisor: np.minimum(np.floor(claims / divisor + 0.5), most).astype(np.int64)
    low = claims[claims > 0].min(initial=1) / (most.max(initial=0) + 1)
    high = 2.0 * claims.max(initial=0) + 1
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    quota = given(high)
    while missing := seats - int(quota.sum()):
        quotient = np.where(quota < most, claims / (2 * quota + 1), 0)
        best = np.argsort(-quotient, kind="stable")[:missing]
        quota[best[quotient[best] > 0]] += 1
    return quota


def shard_quotas(shards: list[tuple[str | None, int, int]], weights: tuple[float, ...], share: float) -> list[tuple]:
    """Source size, source target and quota in words for each source, shard and shard size.

    Sources in order of their code points, null last, take the weights in turn,
    those without words included.
    """
    names = sorted({s for s, _, _ in shards}, key=lambda s: (s is None, s or ""))
    code = np.array([names.index(s) for s, _, _ in shards], dtype=int)
    own = np.array([size for _, _, size in shards], dtype=np.int64)
    size = np.bincount(code, own, minlength=len(names))
    target = targets(size, np.resize(np.array(weights), len(names)), share * size.sum())
    most = np.ceil(MOST_COPIES * own / BLOCK).astype(np.int64)
    blocks = apportion(target, round(target.sum() / BLOCK), np.bincount(code, most, minlength=len(names)).astype(np.int64))
    quota = np.zeros(len(shards), dtype=np.int64)
    for source in range(len(names)):
        mine = code == source
        quota[mine] = apportion(own[mine].astype(float), blocks[source], most[mine])
    quota = np.minimum(BLOCK * quota, MOST_COPIES * own)
    return list(zip(size[code].astype(int).tolist(), target[code].tolist(), quota.tolist()))


def n_words(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed(docs: DataFrame, size: Column, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
          share: float = SHARE) -> DataFrame:
    """``row, size, source_size, target, parts`` for each row of ``docs``, which is kept as the struct ``row``.

    ``size`` is the number of words of a row. ``parts`` lists what the mix
    takes of it as ``struct<first, words>``, a whole copy being ``0, size``. A
    row of size 0 has no parts; repeated rows are taken like any others.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))
    shard = F.pmod(F.xxhash64(docs["doc_id"], size, F.lit(seed)), F.lit(SHARDS)).cast("int")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), size.alias("size"), source.alias("source"), shard.alias("shard"))
    sums = rows.groupBy("source", "shard").agg(F.sum("size").alias("n")).orderBy("source", "shard").collect()
    quotas = shard_quotas([(r["source"][1:] if r["source"] else None, r["shard"], r["n"]) for r in sums], weights, share)
    table = spark.createDataFrame(
        # A shard without words takes nothing; counting it as one word keeps divisors above 0.
        [(r["source"], r["shard"], max(r["n"], 1), *q) for r, q in zip(sums, quotas)],
        "source string, shard int, n long, source_size long, target double, quota long",
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("row.doc_id", F.lit(seed), F.lit("order")), "row.doc_id", "size")
    placed = rows.join(table, ["source", "shard"]).withColumn(
        "at", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    # The run of blocks covers the circle of n words ``quota div n`` times and then the words from ``start`` to ``stop``.
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.ceil(F.col("n") / BLOCK)) * BLOCK
    placed = placed.withColumn("start", start).withColumn("stop", start + F.col("quota") % F.col("n"))
    end = F.col("at") + F.col("size")
    first = F.greatest("at", "start")
    part = lambda a, b: F.struct((a - F.col("at")).alias("first"), (b - a).alias("words"))
    whole = F.array_repeat(part(F.col("at"), end), F.expr("int(quota div n)"))
    rest = F.array(part(first, F.least(end, "stop")), part(F.col("at"), F.least(end, F.col("stop") - F.col("n"))))
    parts = F.filter(F.concat(whole, rest), lambda p: p["words"] > 0)
    return placed.select("row", "size", "source_size", "target", F.coalesce(parts, F.array()).alias("parts"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the target of its source.

    A source without words has a size and target of 0.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return mixed(sized, sized["size"]).select(
        "row.doc_id", "size", "source_size", "target", taken.alias("taken"),
    )


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as the mix takes them: one row for each whole copy or part of a document."""
    parts = mixed(docs, n_words(docs["text"])).select("row", "size", F.explode("parts").alias("part"))
    # Each piece is a word with the space behind it, so a part keeps its own spacing.
    text = F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", "")
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, (F.col("part.first") + 1).cast("int"), F.col("part.words").cast("int")), "")
    text = F.when(F.col("part.words") == F.col("size"), F.col("row.text")).otherwise(cut)
    taken = parts.select("row", text.alias("text")).select("row.*", F.col("text").alias("taken text"))
    return with_text(taken, F.col("taken text")).select(*docs.columns)
