"""Graph steps over hashtag co-occurrence, written as iterated DataFrame joins.

Pairs are built inside each tweet from its sorted distinct tags and counted
with an ordinary partial aggregation.

Iterative algorithms keep their state in small per-node tables and cut the
lineage with ``checkpoint()`` (written to the session's checkpoint folder),
so a lost executor never replays more than one round. A hub node with many
neighbours is a hot join key; adaptive execution splits such skewed join
partitions, and every aggregation is partial before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import checkpointed


def cooccurrence(tag_lists: DataFrame, tags_col: str = "tags") -> DataFrame:
    """``tag_a, tag_b, tweets``: rows whose tag list holds both tags, with ``tag_a < tag_b``.

    A list is unfolded by its first tag and then by the rest, so no row ever
    holds all pairs of a long list.
    """
    tags = F.array_sort(F.array_distinct(F.col(tags_col)))
    first = tag_lists.select(tags.alias("tags")).select("tags", F.posexplode("tags").alias("at", "tag_a"))
    rest = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = first.select("tag_a", F.explode(rest).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("tweets"))


def undirected(edges: DataFrame, a: str = "tag_a", b: str = "tag_b", *extra: str) -> DataFrame:
    """Both directions of each edge as ``src, dst`` (plus ``extra`` columns)."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    bwd = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(bwd)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src, dst`` in any direction.
    Alternating star contraction: a round first links every larger neighbour of
    a node to the smallest one, then every smaller neighbour. Each round keeps
    the components and shortens all paths, so a chain of n nodes takes a number
    of rounds that grows with log n. When a round changes nothing, every node
    points at the smallest node of its component.
    """
    links = checkpointed(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct()
    )
    before = None
    while before != (before := _fingerprint(links)):
        links = checkpointed(_small_star(_large_star(links)))
    return nodes.join(links, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(low, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    moved = links.join(low, "node").where(F.col("other") != F.col("low"))
    return (
        moved.select(F.col("other").alias("node"), F.col("low").alias("other"))
        .unionByName(low.withColumnRenamed("low", "other"))
        .distinct()
    )


def followed_steps(steps: DataFrame) -> DataFrame:
    """``node, last``: where each node ends that leads to another one, and that perhaps to a next.

    ``steps`` has one row for each such ``node`` with the ``last`` one known so far,
    and no circles. Every round doubles the steps taken, so few are needed.
    """
    while True:
        onward = steps.select(F.col("node").alias("last"), F.col("last").alias("next"))
        moved = checkpointed(steps.join(onward, "last", "left").select(
            "node", F.coalesce("next", "last").alias("last"), F.col("next").isNotNull().alias("moved")
        ))
        steps = moved.select("node", "last")
        if moved.where("moved").isEmpty():
            return steps


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, check_every: int = 5) -> DataFrame:
    """``node, rank`` for a weighted graph given as directed ``src, dst, w`` rows.

    Power iteration ``r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u)`` from the
    uniform vector until no rank moves by more than ``tol`` in a round. Every
    node must have an out-edge (true for an undirected graph).
    """
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    norm = checkpointed(norm)
    nodes = checkpointed(norm.select(F.col("src").alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = (1.0 - damping) / n
    ranks = checkpointed(nodes.withColumn("rank", F.lit(1.0 / n)))

    def step(r: DataFrame) -> DataFrame:
        contrib = norm.join(r.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        return contrib.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))

    while True:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        prev = checkpointed(ranks)
        ranks = checkpointed(step(prev))
        delta = (
            ranks.join(prev.withColumnRenamed("rank", "old"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        if delta is not None and delta <= tol:
            return ranks
