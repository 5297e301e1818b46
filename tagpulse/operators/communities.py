"""Communities of a weighted graph, found by raising its modularity.

In each round a random half of the nodes move to the neighbouring community that raises
modularity most; as the others stay, two nodes seldom swap places. When few still move,
communities become the nodes of a smaller graph and the search goes on there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.graph import connected_components, undirected
from tagpulse.session import stored

# A level ends when less than this share of its nodes moved in two rounds, or after this many rounds.
SETTLED = 0.02
ROUNDS = 10
_log = logging.getLogger(__name__)


def _moved(links: DataFrame, state: DataFrame, total: int, turn: int) -> DataFrame:
    """``state`` (``node, degree, community``) after one round, and whether each node ``moved``."""
    near = links.join(state.select(F.col("node").alias("dst"), "community"), "dst").select("src", "community", "w")
    own = state.select(F.col("node").alias("src"), "community", F.lit(0).cast("long").alias("w"))
    near = near.unionByName(own).groupBy("src", "community").agg(F.sum("w").alias("w"))
    sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
    options = near.join(sizes, "community").join(state.select(F.col("node").alias("src"), "degree", F.col("community").alias("home")), "src")
    at_home = F.col("community") == F.col("home")
    others = F.col("size") - F.when(at_home, F.col("degree")).otherwise(0)
    gain = F.col("w") - F.col("degree") * others / (2.0 * total)
    best = options.withColumn("gain", gain).groupBy(F.col("src").alias("node")).agg(
        F.first("degree").alias("degree"), F.first("home").alias("home"),
        F.max(F.when(at_home, F.col("gain"))).alias("stay"), F.max(F.struct("gain", "community")).alias("best"),
    )
    moves = (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0) & (F.col("best.gain") > F.col("stay") + 1e-9)
    return best.select("node", "degree", F.when(moves, F.col("best.community")).otherwise(F.col("home")).alias("community"), moves.alias("moved"))


def _merged(links: DataFrame, state: DataFrame) -> DataFrame:
    """The links between communities."""
    of = lambda end: state.select(F.col("node").alias(end), F.col("community").alias(f"{end}_community"))
    named = links.join(of("src"), "src").join(of("dst"), "dst").where("src_community <> dst_community")
    return named.groupBy(F.col("src_community").alias("src"), F.col("dst_community").alias("dst")).agg(F.sum("w").alias("w"))


def _modularity(links: DataFrame, nodes: DataFrame, total: int) -> float:
    """Modularity where each node is a community; ``links`` lists both directions of the links between them."""
    between = links.agg(F.sum("w")).first()[0] or 0
    return 1 - between / (2 * total) - nodes.agg(F.sum((F.col("degree") / (2.0 * total)) ** 2)).first()[0]


def communities(pairs: DataFrame, a: str = "tag_a", b: str = "tag_b", weight: str = "tweets") -> tuple[DataFrame, float]:
    """``node, community`` for each node of ``pairs``, and the modularity of the division.

    ``pairs`` has one row for each link, with a positive whole ``weight``. Every community is
    connected and named after its smallest node. Without any link the modularity is 0.
    """
    links = first = stored(undirected(pairs.where(F.col(a) != F.col(b)).withColumn("w", F.col(weight).cast("long")), a, b, "w"), "links")
    total = (links.agg(F.sum("w")).first()[0] or 0) // 2
    nodes = degrees = stored(links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("degree")), "nodes")
    division = nodes.select("node", F.col("node").alias("community"))
    if not total:
        return division, 0.0
    quality = _modularity(links, nodes, total)
    while True:
        state, count = nodes.withColumn("community", F.col("node")), nodes.count()
        before = count
        for turn in range(ROUNDS):
            # Written tables tell their size; estimates for joined checkpoints would grow with every round.
            state = stored(_moved(links, state, total, turn), "moves")
            moved = state.where("moved").count()
            if moved + before <= SETTLED * count:
                break
            before = moved
        links = stored(_merged(links, state), "links")
        nodes = stored(state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")), "nodes")
        reached = _modularity(links, nodes, total)
        _log.info("%d communities of %d nodes, modularity %.4f", nodes.count(), count, reached)
        if reached <= quality + 1e-6:
            break
        quality = reached
        division = stored(division.withColumnRenamed("community", "part").join(
            state.select(F.col("node").alias("part"), "community"), "part").select("node", "community"), "division")
    # A community can lose the node that held it together; its parts then do better alone.
    of = lambda end: division.select(F.col("node").alias(end), F.col("community").alias(f"{end}_community"))
    inside = first.join(of("src"), "src").join(of("dst"), "dst").where("src_community = dst_community")
    parts = connected_components(division.select("node"), inside.select("src", "dst"))
    parts = stored(parts.withColumnRenamed("component", "community"), "communities")
    whole = parts.join(degrees, "node").groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"))
    quality = _modularity(_merged(first, parts), whole, total)
    _log.info("modularity of the division: %.4f", quality)
    return parts, quality
