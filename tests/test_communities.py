"""Communities on small made-up graphs."""

from itertools import combinations

import pytest

from tagpulse.operators.communities import communities

PAIRS = "tag_a string, tag_b string, tweets long"


def test_planted_communities_return_with_their_modularity(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abcd"]
    pairs = [(a, b, 3) for g in groups for a, b in combinations(g, 2)] + [(a[0], b[0], 1) for a, b in zip(groups, groups[1:])]
    found, quality = communities(spark.createDataFrame(pairs, PAIRS))
    of = {r.node: r.community for r in found.collect()}
    assert of == {tag: g[0] for g in groups for tag in g}
    total, inside, ends = 0, 0, dict.fromkeys(of.values(), 0)
    for a, b, w in pairs:
        total, inside = total + w, inside + w * (of[a] == of[b])
        ends[of[a]] += w
        ends[of[b]] += w
    assert quality == pytest.approx(inside / total - sum((d / (2 * total)) ** 2 for d in ends.values()))


def test_no_links_give_no_communities(spark):
    found, quality = communities(spark.createDataFrame([], PAIRS))
    assert found.isEmpty() and quality == 0
