"""How messages spread, against plain versions on small made-up posts."""

import datetime as dt
import random

from tagpulse.operators import cascades

START = dt.datetime(2024, 5, 1, 23, 0)
POSTS = "post_id long, user string, created_at timestamp_ntz, text string"


def test_cascades_equal_chains_followed_one_by_one(spark):
    rng = random.Random(5)
    texts = ["hola", "hola ", "Hola", "rt @: x", "RT @a b: hola", "RT @a: ", ""]
    texts += [f"{rt} @{u}: {t}" for rt in ("RT", "rt") for u in "ab" for t in ("hola", "missing", "RT @a: hola", "RT @b: RT @a: hola")]
    rows = [(i, rng.choice("xyz"), START + dt.timedelta(hours=rng.randint(0, 60)), rng.choice(texts)) for i in range(150)]

    def parent(row):
        head, colon, rest = row[3].partition(": ")
        if not colon or not rest or head[:4].lower() != "rt @" or len(head) < 5 or " " in head[4:]:
            return None
        return max(((p[2], p[0]) for p in rows if p[3] == rest and p[2] <= row[2]), default=(None, None))[1]

    above, want = {r[0]: parent(r) for r in rows}, {}
    for r in rows:
        at, depth = r[0], 0
        while above[at] is not None:
            at, depth = above[at], depth + 1
        if depth:
            n, most, last = want.get(at, (0, 0, START))
            want[at] = (n + 1, max(most, depth), max(last, r[2]))
    got = cascades.cascades(spark.createDataFrame(rows, POSTS)).collect()
    assert {r.post_id: (r.retweets, r.depth, r.last_retweet_at) for r in got} == want and len(got) == len(want)
    assert max(depth for _, depth, _ in want.values()) >= 3
    assert cascades.cascades(spark.createDataFrame([], POSTS)).isEmpty()
