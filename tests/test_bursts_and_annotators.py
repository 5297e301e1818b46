"""Bursts, annotator reliability and fading scores against plain versions on small made-up rows."""

import datetime as dt
import os
import random
from itertools import product
from math import log

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from tagpulse.operators import bursts
from tagpulse.plans import annotators
from tagpulse.plans import bursts as plans
from tagpulse.streaming import decay
from tagpulse.streaming.jobs import tweet_line_stream
from test_posts_and_labels import line

START = dt.datetime(2024, 5, 1)


def test_burst_accounts_equal_the_sql(spark, sf001):
    assert_same(plans.hashtag_burst_accounts(spark, sf001), sf001, plans.HASHTAG_BURST_ACCOUNTS_SQL, require_rows=True)


@pytest.mark.parametrize("least", [1, 3])
def test_burst_accounts_equal_every_stretch_tried(spark, monkeypatch, least):
    # Short slices put many stretches across their edges.
    monkeypatch.setattr(bursts, "SLICE_LENGTHS", 2)
    rng = random.Random(1)
    rows = [(rng.choice("aab"), f"u{rng.randint(0, 5)}", rng.randint(-900, 2400)) for _ in range(90)]
    uses = spark.createDataFrame([(t, u, START + dt.timedelta(seconds=s)) for t, u, s in rows], "hashtag string, user string, at timestamp_ntz")
    want = {}
    for tag, user, _ in rows:
        peaks = []
        for t, u, s in rows:
            if (t, u) == (tag, user):
                starts = [b for a, _, b in rows if a == tag and s - 120 <= b <= s]
                peaks.append(max(len({x for a, x, c in rows if a == tag and b <= c <= b + 120}) for b in starts))
        if max(peaks) >= least:
            want[tag, user] = (len(peaks), sum(p >= least for p in peaks), max(peaks))
    got = bursts.burst_accounts(uses, 2, least).collect()
    assert {(r.hashtag, r.user): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_burst_days_are_the_cheapest_labels():
    rng = random.Random(2)
    for _ in range(60):
        totals = [rng.randint(20, 60) for _ in range(8)]
        counts = [rng.choice([0, 1, 2, 15]) for _ in totals]
        p = sum(counts) / sum(totals)
        if not 0 < 2 * p < 1:
            assert bursts.burst_runs(counts, totals) == []
            continue

        def cost(labels):
            day = lambda r, d, rate: -(r * log(rate) + (d - r) * log(1 - rate))
            steps = sum(b and not a for a, b in zip((False, *labels), labels))
            return sum(day(r, d, 2 * p if b else p) for r, d, b in zip(counts, totals, labels)) + steps * log(8)

        best = min(product([False, True], repeat=8), key=lambda labels: (round(cost(labels), 9), sum(labels)))
        runs = bursts.burst_runs(counts, totals)
        assert [any(a <= i <= b for a, b, *_ in runs) for i in range(8)] == list(best)
        assert all(n == sum(counts[a:b + 1]) for a, b, n, _ in runs)


def test_planted_burst_is_found_to_the_day(spark):
    day = lambda i: (START + dt.timedelta(days=i)).date()
    daily = [("#steady", day(i), 5) for i in range(20)] + [("#burst", day(i), 30 if i in (7, 8) else 1) for i in range(20)]
    found = bursts.burst_periods(
        spark.createDataFrame(daily, "hashtag string, day date, tweets long"),
        spark.createDataFrame([(day(i), 1000) for i in range(20)], "day date, tweets long"),
    ).collect()
    assert [tuple(r)[:4] for r in found] == [("#burst", day(7), day(8), 60)] and found[0].weight > 0


def test_careless_annotators_are_not_trusted(spark, tmp_path):
    rng = random.Random(3)
    given, true = [], {}
    for i in range(300):
        true[i] = rng.choice([-1, 0, 1])
        for name, right in rng.sample([("a", 0.95), ("b", 0.9), ("c", 0.9), ("careless", 0.34)], 3):
            given.append((i, name, true[i] if rng.random() < right else rng.choice([v for v in (-1, 0, 1) if v != true[i]])))
    rows = [(k, *g, START) for k, g in enumerate(given)] + [(9001, 0, "silent", None, START), (9002, 0, "odd", 7, START)]
    spark.createDataFrame(rows, "label_id long, line_id long, annotator string, label int, labeled_at timestamp_ntz").write.parquet(f"{tmp_path}/post_labels.parquet")
    got = {r.annotator: r for r in annotators.annotator_reliability(spark, str(tmp_path), f"{tmp_path}/out").collect()}

    lines = {}
    for i, name, label in given:
        lines.setdefault(i, []).append((name, label))
    chance = {i: [sum(v == label for _, v in g) / len(g) for label in (-1, 0, 1)] for i, g in lines.items()}
    change = 1.0
    while change > 1e-9:
        r = {n: (4 + sum(chance[i][v + 1] for i, m, v in given if m == n)) / (5 + sum(m == n for _, m, _ in given)) for n in got}
        change = 0.0
        for i, g in lines.items():
            new = [1.0] * 3
            for name, v in g:
                new = [x * (r[name] if v == label else (1 - r[name]) / 2) for x, label in zip(new, (-1, 0, 1))]
            new = [x / sum(new) for x in new]
            change, chance[i] = max(change, *(abs(a - b) for a, b in zip(new, chance[i]))), new
    assert set(got) == {"a", "b", "c", "careless"} and got["careless"].reliability < 0.6 < 0.8 < got["a"].reliability
    assert all(abs(got[n].reliability - r[n]) < 1e-7 and got[n].judgements == sum(m == n for _, m, _ in given) for n in got)
    relabelled = {x.line_id: x for x in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert set(relabelled) == set(lines) and sum(relabelled[i].label == true[i] for i in lines) > 270
    assert all(abs(relabelled[i].probability - max(chance[i])) < 1e-7 for i in lines)


def test_fading_scores_survive_a_restart_and_idle_hashtags_leave_the_state(spark, tmp_path):
    rng = random.Random(4)
    uses = [("#old", 0.5)] * 3 + [(rng.choice(["#a", "#b"]), 20 + 5 * rng.random()) for _ in range(60)] + [("#late", 26), ("#a", 21)]
    at = lambda days: START + dt.timedelta(seconds=int(86_400 * days))
    for i, part in enumerate([uses[:20], uses[20:40], uses[40:]]):
        rows = [(0, "f", at(days), line(tag)) for tag, days in part] + [(0, "f", None, line("#never"))]
        spark.createDataFrame(rows, "line_id long, dump_file string, landed_at timestamp_ntz, value string").coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    for i in range(3):
        # Each part lands while the stream is down.
        target = f"{tmp_path}/tweet_lines_{i}.parquet"
        pq.write_table(pq.read_table(f"{tmp_path}/in/{i}"), target)
        os.utime(target, (i, i))
        query = decay.start_decay_stream(spark, tweet_line_stream(spark, str(tmp_path)), f"{tmp_path}/t", f"{tmp_path}/c")
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    got = {r.hashtag: r for r in decay.decayed_scores(spark, f"{tmp_path}/t").collect()}
    newest = max(at(days) for _, days in uses)
    assert set(got) == {"#a", "#b", "#late"} and got["#late"].last_seen == newest
    for tag, r in got.items():
        want = sum(0.5 ** ((newest - at(days)).total_seconds() / 86_400) for t, days in uses if t == tag)
        assert abs(r.score - want) < 1e-9
    assert states[-1] == len({(tag, int(days)) for tag, days in uses if tag != "#old"})
