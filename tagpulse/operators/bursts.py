"""Bursts of hashtag use: accounts that post together, and days far above the usual level.

A hashtag may hold a third of all posts. Uses are therefore counted by second before
anything is ordered, and a hashtag's timeline is cut into slices that overlap by the
length of a burst, so no task holds the whole of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions.times import since_epoch

# A slice is this many times as long as a burst, so few uses fall into two of them.
SLICE_LENGTHS = 20


def burst_accounts(uses: DataFrame, minutes: int = 10, min_accounts: int = 3) -> DataFrame:
    """``hashtag, user, posts, burst_posts, peak_accounts`` for accounts that posted in a burst.

    ``uses`` has a row for each post that uses a hashtag: ``hashtag, user, at``, the
    zone-less time to the second. A burst is any stretch of ``minutes``, both ends
    included, in which at least ``min_accounts`` accounts used the hashtag.

    Any burst can be moved to begin at a use without losing one. The accounts of the
    stretch that begins at ``s`` are its uses less those that follow another use by the
    same account within the stretch. As such a pair lies no further apart than a
    stretch is long, both numbers are differences of running totals.
    """
    if minutes < 1 or min_accounts < 1:
        raise ValueError(f"minutes and min_accounts must be at least 1, got {minutes} and {min_accounts}")
    length = 60 * minutes
    size = SLICE_LENGTHS * length
    by_second = uses.groupBy("hashtag", "user", F.floor(since_epoch("at")).cast("bigint").alias("second")).agg(F.count(F.lit(1)).alias("posts"))
    # A slice sees one stretch beyond each of its ends.
    part = lambda moved: F.floor((F.col("second") + moved) / size)
    sliced = by_second.withColumn("slice", F.explode(F.sequence(part(-length), part(length))))
    own = Window.partitionBy("hashtag", "slice", "user").orderBy("second")
    near = lambda other: (F.abs(other - F.col("second")) <= length).cast("int")
    paired = sliced.select("*", near(F.lag("second").over(own)).alias("follows"), near(F.lead("second").over(own)).alias("leads"))
    seconds = paired.groupBy("hashtag", "slice", "second").agg(
        F.count(F.lit(1)).alias("uses"), F.sum("follows").alias("follows"), F.sum("leads").alias("leads")
    )
    line = Window.partitionBy("hashtag", "slice").orderBy("second")
    until = lambda name, end: F.coalesce(F.sum(name).over(line.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
    accounts = until("uses", length) - until("uses", -1) - until("follows", length) + until("leads", -1)
    peaks = seconds.select("hashtag", "slice", "second", accounts.alias("accounts")).select(
        "hashtag", "slice", "second", F.max("accounts").over(line.rangeBetween(-length, 0)).alias("peak")
    )
    # Each use is judged once, in the slice that it lies in itself.
    placed = by_second.withColumn("slice", part(0)).join(peaks, ["hashtag", "slice", "second"])
    in_burst = F.col("peak") >= min_accounts
    found = placed.groupBy("hashtag", "user").agg(
        F.sum("posts").alias("posts"), F.sum(F.when(in_burst, F.col("posts"))).alias("burst_posts"),
        F.max(F.when(in_burst, F.col("peak"))).alias("peak_accounts"),
    )
    return found.where("burst_posts IS NOT NULL")


def burst_runs(counts: list[int], totals: list[int]) -> list[tuple[int, int, int, float]]:
    """First and last place, uses and weight of each run of burst days.

    ``counts`` are a hashtag's tweets by day and ``totals`` all tweets. A day is
    normal, at the hashtag's overall rate, or burst, at twice that rate. The cheapest
    labels are found day by day (Viterbi); of equally cheap ones, those with the
    fewest burst days. Hashtags in half of all tweets or more have no bursts.
    """
    rate = sum(counts) / sum(totals)
    if not 0 < 2 * rate < 1:
        return []
    # How much cheaper a day is as a burst day.
    gains = [r * log(2) + (d - r) * (log(1 - 2 * rate) - log(1 - rate)) for r, d in zip(counts, totals)]
    start = log(len(counts))
    normal, burst, came_from = (0.0, 0), (inf, 0), []
    for gain in gains:
        before = (normal[0] + start, normal[1]), burst
        came_from.append((burst < normal, before[1] <= before[0]))
        cost, days = min(before)
        normal, burst = min(normal, burst), (cost - gain, days + 1)
    labels, state = [], burst < normal
    for step in reversed(came_from):
        labels.append(state)
        state = step[state]
    runs, first = [], None
    for i, label in enumerate([*reversed(labels), False]):
        if label and first is None:
            first = i
        elif not label and first is not None:
            runs.append((first, i - 1, sum(counts[first:i]), sum(gains[first:i])))
            first = None
    return runs


def burst_periods(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """``hashtag, first_day, last_day, tweets, weight`` for each run of days above a hashtag's own level.

    ``daily`` has ``hashtag, day, tweets`` and ``totals`` has ``day, tweets``, one row
    for each calendar day, which every task holds.
    """
    days = totals.orderBy("day").collect()
    place, size = {r.day: i for i, r in enumerate(days)}, [r.tweets for r in days]
    schema = "hashtag string, first_day date, last_day date, tweets bigint, weight double"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashtag, used in zip(*(c.to_pylist() for c in batch.columns)):
                counts = [0] * len(days)
                for use in used:
                    counts[place[use["day"]]] = use["tweets"]
                found += [(hashtag, days[a].day, days[b].day, n, weight) for a, b, n, weight in burst_runs(counts, size)]
            types = pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["hashtag", "first_day", "last_day", "tweets", "weight"])

    return daily.groupBy("hashtag").agg(F.collect_list(F.struct("day", "tweets")).alias("used")).mapInArrow(find, schema)
