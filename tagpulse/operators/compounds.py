"""Splitting glued hashtags into the words that they most probably consist of.

A task needs the frequency of only those words that its hashtags contain. All parts of
the distinct letter runs are joined with the known words, which may be any number, and
each run comes back with its own short list of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import stored


def split_run(run: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest words that spell ``run``.

    A known word's probability is its count over ``total``, that of any other part of L
    letters is 10 / (total * 10**L). Products of equal length share a denominator, so
    whole numbers compare them exactly. Of equal ones the fewest words win, then the
    longest first word, then the longest second one, and so on.
    """
    best = [(1, 0, 0)]  # product, minus the number of words, length of the first word
    for size in range(1, len(run) + 1):
        start, options = len(run) - size, []
        for length in range(1, size + 1):
            count = known.get(run[start:start + length])
            weight = (count * 10**length if count else 10) * total ** (length - 1)
            product, words, _ = best[size - length]
            options.append((weight * product, words - 1, length))
        best.append(max(options))
    found, at = [], 0
    while at < len(run):
        length = best[len(run) - at][2]
        found.append(run[at:at + length])
        at += length
    return found


def split_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``run, words`` for each distinct ``run`` of letters; ``words`` has distinct ``word`` and ``n``."""
    words = stored(words.select("word", "n"), "words")
    sums = words.agg(F.sum("n").alias("total"), F.max(F.length("word")).alias("longest")).first()
    total, longest = sums.total or 1, sums.longest or 1
    runs = runs.select("run").distinct()
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("start") + 1))
    parts = starts.select("run", F.explode(F.transform(lengths, lambda n: F.col("run").substr(F.col("start"), n))).alias("word")).distinct()
    known = parts.join(words, "word").groupBy("run").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lists = (c.to_pylist() for c in batch.columns)
            found = [split_run(run, {w["word"]: w["n"] for w in known or ()}, total) for run, known in zip(names, lists)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["run", "words"])

    return runs.join(known, "run", "left").select("run", "known").mapInArrow(split, "run string, words array<string>")
