"""How far each annotator can be trusted, learned from their judgements alone.

A line's true label is unknown, and so is the share of lines that an annotator labels
truly. Expectation maximisation settles both: labels follow from the reliabilities
of those who gave them, and reliabilities from how probable the given labels are.

Lines judged alike by the same annotators have the same probabilities. They are
counted first, so a round works on one row for each such pattern, and only one
number for each annotator reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.plans.labels import counted_labels
from tagpulse.session import stored, work_path
from tagpulse.sinks.tables import replaced_table
from tagpulse.sources import tables

LABELS = np.array([-1, 0, 1])
# The first guess adds five lines to an annotator's own, four of them labelled truly.
PRIOR_TRUE, PRIOR_LINES = 4, 5


def label_probabilities(given: pa.ListArray, reliability: dict[str, float] | None) -> np.ndarray:
    """Each pattern's probabilities of the labels -1, 0 and 1; without reliabilities, their shares of what was given."""
    starts = given.offsets.to_numpy()[:-1] - given.offsets[0].as_py()
    flat = given.flatten()
    hit = flat.field("label").to_numpy()[:, None] == LABELS
    if reliability is None:
        shares = np.add.reduceat(hit.astype(float), starts)
        return shares / shares.sum(axis=1, keepdims=True)
    names = pa.array(reliability, pa.string())
    true = np.array([*reliability.values()])[pc.index_in(flat.field("annotator"), names).to_numpy()][:, None]
    log = np.add.reduceat(np.log(np.where(hit, true, (1 - true) / 2)), starts)
    weight = np.exp(log - log.max(axis=1, keepdims=True))
    return weight / weight.sum(axis=1, keepdims=True)


def reliabilities(patterns: DataFrame, tolerance: float = 1e-9) -> dict[str, tuple[int, float]]:
    """Number of lines and reliability of each annotator.

    ``patterns`` has ``given``, an array of ``annotator, label``, and ``lines``, how
    many lines were judged like that. Rounds end when no probability changes by more
    than ``tolerance``.
    """
    names = ["annotator", "lines", "true", "change"]
    before, current = None, None
    while True:

        def expect(batches: Iterator[pa.RecordBatch], before=before, current=current) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                given, lines = batch.column(0), batch.column(1).to_numpy()
                now = label_probabilities(given, current)
                change = np.abs(now - label_probabilities(given, before)).max() if current else 1.0
                flat, row = given.flatten(), np.repeat(np.arange(len(batch)), given.value_lengths().to_numpy())
                true = now[row, flat.field("label").to_numpy() + 1] * lines[row]
                rows = pa.table([flat.field("annotator"), pa.array(lines[row]), pa.array(true)], names[:3])
                sums = rows.group_by("annotator").aggregate([("lines", "sum"), ("true", "sum")])
                columns = [sums["annotator"], sums["lines_sum"], sums["true_sum"], pa.array(np.full(len(sums), change))]
                yield from pa.table(columns, names).to_batches()

        found = patterns.mapInArrow(expect, "annotator string, lines long, true double, change double")
        rows = found.groupBy("annotator").agg(*[f(c).alias(c) for f, c in ((F.sum, "lines"), (F.sum, "true"), (F.max, "change"))]).collect()
        if max((r.change for r in rows), default=0.0) <= tolerance:
            return {r.annotator: (r.lines, current[r.annotator]) for r in rows}
        before, current = current, {r.annotator: (PRIOR_TRUE + r.true) / (PRIOR_LINES + r.lines) for r in sorted(rows)}


def annotator_reliability(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """``annotator, judgements, reliability``: how often each annotator gives the true label.

    Writes every judged line with its most probable label, of equal ones the
    smallest, and that probability as a table, replacing an earlier one.
    """
    known = counted_labels(tables.post_labels(spark, base_dir).withColumn("label", F.expr("CASE WHEN label IN (-1, 0, 1) THEN label END")))
    judged = known.where("label IS NOT NULL").groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("annotator", "label"))).alias("given"))
    judged = stored(judged, "judged")
    patterns = stored(judged.groupBy("given").agg(F.count(F.lit(1)).alias("lines")).coalesce(spark.sparkContext.defaultParallelism), "patterns")
    found = reliabilities(patterns)
    trusted = {name: r for name, (_, r) in found.items()}

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probable = label_probabilities(batch.column(1), trusted)
            best = probable.argmax(axis=1)
            columns = [batch.column(0), pa.array(LABELS[best], pa.int32()), pa.array(probable[np.arange(len(best)), best])]
            yield pa.RecordBatch.from_arrays(columns, ["line_id", "label", "probability"])

    relabelled = judged.mapInArrow(relabel, "line_id long, label int, probability double")
    replaced_table(relabelled, out_path or work_path(spark, "relabelled"))
    return spark.createDataFrame([(name, n, r) for name, (n, r) in found.items()], "annotator string, judgements long, reliability double")
