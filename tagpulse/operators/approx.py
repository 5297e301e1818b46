"""Bounded-memory summaries: frequent values and distinct counts from Spark's sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# DataSketches HLL size: 2^14 buckets give a relative standard error near 0.8%.
HLL_LG_K = 14


def tracked_for(eps: float) -> int:
    """Counters of a frequent-items sketch whose counts are off by at most ``eps`` of all rows."""
    if not 0 < eps < 1:
        raise ValueError(f"eps must be in (0, 1), got {eps}")
    # A sketch with m slots uses three quarters of them and errs by at most 3.5 / m.
    return math.ceil(3.5 / eps)


def frequent_values(df: DataFrame, key: str, n: int, eps: float) -> DataFrame:
    """``key, n_est``: the ``n`` most frequent values, each count within ``eps`` of all rows."""
    top = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {n}, {max(n, tracked_for(eps))})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("n_est"))


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct values (DataSketches HLL; exact for small sets)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))
