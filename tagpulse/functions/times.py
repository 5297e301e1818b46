"""Arithmetic on zone-less timestamps that no session time zone can change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with six decimals; both of one timestamp type."""
    return (end - start).cast("interval second").cast("decimal(18, 6)")


def since_epoch(at: Column | str) -> Column:
    """Seconds from the start of 1970 to a zone-less timestamp, with six decimals."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(at) if isinstance(at, str) else at)
