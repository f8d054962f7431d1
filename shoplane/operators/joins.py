"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it is proven to hold at most this many rows.
# Narrow rows (ids, a term and a count) of this many stay well under executor
# memory; call sites with wide rows pass a lower bound.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; stops reading after one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows).  A larger side is left to a shuffle join, which adaptive execution
    may still turn into a broadcast from runtime sizes.
    """
    if df.isStreaming:
        return df
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df
