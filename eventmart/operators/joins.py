"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup side only when it holds at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small; otherwise leave the
    choice to the planner (shuffle join). The count runs on the lookup side only."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
