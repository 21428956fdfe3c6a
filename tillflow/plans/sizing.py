"""Broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-file tables (one row per landed object, a header of a few dozen names)
# stay well under a few hundred bytes per row; this bound keeps a broadcast
# of them far below executor memory.
MAX_BROADCAST_FILES = 250_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_FILES) -> tuple[DataFrame, int]:
    """Return ``(df or broadcast(df), row_count)``.

    ``df`` should be materialised (checkpointed or written) by the caller, so
    the count is cheap and the broadcast does not recompute its lineage.
    Beyond ``max_rows`` the join falls back to Spark's own choice (a shuffle
    join, with adaptive execution handling skew).
    """
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows
