"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast after checking its size.

    Lookup tables such as an export manifest hold one row per file and are
    joined to event rows that are heavily skewed on that key; broadcasting
    them avoids routing each file's rows to a single task.  The row count is
    checked first; a larger table is left to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
