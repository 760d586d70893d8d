"""Size-checked broadcasts for dimension lookups.

A dimension (or any small lookup table) is broadcast to every task only when
its row count is known to be under ``max_rows``; above that the join is left
to Spark's planner (a shuffle join, which adaptive execution can still turn
into a broadcast at run time). The fact side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task. A member row takes about 50 bytes
# in a hash relation, so this bounds a broadcast near 50 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None,
                       max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows (counted if not given)."""
    count = df.count() if rows is None else rows
    return F.broadcast(df) if count <= max_rows else df
