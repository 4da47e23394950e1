"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count hinted for broadcast. Dimension frames are pruned to a few
# narrow columns before the check, so this stays well under executor memory.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    Each task counts its own rows, so the check moves none of them. A larger frame
    is returned unhinted, and the planner (with adaptive execution) picks a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
