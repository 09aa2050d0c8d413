"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task; larger ones
# fall back to a shuffled join (with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; beyond ``max_rows`` leave the join shuffled.

    Meant for dimension-like inputs (inventory versions, stage-1 verdicts) that
    are cheap to count and bounded by servers and ticks rather than by traffic.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
