"""Broadcasting a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows. Above the bound the join
    is left to Spark (shuffle join, with adaptive skew handling).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
