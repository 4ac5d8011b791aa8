"""Reading embedding vectors: which ones count, and their rows as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector with entries, none of them null, infinite or not a number."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(known & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each vector of an Arrow list column, in double precision.

    Vectors of different lengths cannot be compared; they raise ``ValueError``.
    """
    if not len(column):
        return np.empty((0, 0))
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != lengths[0]).any():
        raise ValueError(f"vectors of {lengths.min()} to {lengths.max()} entries in one table")
    return entries.reshape(len(column), -1)
