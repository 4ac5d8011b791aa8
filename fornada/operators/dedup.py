"""First-copy deduplication.

``keep_first`` keeps, per key, the row that comes first by an explicit
order column. Unlike ``dropDuplicates`` (which keeps an arbitrary row), the
result does not depend on partitioning. Null keys form one group, as in a
SQL ``GROUP BY``.

It is a ranking window of which only the first row is kept. Spark limits each
task to one row per key before the shuffle, so a key with a huge number of
copies, or a huge export in which many rows share a null id, never sends all
its rows to one task. Columns that nobody reads later are not read at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` values (nulls last)."""
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rank", F.row_number().over(ranked)).filter("__rank = 1").drop("__rank")
