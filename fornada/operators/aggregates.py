"""Small aggregate operators used by the reports and available on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.functions.money import money_total, round_half_even


def grouped_sum(df: DataFrame, key: str = "created_only_date", value: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key``: rows with a null key are dropped, an all-null group sums to 0."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(money_total(value).alias(value))


def retention_rate(totals: DataFrame, new: DataFrame, key: str, total_col: str = "total", new_col: str = "new") -> DataFrame:
    """(total − new) ÷ total × 100 per key, rounded half to even to 2 decimals.

    A key missing from ``new`` counts 0 new customers; a key missing from
    ``totals`` gives null. Both inputs have one row per key.
    """
    joined = totals.select(key, total_col).join(new.select(key, new_col), key, "full")
    t, n = F.col(total_col).cast("double"), F.coalesce(F.col(new_col), F.lit(0)).cast("double")
    return joined.select(key, round_half_even(F.try_divide(t - n, t) * F.lit(100.0)).alias("taxa_retencao"))
