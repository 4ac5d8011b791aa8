"""Gaps between consecutive events of a key, without one task per key.

A window ``partitionBy(key).orderBy(ts)`` sends every event of a key to one
task, so a key holding a third of all rows (the generic counter customer)
would stall the job. Here:

1. events are first reduced to distinct (key, time) pairs with their
   count, with a partial aggregation, so copies of one event collapse
   before any shuffle (equal times are a gap of 0);
2. the timeline of each key is cut into fixed time buckets, and per
   (key, bucket) a window over that bucket's distinct times gives the gaps
   inside it, reduced to the bucket's first and last time and its largest
   inner gap; a bucket holds at most one row per distinct time in it;
3. per key, a window over the (much smaller) bucket summaries gives the
   gap from each bucket's first time back to the previous bucket's last.

The largest gap of a key is the largest of all three kinds. Every event
lands in exactly one bucket, so the result equals the single-window
answer; a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def max_consecutive_gap(
    df: DataFrame, key: str, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, unit_seconds: float = 3600.0
) -> DataFrame:
    """Per ``key`` with at least two events: the largest gap between consecutive ``ts``.

    ``ts`` is a ``TIMESTAMP_NTZ`` column; gaps are expressed in units of
    ``unit_seconds`` (hours by default). Rows with a null key or time are
    ignored.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    times = (
        df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(key).alias("k"), micros.alias("us"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    )
    in_bucket = Window.partitionBy("k", "bucket").orderBy("us")
    buckets = (
        times.withColumn("gap", F.col("us") - F.lag("us").over(in_bucket))
        .withColumn("gap", F.when(F.col("copies") > 1, F.greatest(F.col("gap"), F.lit(0))).otherwise(F.col("gap")))
        .groupBy("k", "bucket")
        .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.max("gap").alias("inner_gap"),
             F.sum("copies").alias("n"))
    )
    across = Window.partitionBy("k").orderBy("bucket")
    per_bucket = buckets.withColumn("cross_gap", F.col("first_us") - F.lag("last_us").over(across))
    unit = F.lit(unit_seconds * 1_000_000.0)
    return (
        per_bucket.groupBy("k")
        .agg(F.sum("n").alias("events"), F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"))
        .filter(F.col("events") >= 2)
        .select(F.col("k").alias(key), (F.col("max_gap") / unit).alias("max_gap"))
    )
