"""The last earlier event of the same key, without one task per key.

A window over each key in time order would send all events of a popular item to
one task. Here each key's timeline is cut into buckets:

1. the last event of every bucket is copied into the key's next bucket that has
   events, by a window over one row per bucket;
2. inside a bucket, a window then finds the last earlier event of each event.

An event's predecessor is found however long ago it was. Whole events are
shuffled only once, for step 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fornada.functions.times import local_micros

BUCKET_SECONDS = 86_400


def previous_event(
    events: DataFrame, key: str, ts: str, order: Sequence[str], values: dict[str, str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """``events`` with columns of the key's last event at an earlier time.

    ``values`` maps output names to columns of that event; of several at one
    time, the last by ``order`` counts. They are null for a key's first time.
    Events without a time are left out.
    """
    micros = local_micros(ts)
    placed = events.filter(F.col(ts).isNotNull()).withColumn("bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    # structs compare by their first fields first: the greatest is the last event
    last = F.max(F.struct(*dict.fromkeys([ts, *order, key, *values.values()])))
    copies = (
        placed.groupBy(key, "bucket")
        .agg(last.alias("last"))
        .select("last", F.lead("bucket").over(Window.partitionBy(key).orderBy("bucket")).alias("bucket"))
        .filter(F.col("bucket").isNotNull())
        .select("last.*", "bucket", F.lit(True).alias("copy"))
    )
    earlier = Window.partitionBy(key, "bucket").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    # dealt out before the window, which else would shuffle its structs beside the columns they are made of
    dealt = placed.unionByName(copies, allowMissingColumns=True).repartition(key, "bucket")
    found = dealt.withColumn("previous", last.over(earlier))
    return found.filter(F.col("copy").isNull()).select(
        *events.columns, *[F.col("previous")[column].alias(out) for out, column in values.items()]
    )
