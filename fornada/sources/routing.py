"""Routing uploaded objects to the job that loads them.

An object belongs to a feed when its name begins with the feed's prefix.
The test is case-sensitive and anchored at the start of the whole name, so
lower-case names and names inside folders are not routed; they are counted
and skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.operators.joins import MAX_BROADCAST_ROWS

log = logging.getLogger(__name__)

# Name prefixes of the exports, one per job that loads them.
ORDER_PREFIXES = ("INSTADELIVERY", "QUERODELIVERY")
ALL_PREFIXES = ("INSTADELIVERY", "QUERODELIVERY", "ITENS", "COMPLEMENTOS")


def feed_of(name, prefixes=ORDER_PREFIXES) -> Column:
    """The first prefix the name starts with, or null."""
    c = F.col(name) if isinstance(name, str) else name
    expr = F.lit(None).cast("string")
    for prefix in reversed(prefixes):
        expr = F.when(c.startswith(F.lit(prefix)), F.lit(prefix)).otherwise(expr)
    return expr


def route_objects(events: DataFrame, prefixes=ORDER_PREFIXES) -> DataFrame:
    """One row per distinct object name with its feed and notification counts.

    ``feed`` is null for objects no job loads.
    """
    routed = events.groupBy("name").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.countDistinct("generation").alias("generations"),
        F.min("event_time").alias("first_seen"),
    ).withColumn("feed", feed_of("name", prefixes))
    return routed.select("name", "feed", "notifications", "generations", "first_seen")


def routed_names(events: DataFrame, prefixes=ORDER_PREFIXES, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Distinct object names with their feed, ready to select export rows.

    One small aggregate counts the objects and the skipped ones; the skipped
    count is logged, and the names are broadcast when their number is within
    ``max_broadcast_rows``. A broadcast semi join leaves the export rows
    where they are, so one very large export is never gathered into a
    single task by the routing join.
    """
    names = events.select("name").distinct().withColumn("feed", feed_of("name", prefixes))
    stats = names.agg(
        F.count(F.lit(1)).alias("objects"), F.count(F.when(F.col("feed").isNull(), 1)).alias("skipped")
    ).first()
    if stats["skipped"]:
        log.warning("%d uploaded objects match no export prefix and were skipped", stats["skipped"])
    return F.broadcast(names) if stats["objects"] <= max_broadcast_rows else names


def objects_of_feed(routed: DataFrame, feed: str) -> DataFrame:
    """Names routed to ``feed``."""
    return routed.filter(F.col("feed") == F.lit(feed)).select("name")


def rows_of_objects(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Export rows whose ``export_file`` is one of ``names`` (each name once)."""
    return raw.join(names.withColumnRenamed("name", "export_file"), "export_file", "left_semi")
