"""Sources and sinks: CSV exports, once-per-file appends and keyed merges."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from fornada.sources import schemas
from fornada.sources.keyed import KeyedTable
from fornada.sources.routing import ALL_PREFIXES, feed_of, route_objects
from fornada.sources.tables import LayoutError, Tables


def test_parquet_table_with_missing_column_is_rejected(spark, scratch):
    spark.createDataFrame([("1",)], "id string").write.parquet(os.path.join(scratch, "insta_orders.parquet"))
    with pytest.raises(LayoutError):
        Tables(spark, scratch).insta_orders()


def test_routing_is_case_sensitive_and_anchored(spark):
    names = ["INSTADELIVERY_1.csv", "INSTADELIVERY/1.csv", "instadelivery_1.csv", "2024/INSTADELIVERY_1.csv",
             "QUERODELIVERY_9.csv", "ITENS_1.csv", "COMPLEMENTOS_1.csv.tmp"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.feed for r in df.select("name", feed_of("name").alias("feed")).collect()}
    assert got == {"INSTADELIVERY_1.csv": "INSTADELIVERY", "INSTADELIVERY/1.csv": "INSTADELIVERY",
                   "instadelivery_1.csv": None, "2024/INSTADELIVERY_1.csv": None, "QUERODELIVERY_9.csv": "QUERODELIVERY",
                   "ITENS_1.csv": None, "COMPLEMENTOS_1.csv.tmp": None}
    all_feeds = {r.name: r.feed for r in df.select("name", feed_of("name", ALL_PREFIXES).alias("feed")).collect()}
    assert all_feeds["ITENS_1.csv"] == "ITENS" and all_feeds["COMPLEMENTOS_1.csv.tmp"] == "COMPLEMENTOS"


def test_routing_counts_notifications_and_generations(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 10)
    events = spark.createDataFrame(
        [("e1", "b", "INSTADELIVERY_1.csv", 1, 1, "text/csv", t0, t0), ("e2", "b", "INSTADELIVERY_1.csv", 1, 1, "text/csv", t0, t0),
         ("e3", "b", "INSTADELIVERY_1.csv", 2, 1, "text/csv", t0, t0.replace(hour=9))],
        schemas.UPLOAD_EVENTS,
    )
    row = route_objects(events).first()
    assert (row.notifications, row.generations, row.first_seen, row.feed) == (3, 2, t0.replace(hour=9), "INSTADELIVERY")


def test_keyed_merge_replays_change_nothing(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "kt"), ["k"], buckets=4)
    sums = {"n": "sum"}
    table.merge(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0, sums)
    batch1 = spark.createDataFrame([("a", 10), ("c", 5)], "k string, n long")
    table.merge(batch1, 1, sums)
    table.merge(batch1, 1, sums)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 11), ("b", 2), ("c", 5)]
    table.merge(spark.createDataFrame([("a", 7)], "k string, n long"), None, "replace")
    assert dict((r.k, r.n) for r in table.read().collect())["a"] == 7


def test_keyed_merge_rewrites_only_touched_buckets(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "kt"), ["k"], buckets=8)
    table.merge(spark.createDataFrame([(f"k{i}", i) for i in range(40)], "k string, n long"), 0, "replace")
    table.merge(spark.createDataFrame([("k1", 100)], "k string, n long"), 1, "replace")
    marks = spark.read.parquet(table.path).groupBy("__bucket").agg(F.max("__batch").alias("m")).collect()
    assert sorted(r.m for r in marks).count(1) == 1
