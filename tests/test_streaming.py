"""Streams equal their batch results, and restarts or replays add nothing."""

import os
import shutil

import pandas as pd
import pytest

from fornada.plans import summaries
from fornada.sources.tables import Tables
from fornada.streaming import aggregates, incremental, ingest, upserts
from helpers import assert_same_rows, duck

TABLES = ("insta_orders", "quero_orders", "order_items", "order_addons", "upload_events", "sales_channels",
          "payment_methods", "payment_codes", "item_sizes", "menu_groups", "flavours")


@pytest.fixture(scope="module")
def landing(sf0001, tmp_path_factory):
    """A folder the tests can add files to, starting with a copy of the small tables."""
    folder = tmp_path_factory.mktemp("landing")
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_hourly_counts_survive_a_restart(spark, landing, scratch):
    want = duck(landing, aggregates.STREAMING_HOURLY_ORDER_COUNTS_SQL)
    first = aggregates.streaming_hourly_order_counts_job(spark, landing, scratch).toPandas()
    again = aggregates.streaming_hourly_order_counts_job(spark, landing, scratch).toPandas()
    assert_same_rows(first, want)
    assert_same_rows(again, want)


def test_late_files_are_counted_after_a_restart(spark, sf0001, sf001, tmp_path, scratch):
    folder = tmp_path / "landing"
    folder.mkdir()
    shutil.copy(os.path.join(sf0001, "insta_orders.parquet"), folder / "insta_orders.parquet")
    first = aggregates.streaming_hourly_order_counts_job(spark, str(folder), scratch).toPandas()
    assert_same_rows(first, duck(sf0001, aggregates.STREAMING_HOURLY_ORDER_COUNTS_SQL))
    # more rows land later, some of them for hours already counted
    shutil.copy(os.path.join(sf001, "insta_orders.parquet"), folder / "insta_orders_late.parquet")
    after = aggregates.streaming_hourly_order_counts_job(spark, str(folder), scratch).toPandas()
    both = (
        duck(sf0001, aggregates.STREAMING_HOURLY_ORDER_COUNTS_SQL)
        .merge(duck(sf001, aggregates.STREAMING_HOURLY_ORDER_COUNTS_SQL), on="hour_start", how="outer")
        .fillna(0)
    )
    both["orders"] = (both.orders_x + both.orders_y).astype("int64")
    assert_same_rows(after, both[["hour_start", "orders"]])


def test_upload_versions_equal_batch(spark, landing, scratch):
    got = aggregates.upload_event_dedup_job(spark, landing, scratch).toPandas()
    assert_same_rows(got, duck(landing, aggregates.UPLOAD_EVENT_DEDUP_SQL))


def test_streaming_upsert_equals_batch_upsert(spark, landing, scratch):
    got = upserts.streaming_orders_upsert_job(spark, landing, scratch).toPandas()
    want = duck(landing, upserts.ORDERS_WAREHOUSE_UPSERT_SQL)
    assert_same_rows(got, want)
    batch = upserts.orders_warehouse_upsert_job(spark, landing, os.path.join(scratch, "wh")).toPandas()
    assert_same_rows(batch, want)
    rerun = upserts.orders_warehouse_upsert_job(spark, landing, os.path.join(scratch, "wh")).toPandas()
    assert_same_rows(rerun, want)


def test_ingest_loads_each_object_once(spark, landing, scratch):
    want = duck(landing, ingest.FILE_ARRIVAL_INGEST_SQL)
    first = ingest.file_arrival_ingest_job(spark, landing, scratch).toPandas()
    assert_same_rows(first, want)
    # a replayed micro-batch with every notification again loads nothing more
    state = ingest.Ingest(spark, Tables(spark, landing), scratch)
    state.apply(spark.read.parquet(os.path.join(landing, "upload_events.parquet")), 0)
    state.apply(spark.read.parquet(os.path.join(landing, "upload_events.parquet")), 1)
    assert_same_rows(state.result().toPandas(), want)
    orders = state.warehouse["orders"].read().count()
    assert orders == int(want[want.feed.isin(["INSTADELIVERY", "QUERODELIVERY"])].rows_loaded.sum())


def test_incremental_summary_equals_full_summary(spark, landing, scratch):
    want = duck(landing, summaries.DAILY_SUMMARY_INSTA_SQL)
    got = incremental.incremental_daily_summary_job(spark, landing, scratch, files_per_step=1).toPandas()
    assert_same_rows(got, want, atol=0.0101)
    # a restart finds nothing left to do and leaves the table as it was
    again = incremental.incremental_daily_summary_job(spark, landing, scratch, files_per_step=1).toPandas()
    assert_same_rows(again, got)


def test_a_long_backlog_takes_few_steps(spark, sf0001, tmp_path, scratch):
    folder = tmp_path / "backlog"
    orders = pd.read_parquet(f"{sf0001}/insta_orders.parquet", dtype_backend="pyarrow")
    # every order in an export of its own; names made up for the test
    orders["export_file"] = [f"INSTADELIVERY_{i:06d}.csv" for i in range(len(orders))]
    folder.mkdir()
    orders.to_parquet(folder / "insta_orders.parquet")
    shutil.copy(os.path.join(sf0001, "upload_events.parquet"), folder)
    assert len(orders) > 50 * incremental.BACKLOG_STEPS
    got = incremental.incremental_daily_summary_job(spark, str(folder), scratch).toPandas()
    assert_same_rows(got, duck(sf0001, summaries.DAILY_SUMMARY_INSTA_SQL), atol=0.0101)
    assert spark.read.parquet(f"{scratch}/done").count() <= incremental.BACKLOG_STEPS
    planned = spark.read.parquet(f"{scratch}/planned")
    assert planned.count() == planned.select("export_file").distinct().count() == len(orders)


def test_tables_stored_as_folders_stream_too(spark, sf0001, tmp_path, scratch):
    folder = tmp_path / "landing"
    spark.read.parquet(os.path.join(sf0001, "insta_orders.parquet")).repartition(3).write.parquet(
        str(folder / "insta_orders.parquet"))
    got = aggregates.streaming_hourly_order_counts_job(spark, str(folder), scratch).toPandas()
    assert_same_rows(got, duck(sf0001, aggregates.STREAMING_HOURLY_ORDER_COUNTS_SQL))


def test_streams_over_empty_exports_give_empty_tables(spark, sf0001, tmp_path, scratch):
    folder = tmp_path / "empty"
    folder.mkdir()
    for name in TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name in ("insta_orders", "quero_orders", "upload_events"):
            df = df.filter("false")
        df.write.parquet(str(folder / f"{name}.parquet"))
    assert aggregates.streaming_hourly_order_counts_job(spark, str(folder), os.path.join(scratch, "a")).count() == 0
    assert aggregates.streaming_daily_revenue_job(spark, str(folder), os.path.join(scratch, "b")).count() == 0
    assert upserts.streaming_orders_upsert_job(spark, str(folder), os.path.join(scratch, "c")).count() == 0
    assert ingest.file_arrival_ingest_job(spark, str(folder), os.path.join(scratch, "d")).count() == 0
    assert incremental.incremental_daily_summary_job(spark, str(folder), os.path.join(scratch, "e")).count() == 0
