"""Watching for what does not arrive: exports without rows, stores without orders.

Both watches keep a small table that every micro-batch updates, so input may come
in any order and a replay changes nothing:

* exports: per object name, when it was announced first and whether rows have come;
* stores: per store and clock hour, the first and the last order in it. Hours hold
  all that a silence of several hours can depend on, so a store with a third of all
  orders is a few rows a day.

The clock is the latest time that the input has shown. When it passes a limit, the
finding is added once to a log of reports, in the micro-batch in which it falls
due. The result lists what is true now: a late row can still clear a finding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.functions.times import hour_start, hours_between, local_literal, parse_day_first
from fornada.session import fresh_folder
from fornada.sources import routing, schemas
from fornada.sources.keyed import KeyedTable
from fornada.sources.warehouse import WarehouseTable
from fornada.streaming.runtime import run_until_caught_up, stream_table

#: Hours after its announcement at which an export without rows is overdue.
EXPORT_HOURS = 24
#: Hours without an order after which a store is silent.
SILENT_HOURS = 6

FEED_TABLES = dict(zip(routing.ALL_PREFIXES, ("insta_orders", "quero_orders", "order_items", "order_addons")))

_TIME = T.TimestampNTZType()
EXPORTS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("first_event", _TIME), T.StructField("last_event", _TIME), T.StructField("landed", T.IntegerType())]
)
STORE_HOURS = T.StructType(
    [T.StructField("store_id", T.StringType()), T.StructField("hour", _TIME), T.StructField("first_order", _TIME), T.StructField("last_order", _TIME)]
)


def _latest(df: DataFrame, ts: str) -> Column:
    """The latest local time of a column, as a value; null for an empty table."""
    latest = df.agg(F.max(ts)).first()[0]
    return F.lit(None).cast("timestamp_ntz") if latest is None else local_literal(latest)


def _report_once(reports: WarehouseTable, findings: DataFrame, *key: str) -> None:
    """Log findings whose key has not been logged before."""
    named = findings.withColumn("finding", F.concat_ws("|", *[F.col(c).cast("string") for c in key]))
    reports.append(named, "finding")


def overdue_exports(exports: DataFrame, hours: int = EXPORT_HOURS) -> DataFrame:
    """Announced exports without rows whose time is up by the latest notification."""
    clock = _latest(exports, "last_event")
    due = F.timestamp_add("HOUR", F.lit(hours), F.col("first_event"))
    waiting = exports.filter((F.col("landed") == 0) & F.col("first_event").isNotNull())
    return waiting.select(
        "name", routing.feed_of("name", routing.ALL_PREFIXES).alias("feed"), F.col("first_event").alias("announced_at"), due.alias("due_at")
    ).filter(F.col("feed").isNotNull() & (F.col("due_at") <= clock))


def overdue_exports_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Announced exports whose rows have not arrived a day after the announcement."""
    state = state_dir or fresh_folder(spark, "overdue-exports")
    table = KeyedTable(spark, f"{state}/exports", ["name"], buckets=16)
    reports = WarehouseTable(spark, f"{state}/reports")
    never = F.lit(None).cast("timestamp_ntz")
    seen = [
        stream_table(spark, tables_dir, "upload_events", schemas.UPLOAD_EVENTS).select(
            "name", F.col("event_time").alias("first_event"), F.col("event_time").alias("last_event"), F.lit(0).alias("landed")
        )
    ]
    for feed, name in FEED_TABLES.items():
        rows = stream_table(spark, tables_dir, name, schemas.with_source(schemas.RAW_TABLES[name]))
        seen.append(
            # a row counts for an export of its own feed only
            rows.filter(F.col("export_file").startswith(feed)).select(
                F.col("export_file").alias("name"), never.alias("first_event"), never.alias("last_event"), F.lit(1).alias("landed")
            )
        )
    how = {"first_event": "min", "last_event": "max", "landed": "max"}

    def apply(batch: DataFrame, batch_id: int) -> None:
        found = batch.groupBy("name").agg(F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"), F.max("landed").alias("landed"))
        table.merge(found, batch_id, how)
        _report_once(reports, overdue_exports(table.read(EXPORTS)), "name")

    run_until_caught_up(reduce(DataFrame.unionByName, seen), f"{state}/checkpoint", apply, "append")
    return overdue_exports(table.read(EXPORTS))


def store_silences(store_hours: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Stretches of more than ``hours`` without an order, up to the latest order of any store."""
    clock = _latest(store_hours, "last_order")
    following = F.lead("first_order").over(Window.partitionBy("store_id").orderBy("hour"))
    known = store_hours.filter(F.col("store_id").isNotNull()).withColumn("next_order", following)
    silent = hours_between("last_order", F.coalesce("next_order", clock))
    return known.select("store_id", "last_order", "next_order", silent.alias("silent_hours")).filter(F.col("silent_hours") > hours)


def silent_stores_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every stretch of more than six hours in which a store sent no order."""
    state = state_dir or fresh_folder(spark, "silent-stores")
    table = KeyedTable(spark, f"{state}/hours", ["store_id", "hour"], buckets=16)
    reports = WarehouseTable(spark, f"{state}/reports")
    orders = stream_table(spark, tables_dir, "insta_orders", schemas.with_source(schemas.INSTA_ORDERS)).select(
        "store_id", parse_day_first("created_date").alias("ordered_at")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("store_id", hour_start("ordered_at").alias("hour")).agg(
            F.min("ordered_at").alias("first_order"), F.max("ordered_at").alias("last_order")
        )
        table.merge(hours, batch_id, {"first_order": "min", "last_order": "max"})
        lasting = store_silences(table.read(STORE_HOURS)).filter(F.col("next_order").isNull())
        _report_once(reports, lasting, "store_id", "last_order")

    run_until_caught_up(orders, f"{state}/checkpoint", apply, "append")
    return store_silences(table.read(STORE_HOURS))


# Announced exports without rows a day after their first notification.
OVERDUE_EXPORTS_SQL = """
WITH f AS (SELECT DISTINCT 'INSTADELIVERY' AS feed, export_file FROM insta_orders UNION SELECT 'QUERODELIVERY', export_file FROM quero_orders
           UNION SELECT 'ITENS', export_file FROM order_items UNION SELECT 'COMPLEMENTOS', export_file FROM order_addons),
n AS (SELECT name, regexp_extract(name, '^(INSTADELIVERY|QUERODELIVERY|ITENS|COMPLEMENTOS)') AS feed, min(event_time) AS announced_at
      FROM upload_events GROUP BY 1)
SELECT name, feed, announced_at, announced_at + INTERVAL 24 HOUR AS due_at FROM n
WHERE feed <> '' AND (feed, name) NOT IN (SELECT (feed, export_file) FROM f)
  AND announced_at + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM upload_events)
"""
# Stretches of more than six hours between a store's orders.
SILENT_STORES_SQL = """
WITH r AS (SELECT DISTINCT store_id, strptime(created_date, '%d/%m/%Y %H:%M:%S') AS t FROM insta_orders),
g AS (SELECT store_id, t AS last_order, lead(t) OVER (PARTITION BY store_id ORDER BY t) AS next_order FROM r WHERE store_id IS NOT NULL)
SELECT *, epoch_us(coalesce(next_order, (SELECT max(t) FROM r)) - last_order) / 3600000000.0 AS silent_hours FROM g
WHERE epoch_us(coalesce(next_order, (SELECT max(t) FROM r)) - last_order) > 6 * 3600000000
"""
