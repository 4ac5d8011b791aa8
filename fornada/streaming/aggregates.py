"""Running aggregates kept current as export rows and notifications arrive.

* ``hourly_order_counts``: valid platform-one orders per local clock hour.
  A plain Structured Streaming aggregation: its state store holds one count
  per hour, and every micro-batch emits the updated counts (update mode),
  which replace the stored ones. No watermark, so a late row still counts in
  its own hour.
* ``upload_versions``: one record per (object name, generation) with its
  first notification and the number of deliveries; also a streaming
  aggregation (``min`` of (event time, event id) and a count).
* ``daily_revenue``: daily orders, revenue, payments and commission per
  platform and channel over consolidated orders. Consolidation keeps the
  first valid copy per export file, which a streaming aggregation cannot
  express, so each micro-batch (whole files) is consolidated as a batch and
  its partial sums are added to the stored ones.

Every result table is a ``KeyedTable`` merged once per micro-batch with the
micro-batch id, so replays and restarts do not double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.feeds import INSTA
from fornada.functions.money import MONEY
from fornada.functions.times import hour_start, parse_day_first
from fornada.plans.consolidate import CONSOLIDATED_ORDERS_SQL, consolidate_insta, consolidate_quero
from fornada.session import fresh_folder
from fornada.sources import schemas
from fornada.sources.keyed import KeyedTable
from fornada.sources.tables import Tables
from fornada.streaming.runtime import run_until_caught_up, stream_table

# Stored type of running money sums.
MONEY_TOTAL = "decimal(38,6)"


def hourly_order_counts(stream: DataFrame) -> DataFrame:
    """Streaming count of valid platform-one rows per local clock hour."""
    return (
        stream.filter(INSTA.valid())
        .groupBy(hour_start(parse_day_first("created_date")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def upload_versions(stream: DataFrame) -> DataFrame:
    """Streaming first notification and delivery count per (name, generation)."""
    return stream.groupBy("name", "generation").agg(
        F.min(F.struct("event_time", "event_id")).alias("first"), F.count(F.lit(1)).alias("deliveries")
    ).select("name", "generation", F.col("first.event_id").alias("event_id"),
             F.col("first.event_time").alias("event_time"), "deliveries")


REVENUE_PARTS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("plataforma", T.StringType()),
     T.StructField("segmento", T.StringType()), T.StructField("orders", T.LongType())]
    + [T.StructField(c, T.DecimalType(38, 6)) for c in ("revenue", "paid", "commission")]
)


def revenue_parts(orders: DataFrame) -> DataFrame:
    """Additive daily parts of consolidated orders per platform and channel."""
    return orders.groupBy(F.to_date("datahora").alias("day"), "plataforma", "segmento").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(F.col(src).cast(MONEY)).cast(MONEY_TOTAL).alias(out)
          for out, src in (("revenue", "total"), ("paid", "total_pago_cliente"), ("commission", "taxa_plataforma"))],
    )


def finish_revenue(parts: DataFrame) -> DataFrame:
    return parts.select(
        "day", "plataforma", "segmento", "orders",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("revenue", "paid", "commission")],
    )


def _stream_into(table: KeyedTable, stream: DataFrame, checkpoint: str, output_mode: str = "update") -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, "replace")

    run_until_caught_up(stream, checkpoint, apply, output_mode)


def streaming_hourly_order_counts_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly valid-order counts after streaming every platform-one export row."""
    state = state_dir or fresh_folder(spark, "stream-hourly")
    table = KeyedTable(spark, f"{state}/table", ["hour_start"], buckets=16)
    counts = hourly_order_counts(stream_table(spark, tables_dir, "insta_orders", schemas.with_source(schemas.INSTA_ORDERS)))
    _stream_into(table, counts, f"{state}/checkpoint")
    return table.read(counts.schema).select("hour_start", "orders")


def upload_event_dedup_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One record per uploaded object version after streaming every notification."""
    state = state_dir or fresh_folder(spark, "stream-uploads")
    table = KeyedTable(spark, f"{state}/table", ["name", "generation"], buckets=16)
    versions = upload_versions(stream_table(spark, tables_dir, "upload_events", schemas.UPLOAD_EVENTS))
    _stream_into(table, versions, f"{state}/checkpoint")
    return table.read(versions.schema).select("name", "generation", "event_id", "event_time", "deliveries")


def streaming_daily_revenue_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily revenue per platform and channel after streaming both order exports, announced or not."""
    state = state_dir or fresh_folder(spark, "stream-revenue")
    tables = Tables(spark, tables_dir)
    dims = tables.dims
    table = KeyedTable(spark, f"{state}/table", ["day", "plataforma", "segmento"], buckets=16)
    sums = {c: "sum" for c in ("orders", "revenue", "paid", "commission")}
    insta_cols = schemas.with_source(schemas.INSTA_ORDERS).fieldNames()
    quero_cols = schemas.with_source(schemas.QUERO_ORDERS).fieldNames()
    # one query over both exports, so one micro-batch id guards each merge
    both = stream_table(spark, tables_dir, "insta_orders", schemas.with_source(schemas.INSTA_ORDERS)).withColumn(
        "__feed", F.lit("INSTADELIVERY")
    ).unionByName(
        stream_table(spark, tables_dir, "quero_orders", schemas.with_source(schemas.QUERO_ORDERS)).withColumn(
            "__feed", F.lit("QUERODELIVERY")
        ),
        allowMissingColumns=True,
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        insta = batch.filter(F.col("__feed") == "INSTADELIVERY").select(*insta_cols)
        quero = batch.filter(F.col("__feed") == "QUERODELIVERY").select(*quero_cols)
        orders = consolidate_insta(insta, dims).unionByName(consolidate_quero(quero, dims))
        table.merge(revenue_parts(orders), batch_id, sums)

    run_until_caught_up(both, f"{state}/checkpoint", apply, "append")
    return finish_revenue(table.read(REVENUE_PARTS))


# Valid platform-one rows per local clock hour.
STREAMING_HOURLY_ORDER_COUNTS_SQL = """
SELECT date_trunc('hour', strptime(created_date, '%d/%m/%Y %H:%M:%S')) AS hour_start, count(*) AS orders
FROM insta_orders WHERE cancellation_code IS NULL GROUP BY 1
"""
# Daily revenue per platform and channel over all consolidated orders.
STREAMING_DAILY_REVENUE_SQL = f"""
SELECT CAST(datahora AS DATE) AS day, plataforma, segmento, count(*) AS orders, coalesce(sum(total), 0) AS revenue,
       coalesce(sum(total_pago_cliente), 0) AS paid, coalesce(sum(taxa_plataforma), 0) AS commission
FROM ({CONSOLIDATED_ORDERS_SQL}) GROUP BY ALL
"""
# First notification and delivery count per object version.
UPLOAD_EVENT_DEDUP_SQL = """
SELECT name, generation, arg_min(event_id, (event_time, event_id)) AS event_id, min(event_time) AS event_time,
       count(*) AS deliveries
FROM upload_events GROUP BY 1, 2
"""
