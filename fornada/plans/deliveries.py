"""How many deliveries are on the road at each minute.

A delivery adds one at its first minute and takes one away at the minute after
its last. Changes are summed per minute before they are shuffled, and running
totals are taken in two levels: within each day, and over one total per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fornada.feeds import DELIVERY, QUERO
from fornada.functions.times import local_micros, utc_iso_to_local
from fornada.operators.dedup import keep_first
from fornada.sources.tables import Tables

DAY_MINUTES = 1440


def open_deliveries_by_minute(quero_raw: DataFrame) -> DataFrame:
    """One row for each local minute at which a platform-two delivery is open.

    Of an order's copies, the first delivered one by export file and line counts.
    """
    delivered = quero_raw.filter(
        QUERO.valid() & (F.col("tipo_venda") == DELIVERY) & F.col("pedidoId").isNotNull() & F.col("minutosEntrega").isNotNull()
    ).select("pedidoId", "createdAt", "minutosEntrega", "export_file", "line_no")
    opened = F.floor(local_micros(utc_iso_to_local("createdAt")) / 60_000_000)
    spans = keep_first(delivered, ["pedidoId"], ["export_file", "line_no"]).filter("minutosEntrega > 0").select(
        opened.alias("first"), (opened + F.col("minutosEntrega")).alias("end")
    )
    day = F.floor(F.col("minute") / DAY_MINUTES)
    # every day that a delivery touches gets a row at midnight, so that no run of minutes leaves its day
    midnights = F.transform(
        F.sequence(F.floor(F.col("first") / DAY_MINUTES), F.floor(F.col("end") / DAY_MINUTES)),
        lambda d: F.struct((d * DAY_MINUTES).alias("minute"), F.lit(0).alias("change")),
    )
    ends = F.array(
        F.struct(F.col("first").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change"))
    )
    changes = spans.select(F.inline(F.concat(ends, midnights))).groupBy("minute").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("day", day)
    before = changes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", (F.sum("change").over(Window.orderBy("day")) - F.col("change")).alias("carried")
    )
    today = Window.partitionBy("day").orderBy("minute")
    runs = changes.select(
        "day", "minute", F.sum("change").over(today).alias("opened"),
        F.coalesce(F.lead("minute").over(today), (F.col("day") + 1) * DAY_MINUTES).alias("until"),
    )
    levels = runs.join(before, "day").withColumn("open", F.col("opened") + F.col("carried")).filter("open > 0")
    minutes = levels.select(F.explode(F.sequence(F.col("minute"), F.col("until") - 1)).alias("minute"), "open")
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return minutes.select(F.timestamp_add("MINUTE", F.col("minute"), start).alias("minute"), "open")


def open_deliveries_by_minute_job(spark, tables_dir: str) -> DataFrame:
    """Open platform-two deliveries at each minute, to plan drivers."""
    return open_deliveries_by_minute(Tables(spark, tables_dir).quero_orders())


# Open deliveries at each minute, counted minute by minute.
OPEN_DELIVERIES_BY_MINUTE_SQL = """
WITH d AS (SELECT * FROM quero_orders
           WHERE status = 'ENTREGUE' AND tipo_venda = 2 AND pedidoId IS NOT NULL AND minutosEntrega IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY pedidoId ORDER BY export_file, line_no) = 1),
m AS (SELECT date_trunc('minute', timezone('America/Sao_Paulo', timezone('UTC', createdAt[:19]::TIMESTAMP))) AS opened,
             unnest(range(minutosEntrega)) AS n FROM d)
SELECT opened + to_minutes(n) AS minute, count(*) AS open FROM m GROUP BY 1
"""
