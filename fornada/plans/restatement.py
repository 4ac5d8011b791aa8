"""Revenue of closed months, as it was known at their end and as it is known now.

An order's latest copy decides what it is worth. At a month's end only copies from
files uploaded by then are known; later files bring late orders, cancellations and
new prices. Each order is reduced to one row for either time before anything is
summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.money import money_total
from fornada.functions.times import month_start, parse_day
from fornada.plans.quality import broadcast_upload_times
from fornada.sources.tables import Tables

ORDER = ["plataforma", "pedidoId"]


def _copies(raw: DataFrame, feed, updated: Column) -> DataFrame:
    """Every copy of an order: its age, whether it is valid, its total, its month."""
    return raw.filter(F.col(feed.order_id).isNotNull()).select(
        F.lit(feed.name).alias("plataforma"),
        F.col(feed.order_id).alias("pedidoId"),
        "export_file",
        F.struct(updated.alias("updated"), "export_file", "line_no").alias("age"),
        F.struct(
            F.coalesce(feed.valid(), F.lit(False)).alias("counts"),
            F.coalesce(F.col(feed.total), F.lit(0.0)).alias("total"),
            month_start(parse_day(feed.day_text)).alias("month"),
        ).alias("state"),
    )


def month_close_restatement(insta: DataFrame, quero: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each month and platform: revenue at its close, what changed since, and revenue now.

    A file never announced counts as uploaded first.
    """
    copies = _copies(insta, INSTA, F.expr("try_cast(updated_at AS timestamp_ntz)")).unionByName(
        _copies(quero, QUERO, F.expr("try_cast(rtrim('Z', updatedAt) AS timestamp_ntz)"))
    )
    now = copies.groupBy(*ORDER).agg(F.max_by("state", "age").alias("now"))
    closes = F.add_months("now.month", 1).cast("timestamp_ntz")
    in_time = F.coalesce(F.col("uploaded_at") < closes, F.lit(True))
    known = copies.join(broadcast_upload_times(events), "export_file", "left").join(now, ORDER)
    orders = known.groupBy(*ORDER).agg(F.first("now").alias("now"), F.max_by("state", F.when(in_time, F.col("age"))).alias("then"))
    here, there = F.col("now.counts"), F.coalesce("then.counts", F.lit(False))
    counted = orders.filter(here | there)

    def total(of: Column, when: Column) -> Column:
        return F.round(money_total(F.when(when, of)), 2)

    then_total, now_total = F.col("then.total"), F.col("now.total")
    return counted.groupBy(F.col("now.month").alias("month"), "plataforma").agg(
        F.count_if(there).alias("closed_orders"),
        total(then_total, there).alias("closed_revenue"),
        total(now_total, here & ~there).alias("added"),
        total(then_total, there & ~here).alias("cancelled"),
        total(now_total - then_total, here & there).alias("repriced"),
        F.count_if(here).alias("orders"),
        total(now_total, here).alias("revenue"),
    )


def month_close_restatement_job(spark, tables_dir: str) -> DataFrame:
    """Revenue of each month at its close and now, and what changed it since."""
    tables = Tables(spark, tables_dir)
    return month_close_restatement(tables.insta_orders(), tables.quero_orders(), tables.upload_events())


# The same, with the state of each order looked up for either time.
MONTH_CLOSE_RESTATEMENT_SQL = """
WITH raw AS (SELECT 'INSTADELIVERY' AS plataforma, id, cancellation_code IS NULL AS valid, total, created_only_date AS day,
                    try_cast(updated_at AS TIMESTAMP) AS updated, export_file, line_no FROM insta_orders
             UNION ALL SELECT 'QUERODELIVERY', pedidoId, status = 'ENTREGUE', precoTotal, created_only_date,
                    try_cast(rtrim(updatedAt, 'Z') AS TIMESTAMP), export_file, line_no FROM quero_orders),
up AS (SELECT name, min(time_created) AS uploaded FROM upload_events GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY plataforma, id ORDER BY updated NULLS FIRST, export_file, line_no) AS age
      FROM raw LEFT JOIN up ON up.name = export_file WHERE id IS NOT NULL),
m AS (SELECT plataforma, id, arg_max(date_trunc('month', strptime(day, '%d/%m/%Y')), age) AS month, max(age) AS last FROM r GROUP BY ALL),
c AS (SELECT plataforma, id, month, last, max(age) FILTER (WHERE uploaded IS NULL OR uploaded < month + INTERVAL 1 MONTH) AS closed
      FROM r JOIN m USING (plataforma, id) GROUP BY ALL),
s AS (SELECT c.plataforma, month, coalesce(a.valid, false) AS there, coalesce(a.total, 0) AS was, b.valid AS here, coalesce(b.total, 0) AS is_now
      FROM c LEFT JOIN r a ON a.plataforma = c.plataforma AND a.id = c.id AND a.age = c.closed
             JOIN r b ON b.plataforma = c.plataforma AND b.id = c.id AND b.age = c.last)
SELECT month::DATE AS month, plataforma, count(*) FILTER (WHERE there) AS closed_orders,
       coalesce(sum(was) FILTER (WHERE there), 0) AS closed_revenue, coalesce(sum(is_now) FILTER (WHERE here AND NOT there), 0) AS added,
       coalesce(sum(was) FILTER (WHERE there AND NOT here), 0) AS cancelled,
       coalesce(sum(is_now - was) FILTER (WHERE here AND there), 0) AS repriced,
       count(*) FILTER (WHERE here) AS orders, coalesce(sum(is_now) FILTER (WHERE here), 0) AS revenue
FROM s WHERE here OR there GROUP BY ALL
"""
