"""How soon new customers order again.

Customers who have not returned yet are no failures: they count as long as they
have been watched. The share that has returned after n days is the Kaplan-Meier
estimate, 1 minus the product of the daily shares that stayed away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fornada.plans.consolidate import consolidate_insta
from fornada.sources.tables import Tables
from fornada.streaming.upserts import ORDERS_WAREHOUSE_UPSERT_SQL, latest_per_key, tag_upload_time


def first_waits(orders: DataFrame) -> DataFrame:
    """(first_day, wait, last_day, customers): customers by first day and days to their second order.

    ``wait`` is null without a second order; ``last_day`` is the group's latest
    order. A customer's orders are counted per day first, so the counter customer's
    are as many rows as there are days.
    """
    days = orders.groupBy("usuarioId", F.to_date("datahora").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    own = F.sort_array(F.collect_list(F.struct("day", "n")))
    first = F.get(F.col("days"), F.lit(0))
    wait = F.when(first["n"] > 1, 0).otherwise(F.date_diff(F.get(F.col("days"), F.lit(1))["day"], first["day"]))
    waits = days.groupBy("usuarioId").agg(own.alias("days")).select(
        first["day"].alias("first_day"), wait.alias("wait"), F.element_at("days", -1)["day"].alias("last_day")
    )
    return waits.groupBy("first_day", "wait").agg(F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("customers"))


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """One row for each number of days from 0 to the longest wait.

    What is left to compute are tables of one row a day.
    """
    everyone = Window.partitionBy(F.lit(0))
    waits = first_waits(orders).withColumn("horizon", F.max("last_day").over(everyone))
    by_length = waits.groupBy(F.coalesce("wait", F.date_diff("horizon", "first_day")).alias("n")).agg(
        F.sum("customers").alias("ended"), F.sum(F.when(F.col("wait").isNull(), 0).otherwise(F.col("customers"))).alias("returned")
    )
    every = by_length.agg(F.max("n").alias("longest")).filter("longest IS NOT NULL").select(F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("n"))
    daily = every.join(by_length, "n", "left").fillna(0, ["ended", "returned"])
    longest_first = everyone.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = daily.withColumn("at_risk", F.sum("ended").over(longest_first))
    so_far = everyone.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select("n", "at_risk", "returned", (1 - away).alias("share_returned"))


def time_to_next_order_job(spark, tables_dir: str) -> DataFrame:
    """Share of new platform-one customers who have ordered again after n days."""
    tables = Tables(spark, tables_dir)
    rows = consolidate_insta(tables.insta_orders(), tables.dims, keep_source=True).drop("line_no")
    current = latest_per_key(tag_upload_time(rows, tables.upload_events()))
    return time_to_next_order(current.filter(F.col("usuarioId").isNotNull() & F.col("datahora").isNotNull()))


# The same estimate, day by day, from the current row of every order.
TIME_TO_NEXT_ORDER_SQL = f"""
WITH o AS (SELECT usuarioId, datahora FROM ({ORDERS_WAREHOUSE_UPSERT_SQL}) WHERE plataforma = 'INSTADELIVERY' AND usuarioId IS NOT NULL),
c AS (SELECT usuarioId, list_sort(list(datahora))[:2] AS t FROM o GROUP BY 1),
w AS (SELECT datediff('day', t[1], coalesce(t[2], (SELECT max(datahora) FROM o))) AS wait, len(t) > 1 AS back FROM c),
n AS (SELECT unnest(range(max(wait) + 1)) AS n FROM w),
r AS (SELECT n, (SELECT count(*) FROM w WHERE wait >= n) AS at_risk, (SELECT count(*) FROM w WHERE wait = n AND back) AS returned FROM n)
SELECT n::INT AS n, at_risk, returned,
       1 - (SELECT product(1 - b.returned / b.at_risk) FROM r b WHERE b.n <= r.n) AS share_returned FROM r
"""
