"""Which flavours follow each other over a customer's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA
from fornada.functions.times import parse_day_first
from fornada.operators.dedup import keep_first
from fornada.operators.lookups import flavour
from fornada.operators.sequences import frequent_sequences
from fornada.sources.tables import Tables

MIN_SHARE = 0.02
MIN_CUSTOMERS = 20


def flavour_orders(insta_raw: DataFrame, addons: DataFrame, dims) -> DataFrame:
    """(owner, item, at): each flavour that a customer ordered, with the order's time."""
    valid = insta_raw.filter(INSTA.valid() & F.col("id").isNotNull()).select("id", "client_id", "created_date", "export_file", "line_no")
    orders = keep_first(valid, ["id"], ["export_file", "line_no"]).filter(F.col("client_id").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("client_id").alias("owner"), parse_day_first("created_date").alias("at")
    )
    lines = flavour(addons, dims).filter(F.col("id_sabor").isNotNull()).select("order_id", F.col("id_sabor").alias("item"))
    return lines.distinct().join(orders, "order_id").select("owner", "item", "at")


def flavour_sequences(orders: DataFrame, min_share: float = MIN_SHARE, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Flavours in the order in which many customers came to them, and how many customers did."""
    return frequent_sequences(orders, min_share, min_customers).select(
        F.col("sequence").alias("flavours"), F.col("owners").alias("customers")
    )


def flavour_sequences_job(spark, tables_dir: str) -> DataFrame:
    """Sequences of flavours that at least 2% of all customers have ordered."""
    tables = Tables(spark, tables_dir)
    return flavour_sequences(flavour_orders(tables.insta_orders(), tables.order_addons(), tables.dims))


# Sequences of two flavours that at least 2% of all customers, and at least 20, have ordered.
FLAVOUR_FOLLOWERS_SQL = """
WITH o AS (SELECT id, client_id, strptime(created_date, '%d/%m/%Y %H:%M:%S') AS t FROM insta_orders
           WHERE cancellation_code IS NULL AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_file, line_no) = 1),
f AS (SELECT id, arg_min(id_interno, line_no) AS flavour FROM flavours GROUP BY 1),
e AS (SELECT DISTINCT client_id, flavour, t FROM order_addons a JOIN o ON o.id = a.order_id JOIN f ON f.id = nullif(complement_id, 0)
      WHERE client_id IS NOT NULL),
s AS (SELECT client_id, flavour, min(t) AS first, max(t) AS last FROM e GROUP BY 1, 2)
SELECT [a.flavour, b.flavour] AS flavours, count(*) AS customers FROM s a JOIN s b ON a.client_id = b.client_id AND b.last > a.first
GROUP BY ALL HAVING count(*) >= greatest(20, 0.02 * (SELECT count(DISTINCT client_id) FROM e))
"""
