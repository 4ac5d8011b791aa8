"""Price changes: item lines that cost more than the item's last earlier sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA
from fornada.functions.times import parse_day_first
from fornada.operators.asof import previous_event
from fornada.sources.tables import Tables

LINE = ["export_file", "line_no", "order_id", "item_id"]


def item_sales(items: DataFrame, insta_raw: DataFrame) -> DataFrame:
    """Priced item lines of valid orders, with the earliest time of their order."""
    sold = insta_raw.filter(INSTA.valid() & F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id")).agg(
        F.min(parse_day_first("created_date")).alias("sold_at")
    )
    return items.filter(F.col("unit_price").isNotNull()).join(sold, "order_id").select(*LINE, "sold_at", "unit_price")


def item_price_changes(items: DataFrame, insta_raw: DataFrame) -> DataFrame:
    """Sales above the price of the item's last earlier sale, whatever its age.

    Sales at one time are not each other's predecessors; of several at the
    previous time, the last line of the last export file counts.
    """
    sales = item_sales(items, insta_raw).filter(F.col("item_id").isNotNull())
    found = previous_event(
        sales, "item_id", "sold_at", ["export_file", "line_no"], {"previous_at": "sold_at", "previous_price": "unit_price"}
    )
    return found.filter(F.col("unit_price") > F.col("previous_price")).select(
        *LINE, "sold_at", "unit_price", "previous_at", "previous_price"
    )


def item_price_changes_job(spark, tables_dir: str) -> DataFrame:
    """Item lines that cost more than the same item's last earlier sale."""
    tables = Tables(spark, tables_dir)
    return item_price_changes(tables.order_items(), tables.insta_orders())


# Sales above the price of the item's last earlier sale.
ITEM_PRICE_CHANGES_SQL = """
WITH o AS (SELECT id, min(strptime(created_date, '%d/%m/%Y %H:%M:%S')) AS sold_at FROM insta_orders
           WHERE cancellation_code IS NULL AND id IS NOT NULL GROUP BY 1),
s AS (SELECT i.*, o.sold_at FROM order_items i JOIN o ON o.id = i.order_id WHERE unit_price IS NOT NULL),
t AS (SELECT item_id, sold_at, arg_max(unit_price, (export_file, line_no)) AS price FROM s GROUP BY 1, 2),
p AS (SELECT item_id, sold_at, lag(sold_at) OVER w AS previous_at, lag(price) OVER w AS previous_price
      FROM t WINDOW w AS (PARTITION BY item_id ORDER BY sold_at))
SELECT export_file, line_no, order_id, item_id, sold_at, unit_price, previous_at, previous_price
FROM s JOIN p USING (item_id, sold_at) WHERE unit_price > previous_price
"""
