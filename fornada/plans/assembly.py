"""Orders assembled with their item and add-on lines, one record for each.

The base for analyses that need the whole order: what was on it, in which sizes
and flavours, through which channel. Lines are summed up per order before they
are joined, so item lines never multiply add-on lines, and a shuffle carries one
row per order and task. The collected categories, sizes and flavours come from
small lookup tables, which bounds the lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.functions.money import exact_sum
from fornada.operators.lookups import flavour, item_category, item_size
from fornada.plans.consolidate import consolidate_insta
from fornada.sources.tables import Tables
from fornada.streaming.upserts import ORDERS_WAREHOUSE_UPSERT_SQL, latest_per_key, tag_upload_time

ORDER_COLUMNS = ("pedidoId", "usuarioId", "datahora", "segmento", "forma_pagamento", "total")


def _distinct(column: str, name: str) -> Column:
    """The distinct values in ascending order, without null and empty text."""
    return F.sort_array(F.collect_set(F.when(F.col(column).cast("string") != "", F.col(column)))).alias(name)


def assembled_orders(orders: DataFrame, items: DataFrame, addons: DataFrame, dims) -> DataFrame:
    """Current platform-one orders with figures of their lines; orders without lines stay."""
    item_lines = item_size(item_category(items, dims), dims).groupBy(F.col("order_id").alias("pedidoId")).agg(
        F.count(F.lit(1)).alias("item_lines"),
        exact_sum(F.col("quantity") * F.col("unit_price")).alias("items_value"),
        _distinct("categoria", "categories"),
        _distinct("tamanho", "sizes"),
    )
    addon_lines = flavour(addons, dims).groupBy(F.col("order_id").alias("pedidoId")).agg(
        F.count(F.lit(1)).alias("addon_lines"),
        exact_sum(F.col("quantity") * F.col("price")).alias("addons_value"),
        _distinct("id_sabor", "flavours"),
    )
    joined = orders.select(*ORDER_COLUMNS).join(item_lines, "pedidoId", "left").join(addon_lines, "pedidoId", "left")

    def or_none(name: str, none: Column) -> Column:
        return F.coalesce(F.col(name), none).alias(name)

    return joined.select(
        *ORDER_COLUMNS,
        or_none("item_lines", F.lit(0).cast("long")),
        or_none("items_value", F.lit(0.0)),
        or_none("addon_lines", F.lit(0).cast("long")),
        or_none("addons_value", F.lit(0.0)),
        or_none("categories", F.array().cast("array<string>")),
        or_none("sizes", F.array().cast("array<string>")),
        or_none("flavours", F.array().cast("array<bigint>")),
    )


def assembled_orders_job(spark, tables_dir: str) -> DataFrame:
    """Each platform-one order with its item and add-on lines in one record."""
    tables = Tables(spark, tables_dir)
    # only what the records show is shuffled to find each order's current row
    rows = consolidate_insta(tables.insta_orders(), tables.dims, keep_source=True).select(*ORDER_COLUMNS, "export_file")
    orders = latest_per_key(tag_upload_time(rows, tables.upload_events()), ["pedidoId"])
    return assembled_orders(orders, tables.order_items(), tables.order_addons(), tables.dims)


# Current platform-one orders with figures of their lines.
ASSEMBLED_ORDERS_SQL = f"""
WITH o AS (SELECT * FROM ({ORDERS_WAREHOUSE_UPSERT_SQL}) WHERE plataforma = 'INSTADELIVERY'),
s AS (SELECT * FROM item_sizes QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1),
g AS (SELECT * FROM menu_groups QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY line_no) = 1),
v AS (SELECT * FROM flavours QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1),
i AS (SELECT order_id, count(*) AS item_lines, coalesce(sum(quantity * unit_price), 0) AS items_value,
             list_sort(coalesce(list(DISTINCT item) FILTER (item <> ''), [])) AS categories,
             list_sort(coalesce(list(DISTINCT tamanho) FILTER (tamanho <> ''), [])) AS sizes
      FROM order_items LEFT JOIN s USING (item_id) LEFT JOIN g USING (group_id) GROUP BY order_id),
a AS (SELECT order_id, count(*) AS addon_lines, coalesce(sum(quantity * price), 0) AS addons_value,
             list_sort(coalesce(list(DISTINCT id_interno) FILTER (id_interno IS NOT NULL), [])) AS flavours
      FROM order_addons LEFT JOIN v ON v.id = nullif(complement_id, 0) GROUP BY order_id)
SELECT pedidoId, usuarioId, datahora, segmento, forma_pagamento, total, coalesce(item_lines, 0) AS item_lines,
       coalesce(items_value, 0) AS items_value, coalesce(addon_lines, 0) AS addon_lines,
       coalesce(addons_value, 0) AS addons_value, coalesce(categories, []) AS categories, coalesce(sizes, []) AS sizes,
       coalesce(a.flavours, []) AS flavours
FROM o LEFT JOIN i ON i.order_id = pedidoId LEFT JOIN a ON a.order_id = pedidoId
"""
