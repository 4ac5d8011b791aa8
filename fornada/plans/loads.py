"""Loading jobs: announced exports into the warehouse tables.

* ``load_orders`` routes every announced object by name prefix,
  consolidates the rows of each order export and appends them to the
  warehouse order table (first-order flag stored as 0/1).
* ``load_items`` adds the pizza size to item lines.
* ``load_addons`` adds the canonical flavour id and name to add-on lines.

Every append goes through ``WarehouseTable``, which loads each source file
once: repeated notifications, new generations of a name and reruns add no
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.operators.lookups import flavour, item_size
from fornada.plans.consolidate import consolidate_insta, consolidate_quero
from fornada.plans.erasure import without_identity
from fornada.session import fresh_folder
from fornada.sources import routing
from fornada.sources.exports import CsvExports
from fornada.sources.schemas import (
    CANONICAL_COLUMNS, INSTA_ORDERS, ORDER_ADDONS, ORDER_ITEMS, QUERO_ORDERS, WAREHOUSE_ORDER, with_source,
)
from fornada.sources.tables import Tables
from fornada.sources.warehouse import WarehouseTable

# Columns of the warehouse tables.
ORDER_WITH_FILE = T.StructType([*WAREHOUSE_ORDER.fields, T.StructField("export_file", T.StringType())])
ITEM_WITH_SIZE = T.StructType([*with_source(ORDER_ITEMS).fields, T.StructField("tamanho", T.StringType())])
ADDON_WITH_FLAVOUR = T.StructType(
    [*with_source(ORDER_ADDONS).fields, T.StructField("id_sabor", T.LongType()), T.StructField("nome_sabor", T.StringType())]
)


def conform_orders(df: DataFrame) -> DataFrame:
    """Cast canonical rows to the warehouse types (first-order flag as 0/1)."""
    extra = [c for c in df.columns if c not in CANONICAL_COLUMNS]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_ORDER.fields], *extra)


def announced_orders(tables: Tables, events: DataFrame) -> DataFrame:
    """Conformed rows of every announced order export, with their export file.

    Objects whose names match no order prefix are logged and skipped.
    """
    routed = routing.routed_names(events, routing.ORDER_PREFIXES)
    dims = tables.dims
    insta_rows = routing.rows_of_objects(tables.insta_orders(), routing.objects_of_feed(routed, "INSTADELIVERY"))
    quero_rows = routing.rows_of_objects(tables.quero_orders(), routing.objects_of_feed(routed, "QUERODELIVERY"))
    insta = consolidate_insta(insta_rows, dims, keep_source=True)
    quero = consolidate_quero(quero_rows, dims, keep_source=True)
    return conform_orders(insta.unionByName(quero)).drop("line_no")


def enrich_items(items: DataFrame, dims) -> DataFrame:
    """Item lines with ``tamanho``: '' for unknown items, null for drinks."""
    return item_size(items, dims)


def enrich_addons(addons: DataFrame, dims) -> DataFrame:
    """Add-on lines with ``id_sabor`` and ``nome_sabor``."""
    return flavour(addons, dims)


def load_orders(spark, tables: Tables, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load every announced order export once; returns the warehouse order table."""
    rows = announced_orders(tables, tables.upload_events())
    table = WarehouseTable(spark, f"{warehouse_dir}/orders", fmt)
    table.append(without_identity(rows, warehouse_dir), "export_file")
    return table.read(WAREHOUSE_ORDER).select(*CANONICAL_COLUMNS)


def load_items(spark, tables: Tables, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    table = WarehouseTable(spark, f"{warehouse_dir}/items", fmt)
    table.append(enrich_items(tables.order_items(), tables.dims), "export_file")
    return table.read(ITEM_WITH_SIZE).select(*ITEM_WITH_SIZE.fieldNames())


def load_addons(spark, tables: Tables, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    table = WarehouseTable(spark, f"{warehouse_dir}/addons", fmt)
    table.append(enrich_addons(tables.order_addons(), tables.dims), "export_file")
    return table.read(ADDON_WITH_FLAVOUR).select(*ADDON_WITH_FLAVOUR.fieldNames())


def load_csv_exports(spark, exports_dir: str, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the announced CSV exports of a folder into the three warehouse tables.

    Returns the order table with each row's export file. Running it again
    adds no rows.
    """
    tables = CsvExports(spark, exports_dir, tables_dir)
    warehouse = warehouse_dir or fresh_folder(spark, "warehouse")
    load_orders(spark, tables, warehouse)
    load_items(spark, tables, warehouse)
    load_addons(spark, tables, warehouse)
    return WarehouseTable(spark, f"{warehouse}/orders").read(ORDER_WITH_FILE).select("export_file", *CANONICAL_COLUMNS)


def load_orders_job(spark, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Warehouse order table after loading every announced order export in ``tables_dir``."""
    return load_orders(spark, Tables(spark, tables_dir), warehouse_dir or fresh_folder(spark, "warehouse"))


def load_items_job(spark, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Warehouse item table after loading every item export in ``tables_dir``."""
    return load_items(spark, Tables(spark, tables_dir), warehouse_dir or fresh_folder(spark, "warehouse"))


def load_addons_job(spark, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Warehouse add-on table after loading every add-on export in ``tables_dir``."""
    return load_addons(spark, Tables(spark, tables_dir), warehouse_dir or fresh_folder(spark, "warehouse"))


def warehouse_append_job(spark, tables_dir: str, warehouse_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Append conformed orders of both platforms, then replay the same load.

    Returns the ledger: one row per source file with the rows it added.
    The replay adds nothing, which the ledger shows as a single batch per
    file.
    """
    tables = Tables(spark, tables_dir)
    table = WarehouseTable(spark, f"{warehouse_dir or fresh_folder(spark, 'warehouse')}/orders", fmt)
    dims = tables.dims
    rows = conform_orders(
        consolidate_insta(tables.insta_orders(), dims, keep_source=True).unionByName(
            consolidate_quero(tables.quero_orders(), dims, keep_source=True)
        )
    ).drop("line_no")
    table.append(rows, "export_file")
    table.append(rows, "export_file")
    return table.ledger()


def feed_routing_job(spark, tables_dir: str) -> DataFrame:
    """Every announced object name with its order feed (null when skipped)."""
    return routing.route_objects(Tables(spark, tables_dir).upload_events())


def load_orders_sql(*more: str) -> str:
    from fornada.plans.consolidate import CONSOLIDATE_INSTA_BODY_SQL, CONSOLIDATE_QUERO_BODY_SQL, FIRST_ROW_LOOKUPS_SQL

    flag = "CAST(primeiroPedido AS BIGINT) AS primeiroPedido"
    cols = ", ".join([*more, *(c if c != "primeiroPedido" else flag for c in CANONICAL_COLUMNS)])
    return (
        f"WITH {FIRST_ROW_LOOKUPS_SQL}, names AS (SELECT DISTINCT name FROM upload_events) "
        f"SELECT {cols} FROM ({CONSOLIDATE_INSTA_BODY_SQL}) a WHERE a.export_file IN "
        f"(SELECT name FROM names WHERE starts_with(name, 'INSTADELIVERY')) "
        f"UNION ALL SELECT {cols} FROM ({CONSOLIDATE_QUERO_BODY_SQL}) b WHERE b.export_file IN "
        f"(SELECT name FROM names WHERE starts_with(name, 'QUERODELIVERY'))"
    )


# Orders loaded from announced exports, first-order flag as 0/1.
LOAD_ORDERS_SQL = load_orders_sql()


def load_csv_exports_sql() -> str:
    """The same rows with their export file, from files in which empty text and null are one."""
    blank = {
        name: ", ".join(f"nullif({f.name}, '') AS {f.name}" for f in schema.fields if f.dataType == T.StringType())
        for name, schema in (("insta_orders", INSTA_ORDERS), ("quero_orders", QUERO_ORDERS))
    }
    tables = ", ".join(f"{name} AS (SELECT * REPLACE ({columns}) FROM main.{name})" for name, columns in blank.items())
    return f"WITH {tables}, " + load_orders_sql("export_file").removeprefix("WITH ")


# Orders loaded from the announced CSV exports.
LOAD_CSV_EXPORTS_SQL = load_csv_exports_sql()

LOAD_ITEMS_SQL = """
WITH s AS (SELECT item_id, tamanho FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_no) AS rn
           FROM item_sizes) WHERE rn = 1)
SELECT i.order_id, i.item_id, i.group_id, i.item_name, i.quantity, i.unit_price, i.observation, i.export_file, i.line_no,
       CASE WHEN s.item_id IS NULL THEN '' ELSE s.tamanho END AS tamanho
FROM order_items i LEFT JOIN s ON s.item_id = i.item_id
"""

LOAD_ADDONS_SQL = """
WITH fi AS (SELECT id, id_interno FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
            FROM flavours) WHERE rn = 1),
     fn AS (SELECT id_interno, nome FROM (SELECT *, row_number() OVER (PARTITION BY id_interno ORDER BY line_no) AS rn
            FROM flavours) WHERE rn = 1)
SELECT a.order_id, a.item_id, a.complement_id, a.complement_name, a.quantity, a.price, a.export_file, a.line_no,
       fi.id_interno AS id_sabor, fn.nome AS nome_sabor
FROM order_addons a LEFT JOIN fi ON fi.id = nullif(a.complement_id, 0) LEFT JOIN fn ON fn.id_interno = fi.id_interno
"""

FEED_ROUTING_SQL = """
SELECT name,
       CASE WHEN starts_with(name, 'INSTADELIVERY') THEN 'INSTADELIVERY'
            WHEN starts_with(name, 'QUERODELIVERY') THEN 'QUERODELIVERY' END AS feed,
       count(*) AS notifications, count(DISTINCT generation) AS generations, min(event_time) AS first_seen
FROM upload_events GROUP BY name
"""
