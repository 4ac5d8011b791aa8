"""Row-level views of the raw exports: filters, first copies, lookups, scans.

Every job here keeps the input's rows one for one (or a filtered subset),
so none of them shuffles the fact table except ``dedup_keep_first``, which
shuffles on its (export file, order id) key. Lookups broadcast their
checked, one-row-per-key tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.times import parse_day, parse_day_first, parse_year_first
from fornada.operators import filters
from fornada.operators.lookups import channel_name, item_category, payment_method
from fornada.plans.consolidate import first_valid_copies
from fornada.sources import schemas
from fornada.sources.dimensions import KEYS
from fornada.sources.tables import Tables, check_layout

log = logging.getLogger(__name__)


def valid_orders_insta_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one rows without a cancellation code, all columns."""
    return filters.valid_orders_insta(Tables(spark, tables_dir).insta_orders())


def valid_orders_quero_job(spark, tables_dir: str) -> DataFrame:
    """Platform-two rows whose status is exactly delivered, all columns."""
    return filters.valid_orders_quero(Tables(spark, tables_dir).quero_orders())


def channel_orders_insta_job(spark, tables_dir: str) -> DataFrame:
    """Valid platform-one orders of the counter, delivery and dine-in channels."""
    df = filters.channel_orders(Tables(spark, tables_dir).insta_orders(), INSTA)
    return df.select("export_file", "line_no", "id", F.col("delivery_method").alias("channel"), "total")


def channel_orders_quero_job(spark, tables_dir: str) -> DataFrame:
    """Delivered platform-two orders of the counter and delivery channels."""
    df = filters.channel_orders(Tables(spark, tables_dir).quero_orders(), QUERO)
    return df.select("export_file", "line_no", "pedidoId", F.col("tipo_venda").alias("channel"), "precoTotal")


def orders_by_customer_type_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one rows of new or returning customers, valid or not."""
    df = filters.orders_by_customer_type(Tables(spark, tables_dir).insta_orders())
    return df.select("export_file", "line_no", "id", "client_id", "customer_type")


def drop_private_columns_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one rows without address, operator, driver and payment-provider columns."""
    return filters.drop_private_columns(Tables(spark, tables_dir).insta_orders())


def dedup_keep_first_job(spark, tables_dir: str) -> DataFrame:
    """First valid copy of each platform-one order within each export file."""
    df = first_valid_copies(Tables(spark, tables_dir).insta_orders(), INSTA, ["total", "client_id", "delivery_method"])
    return df.select("export_file", "id", "line_no", "total", "client_id", "delivery_method")


def order_codes(tables: Tables) -> DataFrame:
    """Channel and payment codes of every order row of both platforms."""
    insta = tables.insta_orders().select(
        F.lit(INSTA.name).alias("plataforma"), "export_file", "line_no",
        F.col("delivery_method").alias("code"), INSTA.payment_code().alias("codigo"),
    )
    quero = tables.quero_orders().select(
        F.lit(QUERO.name).alias("plataforma"), "export_file", "line_no",
        F.col("tipo_venda").alias("code"), QUERO.payment_code().alias("codigo"),
    )
    return insta.unionByName(quero)


def channel_lookup(tables: Tables, observation: Observation | None = None) -> DataFrame:
    """Channel name of every order row; an observation counts unmatched codes."""
    df = channel_name(order_codes(tables).drop("codigo"), F.col("code"), tables.dims)
    if observation is not None:
        df = df.observe(observation, F.count(F.when(F.col("segmento") == F.lit(""), 1)).alias("unmatched_codes"))
    return df.select("plataforma", "export_file", "line_no", "code", "segmento")


def channel_lookup_job(spark, tables_dir: str) -> DataFrame:
    """Sales channel name of every order row of both platforms; the number of unmatched codes is logged."""
    df = channel_lookup(Tables(spark, tables_dir))
    unmatched = df.filter(F.col("segmento") == F.lit("")).count()
    if unmatched:
        log.warning("%d order rows have a channel code without a name", unmatched)
    return df


def payment_method_resolution_job(spark, tables_dir: str) -> DataFrame:
    """Payment code of every order row resolved to method id and name."""
    tables = Tables(spark, tables_dir)
    df = payment_method(order_codes(tables).drop("code"), F.col("codigo"), tables.dims, id_out="id_forma_pagamento")
    return df.select("plataforma", "export_file", "line_no", "codigo", "id_forma_pagamento", "forma_pagamento")


def item_category_lookup_job(spark, tables_dir: str) -> DataFrame:
    """Menu category of every item line."""
    tables = Tables(spark, tables_dir)
    df = item_category(tables.order_items(), tables.dims)
    return df.select("export_file", "line_no", "group_id", "categoria")


def scan_insta_export(df: DataFrame) -> DataFrame:
    """Declared platform-one layout with parsed times; bad text fails the job.

    The input must have exactly the declared columns; any other layout is
    rejected before a row is read.
    """
    declared = schemas.with_source(schemas.INSTA_ORDERS)
    extra = sorted(set(df.columns) - set(declared.fieldNames()))
    if extra:
        from fornada.sources.tables import LayoutError

        raise LayoutError(f"insta export: unexpected columns {extra}")
    df = check_layout(df, declared, "insta export")
    return df.select(
        "export_file", "line_no", "id",
        parse_day_first("created_date").alias("created_at"),
        parse_year_first("updated_at").alias("updated_at_ts"),
        parse_day("created_only_date").alias("order_day"),
    )


def export_scan_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one export with declared columns, file and position kept and times parsed."""
    tables = Tables(spark, tables_dir)
    return scan_insta_export(spark.read.parquet(tables.path("insta_orders")))


def dimension_load_job(spark, tables_dir: str) -> DataFrame:
    """Each lookup table reduced to one row per key: rows read, rows kept."""
    tables = Tables(spark, tables_dir)
    dims = tables.dims.as_frames()
    keyed = {**KEYS, "flavour_ids": "id", "flavour_names": "id_interno"}
    raw_name = {"flavour_ids": "flavours", "flavour_names": "flavours"}
    parts = []
    for name, frame in dims.items():
        read = tables.lookup(raw_name.get(name, name)).select(
            F.lit(name).alias("table"), F.lit(1).alias("r"), F.lit(0).alias("k"))
        kept = frame.select(F.lit(name).alias("table"), F.lit(0).alias("r"), F.lit(1).alias("k"))
        parts += [read, kept]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    key = F.element_at(F.create_map(*[F.lit(x) for kv in keyed.items() for x in kv]), F.col("table"))
    return out.groupBy("table").agg(F.sum("r").alias("rows_read"), F.sum("k").alias("rows_kept")).select(
        "table", key.alias("key"), "rows_read", "rows_kept")

CHANNEL_ORDERS_INSTA_SQL = """
SELECT export_file, line_no, id, delivery_method AS channel, total FROM insta_orders
WHERE cancellation_code IS NULL AND delivery_method IN (1, 2, 3)
"""
CHANNEL_ORDERS_QUERO_SQL = """
SELECT export_file, line_no, pedidoId, tipo_venda AS channel, precoTotal FROM quero_orders
WHERE status = 'ENTREGUE' AND tipo_venda IN (1, 2)
"""
ORDERS_BY_CUSTOMER_TYPE_SQL = """
SELECT export_file, line_no, id, client_id, CASE client_first_order WHEN 1 THEN 'new' ELSE 'returning' END AS customer_type
FROM insta_orders WHERE client_first_order IN (0, 1)
"""
VALID_ORDERS_INSTA_SQL = "SELECT * FROM insta_orders WHERE cancellation_code IS NULL"
VALID_ORDERS_QUERO_SQL = "SELECT * FROM quero_orders WHERE status = 'ENTREGUE'"
DROP_PRIVATE_COLUMNS_SQL = (
    "SELECT * EXCLUDE (store_id, operator_name, address, observation, source, driver_name, zipcode, pix_code) "
    "FROM insta_orders"
)
DEDUP_KEEP_FIRST_SQL = """
SELECT export_file, id, line_no, total, client_id, delivery_method FROM (
  SELECT *, row_number() OVER (PARTITION BY export_file, id ORDER BY line_no) AS rn
  FROM insta_orders WHERE cancellation_code IS NULL) WHERE rn = 1
"""
CHANNEL_LOOKUP_SQL = """
WITH ch AS (SELECT id, nome FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
            FROM sales_channels) WHERE rn = 1),
codes AS (SELECT 'INSTADELIVERY' AS plataforma, export_file, line_no, delivery_method AS code FROM insta_orders
          UNION ALL SELECT 'QUERODELIVERY', export_file, line_no, tipo_venda FROM quero_orders)
SELECT plataforma, export_file, line_no, code, coalesce(ch.nome, '') AS segmento FROM codes LEFT JOIN ch ON ch.id = codes.code
"""
PAYMENT_METHOD_RESOLUTION_SQL = """
WITH pc AS (SELECT codigo_app, id_forma_pagamento FROM (SELECT *, row_number() OVER (PARTITION BY codigo_app ORDER BY line_no) AS rn
            FROM payment_codes) WHERE rn = 1),
pm AS (SELECT id, nome FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
       FROM payment_methods) WHERE rn = 1),
codes AS (SELECT 'INSTADELIVERY' AS plataforma, export_file, line_no, CAST(payment_id AS VARCHAR) AS codigo FROM insta_orders
          UNION ALL SELECT 'QUERODELIVERY', export_file, line_no, formaPagamento FROM quero_orders)
SELECT plataforma, export_file, line_no, codigo, pc.id_forma_pagamento, coalesce(pm.nome, '') AS forma_pagamento
FROM codes LEFT JOIN pc ON pc.codigo_app = codes.codigo LEFT JOIN pm ON pm.id = pc.id_forma_pagamento
"""
ITEM_CATEGORY_LOOKUP_SQL = """
WITH g AS (SELECT group_id, item FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY line_no) AS rn
           FROM menu_groups) WHERE rn = 1)
SELECT i.export_file, i.line_no, i.group_id, coalesce(g.item, '') AS categoria FROM order_items i LEFT JOIN g ON g.group_id = i.group_id
"""
EXPORT_SCAN_SQL = """
SELECT export_file, line_no, id, strptime(created_date, '%d/%m/%Y %H:%M:%S') AS created_at,
       strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at_ts, strptime(created_only_date, '%d/%m/%Y')::DATE AS order_day
FROM insta_orders
"""
