"""Consolidation: raw order exports to canonical warehouse order rows.

Platform one (``consolidate_insta``): valid orders (no cancellation code),
first copy per (export file, order id), customer fields cleaned, channel
and payment method normalised, creation time read day-first as local time.

Platform two (``consolidate_quero``): delivered orders only, first copy per
(export file, order id), customer fields blanked, credit surcharge and
platform commission applied, UTC creation time shown as Sao Paulo time.

Both give the same 15 columns (``schemas.CANONICAL_COLUMNS``); with
``keep_source=True`` the export file and row position follow them.

Plan: scan (pruned, validity filter pushed down) -> one shuffle on
(export_file, order id) for the dedup -> broadcast lookups -> projection.
The dedup key contains the export file, so an order exported twice keeps a
row per file; null order ids form one group per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.money import credit_surcharge, platform_commission
from fornada.functions.times import parse_day_first, utc_iso_to_local
from fornada.operators.dedup import keep_first
from fornada.operators.lookups import channel_name, payment_method
from fornada.sources.schemas import CANONICAL_COLUMNS
from fornada.sources.tables import Tables

SOURCE = ("export_file", "line_no")

# Export columns each consolidation reads (besides the order id and source).
INSTA_COLUMNS = (
    "client_id", "client_name", "client_phone", "delivery_method", "total", "client_first_order",
    "client_total_orders", "created_date", "payment_id", "payment_name",
)
QUERO_COLUMNS = ("precoTotal", "formaPagamento", "tipo_venda", "createdAt", "usuarioQtdPedidosEntreguesPlace")


def first_valid_copies(raw: DataFrame, feed, columns=None) -> DataFrame:
    """Valid rows of ``feed``, then the first copy per (export file, order id).

    The validity filter runs first, so a cancelled first copy loses to a
    later valid copy in the same file. ``columns`` limits the copied
    columns, which keeps the scan and the shuffle narrow.
    """
    valid = raw.filter(feed.valid())
    if columns is not None:
        valid = valid.select(feed.order_id, *columns, *SOURCE)
    return keep_first(valid, ["export_file", feed.order_id], ["line_no"])


def _finish(df: DataFrame, keep_source: bool) -> DataFrame:
    cols = list(CANONICAL_COLUMNS) + (list(SOURCE) if keep_source else [])
    return df.select(*cols)


def consolidate_insta(raw: DataFrame, dims, keep_source: bool = False) -> DataFrame:
    """Canonical order rows from a platform-one export."""
    df = first_valid_copies(raw, INSTA, INSTA_COLUMNS)
    df = channel_name(df, F.col("delivery_method"), dims)
    df = payment_method(df, INSTA.payment_code(), dims)
    df = df.select(
        F.col("id").alias("pedidoId"),
        F.col("client_id").alias("usuarioId"),
        F.coalesce(F.col("client_name"), F.lit("")).alias("usuarioNome"),
        F.coalesce(F.col("client_phone").cast("string"), F.lit("0")).alias("celularUsuario"),
        F.col("total"),
        F.col("total").alias("total_pago_cliente"),
        F.lit(0.0).alias("taxa_plataforma"),
        F.col("delivery_method").alias("tipo_venda"),
        F.col("client_total_orders").alias("qtdPedidosUsuario"),
        parse_day_first("created_date").alias("datahora"),
        F.col("payment_name").alias("formaPagamento"),
        INSTA.first_order().alias("primeiroPedido"),
        F.lit(INSTA.name).alias("plataforma"),
        F.col("segmento"),
        F.col("forma_pagamento"),
        *[F.col(c) for c in SOURCE],
    )
    return _finish(df, keep_source)


def consolidate_quero(raw: DataFrame, dims, keep_source: bool = False, pass_order_count: bool = False) -> DataFrame:
    """Canonical order rows from a platform-two export.

    The platform-two warehouse rows carry no customer identity and an order
    count of 0; ``pass_order_count=True`` stores the customer's earlier
    delivered orders instead.
    """
    df = first_valid_copies(raw, QUERO, QUERO_COLUMNS)
    df = channel_name(df, F.col("tipo_venda"), dims)
    df = payment_method(df, QUERO.payment_code(), dims)
    order_count = (
        F.col("usuarioQtdPedidosEntreguesPlace") if pass_order_count else F.lit(0).cast("bigint")
    )
    df = df.select(
        F.coalesce(F.col("pedidoId"), F.lit("")).alias("pedidoId"),
        F.lit("").alias("usuarioId"),
        F.lit("").alias("usuarioNome"),
        F.lit("").alias("celularUsuario"),
        F.col("precoTotal").alias("total"),
        credit_surcharge("precoTotal", "forma_pagamento").alias("total_pago_cliente"),
        platform_commission("precoTotal").alias("taxa_plataforma"),
        F.col("tipo_venda"),
        order_count.alias("qtdPedidosUsuario"),
        utc_iso_to_local("createdAt").alias("datahora"),
        F.coalesce(F.col("formaPagamento"), F.lit("")).alias("formaPagamento"),
        QUERO.first_order().alias("primeiroPedido"),
        F.lit(QUERO.name).alias("plataforma"),
        F.col("segmento"),
        F.col("forma_pagamento"),
        *[F.col(c) for c in SOURCE],
    )
    return _finish(df, keep_source)


def consolidated_orders(tables: Tables, keep_source: bool = False) -> DataFrame:
    """Both platforms' canonical rows over every export in the tables."""
    dims = tables.dims
    insta = consolidate_insta(tables.insta_orders(), dims, keep_source)
    quero = consolidate_quero(tables.quero_orders(), dims, keep_source)
    return insta.unionByName(quero)


def consolidate_insta_job(spark, tables_dir: str) -> DataFrame:
    """Canonical rows of every platform-one export in ``tables_dir``."""
    tables = Tables(spark, tables_dir)
    return consolidate_insta(tables.insta_orders(), tables.dims)


def consolidate_quero_job(spark, tables_dir: str) -> DataFrame:
    """Canonical rows of every platform-two export in ``tables_dir``."""
    tables = Tables(spark, tables_dir)
    return consolidate_quero(tables.quero_orders(), tables.dims)


# The same rows in SQL, over the raw tables registered under their names.
FIRST_ROW_LOOKUPS_SQL = """
ch AS (SELECT id, nome FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
       FROM sales_channels) WHERE rn = 1),
pc AS (SELECT codigo_app, id_forma_pagamento FROM (SELECT *, row_number() OVER (PARTITION BY codigo_app ORDER BY line_no) AS rn
       FROM payment_codes) WHERE rn = 1),
pm AS (SELECT id, nome FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
       FROM payment_methods) WHERE rn = 1)
"""

CONSOLIDATE_INSTA_BODY_SQL = """
SELECT v.id AS pedidoId, v.client_id AS usuarioId, coalesce(v.client_name, '') AS usuarioNome,
       coalesce(CAST(v.client_phone AS VARCHAR), '0') AS celularUsuario,
       v.total AS total, v.total AS total_pago_cliente, CAST(0.0 AS DOUBLE) AS taxa_plataforma,
       v.delivery_method AS tipo_venda, v.client_total_orders AS qtdPedidosUsuario,
       strptime(v.created_date, '%d/%m/%Y %H:%M:%S') AS datahora, v.payment_name AS formaPagamento,
       coalesce(v.client_first_order <> 0, false) AS primeiroPedido, 'INSTADELIVERY' AS plataforma,
       coalesce(ch.nome, '') AS segmento, coalesce(pm.nome, '') AS forma_pagamento,
       v.export_file AS export_file, v.line_no AS line_no
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_file, id ORDER BY line_no) AS rn
      FROM insta_orders WHERE cancellation_code IS NULL) WHERE rn = 1) v
LEFT JOIN ch ON ch.id = v.delivery_method
LEFT JOIN pc ON pc.codigo_app = CAST(v.payment_id AS VARCHAR)
LEFT JOIN pm ON pm.id = pc.id_forma_pagamento
"""

CONSOLIDATE_QUERO_BODY_SQL = """
SELECT coalesce(v.pedidoId, '') AS pedidoId, '' AS usuarioId, '' AS usuarioNome, '' AS celularUsuario,
       v.precoTotal AS total,
       CASE WHEN coalesce(pm.nome, '') = 'CREDITO' THEN v.precoTotal + v.precoTotal * 0.04 ELSE v.precoTotal END
           AS total_pago_cliente,
       v.precoTotal * 0.08 AS taxa_plataforma, v.tipo_venda AS tipo_venda, CAST(0 AS BIGINT) AS qtdPedidosUsuario,
       date_trunc('second', timezone('America/Sao_Paulo', timezone('UTC',
           strptime(regexp_replace(v.createdAt, '(\\.[0-9]*)?Z$', ''), '%Y-%m-%dT%H:%M:%S')))) AS datahora,
       coalesce(v.formaPagamento, '') AS formaPagamento,
       coalesce(v.usuarioQtdPedidosEntreguesPlace = 0, false) AS primeiroPedido, 'QUERODELIVERY' AS plataforma,
       coalesce(ch.nome, '') AS segmento, coalesce(pm.nome, '') AS forma_pagamento,
       v.export_file AS export_file, v.line_no AS line_no
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_file, pedidoId ORDER BY line_no) AS rn
      FROM quero_orders WHERE status = 'ENTREGUE') WHERE rn = 1) v
LEFT JOIN ch ON ch.id = v.tipo_venda
LEFT JOIN pc ON pc.codigo_app = v.formaPagamento
LEFT JOIN pm ON pm.id = pc.id_forma_pagamento
"""

_CANONICAL_LIST = ", ".join(CANONICAL_COLUMNS)

CONSOLIDATE_INSTA_SQL = (
    f"WITH {FIRST_ROW_LOOKUPS_SQL} SELECT {_CANONICAL_LIST} FROM ({CONSOLIDATE_INSTA_BODY_SQL}) t"
)
CONSOLIDATE_QUERO_SQL = (
    f"WITH {FIRST_ROW_LOOKUPS_SQL} SELECT {_CANONICAL_LIST} FROM ({CONSOLIDATE_QUERO_BODY_SQL}) t"
)
# Both platforms' canonical rows with their export file: the input of most reports.
CONSOLIDATED_ORDERS_SQL = (
    f"WITH {FIRST_ROW_LOOKUPS_SQL} SELECT * FROM ({CONSOLIDATE_INSTA_BODY_SQL}) a "
    f"UNION ALL SELECT * FROM ({CONSOLIDATE_QUERO_BODY_SQL}) b"
)
