"""Declared layouts of the exports, lookup tables and warehouse tables.

Exports are read with these column lists rather than inferred, so a file
with a different layout is rejected instead of being silently misread.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Private columns present in the platform-one export tables.
INSTA_PRIVATE_COLUMNS = (
    "store_id", "operator_name", "address", "observation", "source", "driver_name", "zipcode", "pix_code",
)
# Every address, operational and payment-provider column a full platform-one
# export can carry; all are removed before sharing, absent ones ignored.
INSTA_PRIVATE_EXPORT_COLUMNS = (
    "client", "store_id", "operator_name", "offline", "address", "observation", "reference", "source",
    "driver_name", "zipcode", "short_id_value", "instagram_points", "mercadopago_id", "mercadopago_status",
    "mercadopago_payer_id", "mercadopago_date_created", "mercadopago_status_text", "ifood_display_id",
    "ifood_shipping_order_id", "ifood_discount", "ifood_order_id", "pix_id", "pix_status", "pix_code",
    "pix_image_url",
)

INSTA_ORDERS = _struct(
    ("id", S), ("client_id", S), ("client_name", S), ("client_phone", L), ("delivery_method", L),
    ("total", D), ("client_first_order", L), ("client_total_orders", L), ("created_date", S),
    ("updated_at", S), ("payment_id", L), ("payment_name", S), ("cancellation_code", L),
    ("created_only_date", S), ("created_only_time", S),
    *[(c, S) for c in INSTA_PRIVATE_COLUMNS],
)

QUERO_ORDERS = _struct(
    ("pedidoId", S), ("codigo", S), ("carrinhoId", S), ("status", S), ("usuarioId", S),
    ("usuarioNome", S), ("celularUsuario", S), ("usuarioQtdPedidosEntreguesPlace", L),
    ("usuarioQtdPedidosEntreguesPlataforma", L), ("quantidadeProdutos", L), ("precoProdutos", D),
    ("precoTotal", D), ("formaPagamento", S), ("tipo_venda", L), ("createdAt", S), ("updatedAt", S),
    ("minutosEntrega", L), ("previsaoMinutosEntrega", L), ("solicitacaoCancelamentoEfetuado", B),
    ("isPedidoPrimeiraCompraPlace", B), ("created_only_date", S),
)

ORDER_ITEMS = _struct(
    ("order_id", S), ("item_id", L), ("group_id", L), ("item_name", S), ("quantity", L),
    ("unit_price", D), ("observation", S),
)

ORDER_ADDONS = _struct(
    ("order_id", S), ("item_id", L), ("complement_id", L), ("complement_name", S), ("quantity", L),
    ("price", D),
)

UPLOAD_EVENTS = _struct(
    ("event_id", S), ("bucket", S), ("name", S), ("generation", L), ("size_bytes", L),
    ("content_type", S), ("time_created", TS), ("event_time", TS),
)

SALES_CHANNELS = _struct(("id", L), ("nome", S))
PAYMENT_METHODS = _struct(("id", L), ("nome", S))
PAYMENT_CODES = _struct(("codigo_app", S), ("id_forma_pagamento", L))
ITEM_SIZES = _struct(("item_id", L), ("item_name", S), ("tamanho", S), ("num_sabores", L))
MENU_GROUPS = _struct(("group_id", L), ("group_name", S), ("item", S))
FLAVOURS = _struct(("id_interno", L), ("id", L), ("nome", S))

# Every raw export carries the uploaded object name and the 1-based row
# position inside that object; together they identify a row.
SOURCE_COLUMNS = (("export_file", S), ("line_no", L))

# Canonical order table, in output order.
CANONICAL_ORDER = _struct(
    ("pedidoId", S), ("usuarioId", S), ("usuarioNome", S), ("celularUsuario", S), ("total", D),
    ("total_pago_cliente", D), ("taxa_plataforma", D), ("tipo_venda", L), ("qtdPedidosUsuario", L),
    ("datahora", TS), ("formaPagamento", S), ("primeiroPedido", B), ("plataforma", S),
    ("segmento", S), ("forma_pagamento", S),
)
CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_ORDER.fields)

# The warehouse stores the first-order flag as 0/1.
WAREHOUSE_ORDER = T.StructType(
    [T.StructField(f.name, L if f.name == "primeiroPedido" else f.dataType, True) for f in CANONICAL_ORDER.fields]
)

RAW_TABLES = {
    "insta_orders": INSTA_ORDERS,
    "quero_orders": QUERO_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_addons": ORDER_ADDONS,
}
LOOKUP_TABLES = {
    "sales_channels": SALES_CHANNELS,
    "payment_methods": PAYMENT_METHODS,
    "payment_codes": PAYMENT_CODES,
    "item_sizes": ITEM_SIZES,
    "menu_groups": MENU_GROUPS,
    "flavours": FLAVOURS,
}


def with_source(schema: T.StructType) -> T.StructType:
    """The schema followed by the export file and row position columns."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])


def with_position(schema: T.StructType) -> T.StructType:
    """A lookup table schema followed by its row position column."""
    return T.StructType(list(schema.fields) + [T.StructField("line_no", L, True)])
