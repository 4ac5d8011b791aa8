"""The two order feeds and what differs between them.

A feed is a small description of one platform's export: which columns hold
the order id, customer, amount and channel, which rows are valid orders,
who counts as a new customer, and how its payment code reads as text.
Consolidation and the daily reports are written once against this
description.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channel codes shared by both platforms.
COUNTER, DELIVERY, DINE_IN = 1, 2, 3


@dataclass(frozen=True)
class Feed:
    name: str
    order_id: str
    customer_id: str
    total: str
    channel: str
    channels: dict[str, int]
    valid: Callable[[], Column]
    new_customer: Callable[[], Column]
    retention_new: Callable[[], Column]
    payment_code: Callable[[], Column]
    first_order: Callable[[], Column]
    day_text: str = "created_only_date"


INSTA = Feed(
    name="INSTADELIVERY",
    order_id="id",
    customer_id="client_id",
    total="total",
    channel="delivery_method",
    channels={"balcao": COUNTER, "delivery": DELIVERY, "mesa": DINE_IN},
    # any cancellation code, 0 included, cancels the order
    valid=lambda: F.col("cancellation_code").isNull(),
    # first orders with a customer id, dine-in left out (a null channel counts)
    new_customer=lambda: (F.col("client_first_order") == 1) & ~F.col("delivery_method").eqNullSafe(DINE_IN),
    retention_new=lambda: F.col("client_first_order") == 1,
    payment_code=lambda: F.col("payment_id").cast("string"),
    # the customer's first order: flag present and not 0
    first_order=lambda: F.coalesce(F.col("client_first_order") != 0, F.lit(False)),
)

QUERO = Feed(
    name="QUERODELIVERY",
    order_id="pedidoId",
    customer_id="usuarioId",
    total="precoTotal",
    channel="tipo_venda",
    channels={"balcao": COUNTER, "delivery": DELIVERY},
    # only orders whose status is exactly the delivered status are valid
    valid=lambda: F.col("status") == F.lit("ENTREGUE"),
    # no earlier delivered orders at this restaurant
    new_customer=lambda: F.col("usuarioQtdPedidosEntreguesPlace") == 0,
    # the platform-two retention figure treats "one earlier order" as new;
    # kept as the reports have always computed it
    retention_new=lambda: F.col("usuarioQtdPedidosEntreguesPlace") == 1,
    payment_code=lambda: F.col("formaPagamento"),
    # the customer's first order: no earlier delivered orders (null gives false)
    first_order=lambda: F.col("usuarioQtdPedidosEntreguesPlace").eqNullSafe(0),
)
