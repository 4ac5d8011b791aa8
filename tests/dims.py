"""Small lookup tables built by the tests (made up for the tests, with repeated keys)."""

from __future__ import annotations

from fornada.sources.dimensions import Dimensions

SALES_CHANNELS = [(1, "BALCAO", 1), (2, "DELIVERY", 2), (3, "MESA", 3)]
PAYMENT_METHODS = [(1, "DINHEIRO", 1), (2, "PIX", 2), (3, "DEBITO", 3), (4, "CREDITO", 4), (5, "PAGSEGURO", 5)]
PAYMENT_CODES = [
    ("2", 1, 1), ("44", 1, 2), ("1307", 2, 3), ("1", 3, 4), ("7", 3, 5), ("8", 4, 6), ("17", 4, 7), ("41", 5, 8),
    ("DINHEIRO", 1, 9), ("VISA_DEBITO", 3, 10), ("VISA_CREDITO", 4, 11), ("ELO_CREDITO", 4, 12), ("27", 9, 13),
]
ITEM_SIZES = [
    (100, "Pizza grande", "GRANDE", 2, 1),
    (101, "Pizza pequena", "PEQUENA", 1, 2),
    (100, "Pizza grande (old)", "MEDIA", 3, 3),
    (200, "Refrigerante", None, None, 4),
]
MENU_GROUPS = [(10, "Pizzas", "PIZZA", 1), (11, "Bebidas", "BEBIDA", 2), (10, "Pizzas antigas", "COMBO", 3)]
FLAVOURS = [
    (1, 5001, "Mussarela", 1),
    (1, 5002, "Mussarela", 2),
    (2, 5003, None, 3),
    (2, 5004, "Calabresa", 4),
    (3, 5005, "Portuguesa", 5),
    (3, 5005, "Portuguesa", 6),
    (3, 5006, "PORTUGUESA", 7),
]


def build(spark) -> Dimensions:
    frames = {
        "sales_channels": spark.createDataFrame(SALES_CHANNELS, "id long, nome string, line_no long"),
        "payment_methods": spark.createDataFrame(PAYMENT_METHODS, "id long, nome string, line_no long"),
        "payment_codes": spark.createDataFrame(PAYMENT_CODES, "codigo_app string, id_forma_pagamento long, line_no long"),
        "item_sizes": spark.createDataFrame(
            ITEM_SIZES, "item_id long, item_name string, tamanho string, num_sabores long, line_no long"
        ),
        "menu_groups": spark.createDataFrame(MENU_GROUPS, "group_id long, group_name string, item string, line_no long"),
        "flavours": spark.createDataFrame(FLAVOURS, "id_interno long, id long, nome string, line_no long"),
    }
    return Dimensions.from_frames(frames)
