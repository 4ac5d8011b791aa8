"""The six lookup tables, loaded once and reduced to one row per key.

In every lookup table the first row by position wins when a key repeats.
Each reduced table is broadcast to the lookups only after its row count is
checked against ``max_broadcast_rows``; one small job counts all six
tables at once, reading at most ``max_broadcast_rows + 1`` rows of each.
A table over the bound is joined the ordinary way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.operators.dedup import keep_first

MAX_BROADCAST_ROWS = 1_000_000

# (lookup table, its key column)
KEYS = {
    "sales_channels": "id",
    "payment_methods": "id",
    "payment_codes": "codigo_app",
    "item_sizes": "item_id",
    "menu_groups": "group_id",
}
LOOKUP_NAMES = list(KEYS) + ["flavours"]


def first_per_key(df: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """One row per key: the first by position; rows with a null key are dropped."""
    return keep_first(df.filter(F.col(key).isNotNull()), [key], [order])


def table_sizes(tables: dict[str, DataFrame], cap: int) -> dict[str, int]:
    """Row counts of several tables in one job, each counted up to ``cap + 1``."""
    parts = [df.limit(cap + 1).select(F.lit(name).alias("table")) for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, parts).groupBy("table").count().collect()
    sizes = {name: 0 for name in tables}
    sizes.update({r["table"]: r["count"] for r in rows})
    return sizes


@dataclass
class Dimensions:
    sales_channels: DataFrame
    payment_methods: DataFrame
    payment_codes: DataFrame
    item_sizes: DataFrame
    menu_groups: DataFrame
    flavour_ids: DataFrame
    flavour_names: DataFrame
    payment_resolution: DataFrame

    @classmethod
    def from_frames(
        cls, raw: dict[str, DataFrame], max_broadcast_rows: int = MAX_BROADCAST_ROWS, cache: bool = False
    ) -> "Dimensions":
        """Build from the six raw lookup tables (each with a ``line_no`` column).

        With ``cache=True`` the reduced tables are kept in memory once
        computed; they are small and every job reuses them.
        """
        sizes = table_sizes(raw, max_broadcast_rows)

        def small(name: str, df: DataFrame) -> DataFrame:
            df = df.cache() if cache else df
            return F.broadcast(df) if sizes[name] <= max_broadcast_rows else df

        reduced = {name: first_per_key(raw[name], key) for name, key in KEYS.items()}
        flavours = raw["flavours"]
        flavour_ids = first_per_key(flavours, "id").select("id", "id_interno")
        flavour_names = first_per_key(flavours, "id_interno").select("id_interno", "nome")
        # code text -> (method id, method name); name is null when the id has no method
        resolution = reduced["payment_codes"].alias("c").join(
            reduced["payment_methods"].alias("m"), F.col("c.id_forma_pagamento") == F.col("m.id"), "left"
        ).select(
            F.col("c.codigo_app").alias("codigo_app"),
            F.col("c.id_forma_pagamento").alias("method_id"),
            F.col("m.nome").alias("method_name"),
        )
        return cls(
            sales_channels=small("sales_channels", reduced["sales_channels"]),
            payment_methods=small("payment_methods", reduced["payment_methods"]),
            payment_codes=small("payment_codes", reduced["payment_codes"]),
            item_sizes=small("item_sizes", reduced["item_sizes"]),
            menu_groups=small("menu_groups", reduced["menu_groups"]),
            flavour_ids=small("flavours", flavour_ids),
            flavour_names=small("flavours", flavour_names),
            payment_resolution=small("payment_codes", resolution)
            if sizes["payment_methods"] <= max_broadcast_rows
            else (resolution.cache() if cache else resolution),
        )

    @classmethod
    def load(cls, tables, max_broadcast_rows: int = MAX_BROADCAST_ROWS, cache: bool = False) -> "Dimensions":
        return cls.from_frames({n: tables.lookup(n) for n in LOOKUP_NAMES}, max_broadcast_rows, cache)

    def as_frames(self) -> dict[str, DataFrame]:
        """The reduced tables, as the ``dimension_load`` report lists them."""
        return {
            "sales_channels": self.sales_channels,
            "payment_methods": self.payment_methods,
            "payment_codes": self.payment_codes,
            "item_sizes": self.item_sizes,
            "menu_groups": self.menu_groups,
            "flavour_ids": self.flavour_ids,
            "flavour_names": self.flavour_names,
        }
