"""Lookup joins: attach values from a small table keyed by one column.

A lookup behaves like a dictionary: every fact row is kept exactly once,
the matching dimension row supplies the values, and a miss gives a default.
The dimension must already have one row per key (see
``fornada.sources.dimensions``), so the join never multiplies fact rows. A
match marker tells a miss (default) apart from a hit whose value is null:
a known drink has a null size, an unknown item has ``''``.

Dimensions whose size has been checked are broadcast, so the fact side is
never shuffled; larger ones fall back to Spark's own join choice.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()


def lookup(
    fact: DataFrame,
    key: Column,
    dim: DataFrame,
    dim_key: str,
    values: dict[str, str],
    default=None,
    hit_column: str | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``key == dim[dim_key]`` and add ``values``.

    ``values`` maps output column names to dimension columns. Rows whose key
    is null or unmatched get ``default`` in every value column (``None``
    keeps the null). ``hit_column`` optionally keeps the match marker.
    """
    tag = next(_counter)
    fact_key, dim_key_col, hit = f"__lk{tag}_fk", f"__lk{tag}_dk", f"__lk{tag}_hit"
    value_cols = {out: f"__lk{tag}_v_{i}" for i, out in enumerate(values)}
    d = dim.select(
        F.col(dim_key).alias(dim_key_col),
        F.lit(True).alias(hit),
        *[F.col(src).alias(value_cols[out]) for out, src in values.items()],
    )
    joined = fact.withColumn(fact_key, key).join(d, F.col(fact_key) == F.col(dim_key_col), "left")
    outputs = {}
    for out, tmp in value_cols.items():
        if default is None:
            outputs[out] = F.col(tmp)
        else:
            outputs[out] = F.when(F.col(hit).isNull(), F.lit(default)).otherwise(F.col(tmp))
    if hit_column:
        outputs[hit_column] = F.coalesce(F.col(hit), F.lit(False))
    return joined.withColumns(outputs).drop(fact_key, dim_key_col, hit, *value_cols.values())


def channel_name(fact: DataFrame, code: Column, dims, out: str = "segmento") -> DataFrame:
    """Sales channel code to channel name; ``''`` when null or unknown."""
    return lookup(fact, code, dims.sales_channels, "id", {out: "nome"}, default="")


def payment_method(
    fact: DataFrame, code_text: Column, dims, out: str = "forma_pagamento", id_out: str | None = None
) -> DataFrame:
    """Platform payment code (as text) to payment method name, ``''`` on any miss.

    The two lookups (code to method id, method id to name) are folded into
    one small table first, so the fact side is joined only once.
    ``id_out`` also keeps the method id (null when the code is unknown).
    """
    values = {out: "method_name"}
    if id_out:
        values[id_out] = "method_id"
    fact = lookup(fact, code_text, dims.payment_resolution, "codigo_app", values)
    fact = fact.withColumn(out, F.coalesce(F.col(out), F.lit("")))
    return fact


def item_size(fact: DataFrame, dims, item_id: str = "item_id", out: str = "tamanho") -> DataFrame:
    """Item id to pizza size: ``''`` for unknown items, null for known drinks."""
    return lookup(fact, F.col(item_id), dims.item_sizes, "item_id", {out: "tamanho"}, default="")


def item_category(fact: DataFrame, dims, group_id: str = "group_id", out: str = "categoria") -> DataFrame:
    """Menu group id to category; ``''`` when null or unknown."""
    return lookup(fact, F.col(group_id), dims.menu_groups, "group_id", {out: "item"}, default="")


def flavour(fact: DataFrame, dims, complement_id: str = "complement_id") -> DataFrame:
    """Add-on id to canonical flavour id and its name.

    ``id_sabor`` is null for add-on id 0, null or unknown; ``nome_sabor`` is
    the name on the flavour's first row, null or not.
    """
    fact = lookup(fact, F.nullif(F.col(complement_id), F.lit(0)), dims.flavour_ids, "id", {"id_sabor": "id_interno"})
    return lookup(fact, F.col("id_sabor"), dims.flavour_names, "id_interno", {"nome_sabor": "nome"})
