"""Lookup joins: first row wins, misses get defaults, fact rows are never multiplied."""

import pytest
from pyspark.sql import functions as F

import dims as test_dims
from fornada.operators.lookups import flavour, item_category, item_size, payment_method


@pytest.fixture(scope="module")
def dims(spark):
    return test_dims.build(spark)


def test_item_size_distinguishes_unknown_items_from_drinks(spark, dims):
    items = spark.createDataFrame([(1, 100), (2, 101), (3, 200), (4, 999), (5, None)], "line_no long, item_id long")
    got = {r.line_no: r.tamanho for r in item_size(items, dims).collect()}
    # repeated key: first row by position (GRANDE) wins; drink: null; unknown or null id: ''
    assert got == {1: "GRANDE", 2: "PEQUENA", 3: None, 4: "", 5: ""}


def test_item_category_first_row_wins(spark, dims):
    items = spark.createDataFrame([(1, 10), (2, 11), (3, 6), (4, None)], "line_no long, group_id long")
    got = {r.line_no: r.categoria for r in item_category(items, dims).collect()}
    assert got == {1: "PIZZA", 2: "BEBIDA", 3: "", 4: ""}


def test_flavour_lookup_nulls_and_first_names(spark, dims):
    addons = spark.createDataFrame(
        [(1, 5002), (2, 5004), (3, 0), (4, None), (5, 777), (6, 5005), (7, 5006)], "line_no long, complement_id long"
    )
    got = {r.line_no: (r.id_sabor, r.nome_sabor) for r in flavour(addons, dims).collect()}
    # flavour 2 starts with a nameless row, so its name is null; flavour 3 keeps its first spelling
    assert got == {1: (1, "Mussarela"), 2: (2, None), 3: (None, None), 4: (None, None), 5: (None, None),
                   6: (3, "Portuguesa"), 7: (3, "Portuguesa")}


def test_payment_resolution_through_two_tables(spark, dims):
    facts = spark.createDataFrame([(1, "8"), (2, "27"), (3, "PIX"), (4, None), (5, "visa_credito")], "line_no long, code string")
    got = {r.line_no: (r.method_id, r.forma_pagamento) for r in payment_method(facts, F.col("code"), dims, id_out="method_id").collect()}
    assert got == {1: (4, "CREDITO"), 2: (9, ""), 3: (None, ""), 4: (None, ""), 5: (None, "")}


def test_lookups_keep_the_row_count_on_real_tables(spark, sf001):
    from fornada.plans.loads import enrich_addons, enrich_items
    from fornada.sources.tables import Tables

    t = Tables(spark, sf001)
    assert enrich_items(t.order_items(), t.dims).count() == t.order_items().count()
    assert enrich_addons(t.order_addons(), t.dims).count() == t.order_addons().count()


def test_lookups_are_broadcast_and_free_of_python(spark, sf001):
    from fornada.plans.consolidate import consolidate_insta
    from fornada.sources.tables import Tables

    t = Tables(spark, sf001)
    plan = consolidate_insta(t.insta_orders(), t.dims)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_channel_lookup_counts_unmatched_codes(spark, sf0001):
    from pyspark.sql import Observation

    from fornada.plans.rows import channel_lookup
    from fornada.sources.tables import Tables

    obs = Observation("unmatched")
    rows = channel_lookup(Tables(spark, sf0001), obs).collect()
    assert obs.get["unmatched_codes"] == sum(1 for r in rows if r.segmento == "")


def test_consolidation_reads_only_the_columns_it_needs(spark, sf001):
    from fornada.plans.consolidate import consolidate_insta
    from fornada.sources.tables import Tables

    t = Tables(spark, sf001)
    plan = consolidate_insta(t.insta_orders(), t.dims)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "insta_orders.parquet" in line][0]
    assert "PushedFilters: [IsNull(cancellation_code)]" in scan
    for private in ("address", "observation", "pix_code", "driver_name"):
        assert private not in scan
