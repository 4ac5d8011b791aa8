"""Corrections, label drift, assembled orders, suggestions and erasure; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fornada.operators.dedup import keep_first
from fornada.plans import assembly, corrections, loads, menu, quality, rows
from fornada.plans.consolidate import consolidate_insta
from fornada.sources import schemas
from fornada.sources.tables import Tables
from fornada.streaming.upserts import latest_per_key, tag_upload_time
from helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (corrections.order_corrections_job, corrections.ORDER_CORRECTIONS_SQL),
    (corrections.payment_label_drift_job, corrections.PAYMENT_LABEL_DRIFT_SQL),
    (assembly.assembled_orders_job, assembly.ASSEMBLED_ORDERS_SQL),
    (menu.flavour_mapping_suggestions_job, menu.FLAVOUR_MAPPING_SUGGESTIONS_SQL),
])
def test_jobs_equal_their_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001).toPandas(), duck(sf0001, sql), atol=1e-6)


def _insta(spark, found):
    """Platform-one rows from (file, line, id, total, cancellation code, update time)."""
    rows = spark.createDataFrame(
        found, "export_file string, line_no long, id string, total double, cancellation_code long, updated_at string"
    ).withColumn("created_date", F.lit("01/02/2024 10:00:00"))
    fields = schemas.with_source(schemas.INSTA_ORDERS).fields
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def test_each_issue_and_its_amount(spark, sf0001):
    day = "2024-02-0"
    insta = _insta(spark, [
        ("A", 1, "fine", 10.0, None, day + "1 10:00:00"),
        ("A", 2, "cancelled", 20.0, None, day + "1 10:00:00"), ("B", 1, "cancelled", 20.0, 0, day + "2 10:00:00"),
        ("A", 3, "twice", 30.0, None, day + "2 10:00:00"), ("B", 2, "twice", 31.0, None, day + "1 10:00:00"),
        ("A", 4, "repriced", 40.0, None, None), ("A", 5, "repriced", None, None, day + "1 10:00:00"),
        ("A", 6, None, 50.0, None, None), ("B", 3, "never valid", 60.0, 1, None),
    ])
    quero = Tables(spark, sf0001).quero_orders().limit(0)
    found = corrections.order_corrections(insta, quero, Tables(spark, sf0001).dims).collect()
    assert sorted((r.pedidoId, r.issue, r.booked, r.actual, r.correction) for r in found) == [
        ("cancelled", "cancelled", 20.0, 0.0, -20.0), ("repriced", "repriced", 40.0, 0.0, -40.0),
        ("twice", "repeated", 61.0, 30.0, -31.0),
    ]


def test_current_orders_by_id_alone_equal_those_of_the_platform(spark, sf0001):
    insta = _insta(spark, [
        ("A", 1, "again", 1.0, None, None), ("A", 2, "again", 2.0, None, None), ("B", 1, "again", 3.0, None, None),
        ("A", 3, None, 4.0, None, None), ("B", 2, None, 5.0, None, None), ("A", 4, "", 6.0, None, None),
        ("C", 1, "again", 7.0, 1, None), ("C", 2, "never announced", 8.0, None, None), ("C", 3, "", 9.0, None, None),
    ])
    events = spark.sql("SELECT 'A' AS name, timestamp'2024-02-03' AS time_created UNION ALL SELECT 'B', timestamp'2024-02-02'")
    rows = tag_upload_time(consolidate_insta(insta, Tables(spark, sf0001).dims, keep_source=True), events)
    want = latest_per_key(rows).select("pedidoId", "total", "export_file").collect()
    got = latest_per_key(rows.select("pedidoId", "total", "export_file", "uploaded_at"), ["pedidoId"])
    assert {(r.pedidoId, r.total, r.export_file) for r in got.collect()} == {tuple(r) for r in want} == {
        ("again", 1.0, "A"), (None, 4.0, "A"), ("", 6.0, "A"), ("never announced", 8.0, "C")
    }


def test_assembling_shuffles_only_what_the_records_show(spark, sf0001):
    plan = assembly.assembled_orders_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "client_id" in plan and "client_name" not in plan and "client_phone" not in plan
    # the current rows are already dealt by order id, as the join with the lines needs them
    assert plan.count("hashpartitioning(pedidoId") == 1


def test_first_copies_read_only_used_columns(spark, sf0001):
    tables = Tables(spark, sf0001)
    counts = consolidate_insta(tables.insta_orders(), tables.dims).groupBy("segmento").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "delivery_method" in plan and "client_name" not in plan and "payment_name" not in plan
    copies = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("x", None, "c"), ("x", 5, "d")], "k string, n long, v string")
    assert {(r.k, r.v) for r in keep_first(copies, ["k"], ["n"]).collect()} == {(None, "a"), ("x", "d")}


def test_unmatched_channels_are_logged(spark, sf0001, caplog):
    missing = len(duck(sf0001, f"SELECT * FROM ({rows.CHANNEL_LOOKUP_SQL}) WHERE segmento = ''"))
    with caplog.at_level("WARNING"):
        rows.channel_lookup_job(spark, sf0001)
    assert f"{missing} order rows have a channel code without a name" in caplog.text


def test_valid_export_rows_can_be_consolidated(spark, sf0001, scratch):
    quality.export_validation_job(spark, sf0001, f"{scratch}/checked")
    passed = spark.read.parquet(f"{scratch}/checked").filter("outcome = 'pass'")
    tables = Tables(spark, sf0001)
    good = consolidate_insta(passed, tables.dims)
    every = consolidate_insta(tables.insta_orders(), tables.dims)
    assert 0 < good.count() <= every.count()
