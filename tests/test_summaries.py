"""Daily summaries and the day-by-hour matrix on small worked inputs."""

import datetime as dt

import pytest

from fornada.feeds import INSTA, QUERO
from fornada.plans.summaries import add_parts, daily_summary, finish_summary, hourly_order_matrix, summary_parts, weekday_calendar
from fornada.sources import schemas

# (id, client_id, delivery_method, total, client_first_order, cancellation_code, created_only_date, created_only_time)
INSTA_ROWS = [
    ("1", "10", 1, 30.00, 1, None, "06/01/2024", "18:05:00"),
    ("2", "11", 2, 50.00, 0, None, "06/01/2024", "18:40:00"),
    ("3", "12", 3, 40.00, 1, None, "06/01/2024", "19:10:00"),
    ("4", "11", 2, 20.00, 0, 1000, "06/01/2024", "21:00:00"),
    ("5", None, 2, 25.00, 0, None, "06/01/2024", "21:30:00"),
    ("6", "10", 2, 10.00, 0, None, "02/02/2024", "19:00:00"),
    ("7", "13", 2, 10.25, 0, None, "02/02/2024", "19:59:59"),
]
# (pedidoId, usuarioId, tipo_venda, precoTotal, usuarioQtdPedidosEntreguesPlace, status, created_only_date)
QUERO_ROWS = [
    ("a", "u1", 1, 40.0, 0, "ENTREGUE", "02/01/2024"),
    ("b", "u2", 2, 60.0, 0, "ENTREGUE", "02/01/2024"),
    ("c", "u3", 2, 30.0, 1, "ENTREGUE", "02/01/2024"),
    ("d", "u4", 2, 20.0, 5, "NAO ENTREGUE", "02/01/2024"),
]


def frame(spark, schema, names, rows):
    full = schemas.with_source(schema)
    data = []
    for i, r in enumerate(rows):
        values = dict(zip(names, r), export_file="F1", line_no=i + 1)
        data.append(tuple(values.get(n) for n in full.fieldNames()))
    return spark.createDataFrame(data, full)


@pytest.fixture(scope="module")
def insta_raw(spark):
    names = ["id", "client_id", "delivery_method", "total", "client_first_order", "cancellation_code",
             "created_only_date", "created_only_time"]
    return frame(spark, schemas.INSTA_ORDERS, names, INSTA_ROWS)


@pytest.fixture(scope="module")
def quero_raw(spark):
    names = ["pedidoId", "usuarioId", "tipo_venda", "precoTotal", "usuarioQtdPedidosEntreguesPlace", "status",
             "created_only_date"]
    return frame(spark, schemas.QUERO_ORDERS, names, QUERO_ROWS)


def test_platform_one_summary(insta_raw):
    out = daily_summary(insta_raw, INSTA)
    assert out.columns[:2] == ["day", "dia_semana"] and out.columns[2:] == sorted(out.columns[2:])
    got = {r.day: r.asDict() for r in out.collect()}
    jan, feb = got[dt.date(2024, 1, 6)], got[dt.date(2024, 2, 2)]
    assert jan == dict(
        day=dt.date(2024, 1, 6), dia_semana="sabado", qtd_novos_clientes=1, qtd_pedidos=5, qtd_pedidos_balcao=1,
        qtd_pedidos_delivery=2, qtd_pedidos_mesa=1, taxa_retencao=50.0, ticket_medio=33.0, ticket_medio_balcao=30.0,
        ticket_medio_delivery=37.5, ticket_medio_mesa=40.0, vlr_total=165.0, vlr_total_balcao=30.0,
        vlr_total_delivery=75.0, vlr_total_mesa=40.0,
    )
    # the 10.125 ticket is an exact half cent: half to even gives 10.12
    assert (feb["dia_semana"], feb["qtd_pedidos"], feb["ticket_medio"], feb["taxa_retencao"], feb["qtd_pedidos_mesa"]) == (
        "sexta", 2, 10.12, 100.0, 0)


def test_platform_two_summary(quero_raw):
    row = daily_summary(quero_raw, QUERO).first().asDict()
    assert "qtd_pedidos_mesa" not in row
    assert row == dict(
        day=dt.date(2024, 1, 2), dia_semana="terça", qtd_novos_clientes=2, qtd_pedidos=4, qtd_pedidos_balcao=1,
        qtd_pedidos_delivery=2, taxa_retencao=75.0, ticket_medio=37.5, ticket_medio_balcao=40.0,
        ticket_medio_delivery=45.0, vlr_total=150.0, vlr_total_balcao=40.0, vlr_total_delivery=90.0,
    )


def test_summary_parts_add_up(insta_raw):
    whole = daily_summary(insta_raw, INSTA).collect()
    halves = summary_parts(insta_raw.filter("id < '4'"), INSTA).unionByName(summary_parts(insta_raw.filter("id >= '4'"), INSTA))
    assert finish_summary(add_parts(halves), INSTA).orderBy("day").collect() == whole


def test_hour_matrix(insta_raw):
    out = hourly_order_matrix(insta_raw)
    assert out.columns == ["day"] + [f"{h:02d}" for h in range(24)]
    got = {r.day: r for r in out.collect()}
    jan, feb = got[dt.date(2024, 1, 6)], got[dt.date(2024, 2, 2)]
    assert (jan["18"], jan["19"], jan["21"], jan["20"]) == (2, 1, 2, 0)
    assert (feb["18"], feb["19"], feb["21"]) == (0, 2, 0)


def test_weekday_calendar_of_both_platforms(insta_raw, quero_raw):
    got = {(r.day, r.dia_semana) for r in weekday_calendar(insta_raw, quero_raw).collect()}
    assert got == {(dt.date(2024, 1, 6), "sabado"), (dt.date(2024, 2, 2), "sexta"), (dt.date(2024, 1, 2), "terça")}
    assert weekday_calendar(insta_raw.limit(0)).collect() == []


def test_channel_revenue_adds_up_on_valid_orders(spark, sf001):
    from fornada.sources.tables import Tables

    raw = Tables(spark, sf001).insta_orders().filter("cancellation_code IS NULL AND delivery_method IN (1, 2, 3)")
    for r in daily_summary(raw, INSTA).collect():
        assert r.vlr_total == pytest.approx(r.vlr_total_balcao + r.vlr_total_delivery + r.vlr_total_mesa)
        assert r.qtd_pedidos == r.qtd_pedidos_balcao + r.qtd_pedidos_delivery + r.qtd_pedidos_mesa


def test_summary_scans_the_export_once(spark, sf001):
    from fornada.plans.summaries import daily_summary_insta_job

    plan = daily_summary_insta_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_grouped_sum_drops_null_keys(spark):
    from fornada.operators.aggregates import grouped_sum

    df = spark.createDataFrame([("d1", 3.0), ("d1", 4.0), ("d2", 1.0), ("d2", 2.0), (None, 9.0), ("d3", None)], "created_only_date string, total double")
    assert {r[0]: r[1] for r in grouped_sum(df).collect()} == {"d1": 7.0, "d2": 3.0, "d3": 0.0}


def test_retention_rate_with_missing_keys(spark):
    from fornada.operators.aggregates import retention_rate

    totals = spark.createDataFrame([(k, t) for k, t in zip("abcde", (10, 10, 2, 2, 10))], "k string, total long")
    new = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2), ("d", 2), ("z", 1)], "k string, new long")
    got = {r.k: r.taxa_retencao for r in retention_rate(totals, new, "k").collect()}
    assert got == {"a": 50.0, "b": 70.0, "c": 0.0, "d": 0.0, "e": 100.0, "z": None}


def test_platform_two_retention_can_use_first_orders(quero_raw):
    import dataclasses

    from pyspark.sql import functions as F

    # retention normally treats "one earlier order" as new; a feed can count first orders instead
    first_orders = dataclasses.replace(QUERO, retention_new=lambda: F.col("usuarioQtdPedidosEntreguesPlace") == 0)
    assert daily_summary(quero_raw, first_orders).first().taxa_retencao == 50.0
    assert daily_summary(quero_raw, QUERO).first().taxa_retencao == 75.0
