"""Reports over a few made-up orders whose results are plain to see."""

import datetime as dt

import pytest

from fornada.plans import quality

DAY, NEXT_MONTH = dt.datetime(2024, 1, 31, 20), dt.datetime(2024, 2, 1, 9)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("1", "A", "one", "PIX", 10.0, 10.0, 0.0, DAY), ("1", "B", "one", "PIX", 12.0, 12.0, 0.0, DAY),
        ("2", "A", "one", "CREDITO", 30.0, 30.0, 0.0, DAY), ("2", "B", "one", "CREDITO", 30.0, 30.0, 0.0, DAY),
        ("1", "A", "two", "CREDITO", 100.0, 104.0, 8.0, DAY), ("3", "A", "two", "", None, None, None, NEXT_MONTH),
        ("3", "B", "two", "", 5.0, 5.0, 0.4, NEXT_MONTH),
    ]
    schema = (
        "pedidoId string, export_file string, plataforma string, forma_pagamento string, total double, "
        "total_pago_cliente double, taxa_plataforma double, datahora timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", "to_date(datahora) AS day")


def test_orders_in_several_files(orders):
    found = {(r.plataforma, r.pedidoId): (r.files, r.first_file, r.last_file, r.totals_differ)
             for r in quality.cross_file_duplicate_orders(orders).collect()}
    assert found == {("one", "1"): (2, "A", "B", True), ("one", "2"): (2, "A", "B", False), ("two", "3"): (2, "A", "B", True)}
