"""Consolidation of both platforms' exports into canonical order rows."""

import datetime as dt

import pytest

import dims as test_dims
from fornada.plans.consolidate import consolidate_insta, consolidate_quero
from fornada.plans.loads import conform_orders
from fornada.sources import schemas
from fornada.sources.schemas import CANONICAL_COLUMNS


def raw_frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def insta(spark, rows):
    return raw_frame(spark, schemas.with_source(schemas.INSTA_ORDERS), rows)


def quero(spark, rows):
    return raw_frame(spark, schemas.with_source(schemas.QUERO_ORDERS), rows)


def insta_row(**kw):
    base = dict(
        id="0123", client_id="10", client_name="Ana", client_phone=11999990000, delivery_method=2, total=50.0,
        client_first_order=1, client_total_orders=1, created_date="01/01/2024 19:11:26",
        updated_at="2024-01-01 19:30:00", payment_id=2, payment_name="Dinheiro", cancellation_code=None,
        created_only_date="01/01/2024", created_only_time="19:11:26", export_file="INSTADELIVERY_1.csv", line_no=1,
    )
    base.update(kw)
    return base


def quero_row(**kw):
    base = dict(
        pedidoId="661f0000000000000000000a", status="ENTREGUE", usuarioId="u1", usuarioNome="Bia",
        celularUsuario="(99) 99999-0000", usuarioQtdPedidosEntreguesPlace=7, precoTotal=56.0, formaPagamento="DINHEIRO",
        tipo_venda=2, createdAt="2024-04-22T00:36:55.253Z", updatedAt="2024-04-22T01:00:00.000Z",
        created_only_date="21/04/2024", export_file="QUERODELIVERY_1.csv", line_no=1,
    )
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def dims(spark):
    return test_dims.build(spark)


def by_id(df, key="pedidoId"):
    return {r[key]: r for r in df.collect()}


def test_insta_rows_become_canonical_rows(spark, dims):
    rows = [
        insta_row(),
        insta_row(id="0456", client_id="11", client_name=None, client_phone=None, delivery_method=1, total=54.45,
                  client_first_order=0, client_total_orders=12, created_date="02/02/2024 20:11:26", line_no=2),
        insta_row(id="0456", client_id="11", delivery_method=1, total=54.45, line_no=3),
    ]
    out = consolidate_insta(insta(spark, rows), dims)
    assert out.columns == list(CANONICAL_COLUMNS)
    got = by_id(out)
    assert len(out.collect()) == 2
    a, b = got["0123"], got["0456"]
    assert (a.segmento, a.forma_pagamento, a.primeiroPedido, a.datahora) == (
        "DELIVERY", "DINHEIRO", True, dt.datetime(2024, 1, 1, 19, 11, 26))
    assert (a.total_pago_cliente, a.taxa_plataforma, a.celularUsuario, a.plataforma) == (50.0, 0.0, "11999990000", "INSTADELIVERY")
    assert (b.segmento, b.primeiroPedido, b.qtdPedidosUsuario, b.usuarioNome, b.celularUsuario) == ("BALCAO", False, 12, "", "0")
    assert b.datahora == dt.datetime(2024, 2, 2, 20, 11, 26)


def test_quero_rows_get_fees_and_local_time(spark, dims):
    rows = [
        quero_row(),
        quero_row(line_no=2),
        quero_row(pedidoId="661f0000000000000000000b", precoTotal=64.0, formaPagamento="VISA_CREDITO", tipo_venda=1,
                  usuarioQtdPedidosEntreguesPlace=0, createdAt="2024-04-21T23:51:51.325Z", line_no=3),
    ]
    got = by_id(consolidate_quero(quero(spark, rows), dims))
    assert len(got) == 2
    a, b = got["661f0000000000000000000a"], got["661f0000000000000000000b"]
    assert (a.total_pago_cliente, a.taxa_plataforma, a.forma_pagamento, a.segmento, a.primeiroPedido) == (
        56.0, pytest.approx(4.48), "DINHEIRO", "DELIVERY", False)
    assert a.datahora == dt.datetime(2024, 4, 21, 21, 36, 55)
    assert (b.total_pago_cliente, b.taxa_plataforma, b.forma_pagamento, b.segmento, b.primeiroPedido) == (
        pytest.approx(66.56), pytest.approx(5.12), "CREDITO", "BALCAO", True)
    assert (a.usuarioId, a.usuarioNome, a.celularUsuario, a.qtdPedidosUsuario) == ("", "", "", 0)


def test_first_valid_copy_wins_within_a_file(spark, dims):
    rows = [
        insta_row(id="7", total=5.0, cancellation_code=1000, line_no=1),
        insta_row(id="7", total=10.0, line_no=2),
        insta_row(id="7", total=20.0, line_no=3),
    ]
    out = consolidate_insta(insta(spark, rows), dims).collect()
    assert [r.total for r in out] == [10.0]


def test_an_order_in_two_files_keeps_a_row_per_file(spark, dims):
    rows = [insta_row(id="9", export_file="INSTADELIVERY_1.csv"), insta_row(id="9", export_file="INSTADELIVERY_2.csv")]
    assert consolidate_insta(insta(spark, rows), dims).count() == 2


def test_null_ids_form_one_group_per_file(spark, dims):
    rows = [insta_row(id=None, total=1.0, line_no=4), insta_row(id=None, total=2.0, line_no=5),
            insta_row(id=None, total=3.0, line_no=1, export_file="INSTADELIVERY_2.csv")]
    out = sorted(r.total for r in consolidate_insta(insta(spark, rows), dims).collect())
    assert out == [1.0, 3.0]


def test_unknown_codes_give_empty_names_and_keep_the_row(spark, dims):
    rows = [insta_row(id="1", delivery_method=4, payment_id=999), insta_row(id="2", delivery_method=None, payment_id=None),
            insta_row(id="3", payment_id=27)]
    got = by_id(consolidate_insta(insta(spark, rows), dims))
    assert [(got[k].segmento, got[k].forma_pagamento) for k in "123"] == [("", ""), ("", ""), ("DELIVERY", "")]


def test_unknown_quero_payment_gets_no_surcharge(spark, dims):
    rows = [quero_row(formaPagamento="PIX", precoTotal=40.0), quero_row(pedidoId="x", formaPagamento=None, precoTotal=40.0)]
    out = consolidate_quero(quero(spark, rows), dims).collect()
    assert {(r.forma_pagamento, r.total_pago_cliente, r.formaPagamento) for r in out} == {("", 40.0, "PIX"), ("", 40.0, "")}


def test_status_must_match_exactly(spark, dims):
    rows = [quero_row(pedidoId="a"), quero_row(pedidoId="b", status="entregue"), quero_row(pedidoId="c", status="ENTREGUE "),
            quero_row(pedidoId=None, line_no=9)]
    got = by_id(consolidate_quero(quero(spark, rows), dims))
    assert sorted(got) == ["", "a"]


def test_null_first_order_flag_is_false(spark, dims):
    a = consolidate_insta(insta(spark, [insta_row(client_first_order=None)]), dims).first()
    b = consolidate_quero(quero(spark, [quero_row(usuarioQtdPedidosEntreguesPlace=None)]), dims).first()
    assert (a.primeiroPedido, b.primeiroPedido) == (False, False)


def test_warehouse_types_store_the_flag_as_a_number(spark, dims):
    out = conform_orders(consolidate_insta(insta(spark, [insta_row()]), dims))
    assert dict(out.dtypes)["primeiroPedido"] == "bigint"
    assert out.first().primeiroPedido == 1


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, sf0001):
    from fornada.plans.consolidate import first_valid_copies
    from fornada.feeds import INSTA
    from fornada.sources.tables import Tables

    raw = Tables(spark, sf0001).insta_orders()
    once = first_valid_copies(raw, INSTA)
    twice = first_valid_copies(once, INSTA)
    shuffled = first_valid_copies(raw.repartition(7), INSTA)
    key = ["export_file", "line_no"]
    assert sorted(map(tuple, once.select(*key).collect())) == sorted(map(tuple, twice.select(*key).collect()))
    assert sorted(map(tuple, once.select(*key).collect())) == sorted(map(tuple, shuffled.select(*key).collect()))


def test_customer_type_for_both_platforms(spark):
    from fornada.feeds import QUERO
    from fornada.operators.filters import orders_by_customer_type

    a = insta(spark, [insta_row(id="1", client_first_order=1), insta_row(id="2", client_first_order=0, cancellation_code=5),
                      insta_row(id="3", client_first_order=None), insta_row(id="4", client_first_order=2)])
    assert {r.id: r.customer_type for r in orders_by_customer_type(a).collect()} == {"1": "new", "2": "returning"}
    q = quero(spark, [quero_row(pedidoId="x", usuarioQtdPedidosEntreguesPlace=0), quero_row(pedidoId="y"),
                      quero_row(pedidoId="z", usuarioQtdPedidosEntreguesPlace=None)])
    assert {r.pedidoId: r.customer_type for r in orders_by_customer_type(q, QUERO).collect()} == {"x": "new", "y": "returning"}


def test_private_columns_are_dropped_and_absent_ones_ignored(spark):
    from fornada.operators.filters import drop_private_columns

    out = drop_private_columns(insta(spark, [insta_row()]))
    assert "address" not in out.columns and "pix_code" not in out.columns and "total" in out.columns


def test_quero_order_count_can_be_passed_through(spark, dims):
    rows = [quero_row(usuarioQtdPedidosEntreguesPlace=7)]
    assert consolidate_quero(quero(spark, rows), dims).first().qtdPedidosUsuario == 0
    assert consolidate_quero(quero(spark, rows), dims, pass_order_count=True).first().qtdPedidosUsuario == 7


def test_ids_keep_leading_zeros(spark, dims):
    out = consolidate_insta(insta(spark, [insta_row(id="000123")]), dims).first()
    assert out.pedidoId == "000123"
