"""Price changes, open deliveries and typed flavour names; all rows beyond the tables are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from fornada.operators.asof import previous_event
from fornada.operators.spelling import nearest_spelling
from fornada.plans import deliveries, flavour_names, prices
from fornada.sources.tables import Tables
from helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (prices.item_price_changes_job, prices.ITEM_PRICE_CHANGES_SQL),
    (deliveries.open_deliveries_by_minute_job, deliveries.OPEN_DELIVERIES_BY_MINUTE_SQL),
    (flavour_names.flavour_mapping_audit_job, flavour_names.FLAVOUR_MAPPING_AUDIT_SQL),
])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    assert len(got) and got.notna().all().all()
    assert_same_rows(got, duck(sf001, sql))


def test_previous_event_across_empty_buckets(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "b", None]), pick.choice([0, 1, 2, 60, 3600, 90_000, 10**7]), i) for i in range(80)]
    events = spark.createDataFrame(rows, "k string, second long, v long").selectExpr(
        "k", "timestampadd(SECOND, second, timestamp_ntz'2024-01-01 00:00:00') AS ts", "second", "v"
    )
    found = previous_event(events, "k", "ts", ["v"], {"was": "second", "value": "v"}, 3600)
    got = {(r.k, r.ts.timestamp()): (r.was, r.value) for r in found.collect()}
    first = min(ts for _, ts in got)
    for (k, ts), previous in got.items():
        second = min(s for _, s, _ in rows) + ts - first
        earlier = [(s, v) for key, s, v in rows if key == k and s < second]
        assert previous == (max(earlier) if earlier else (None, None))
    assert len(got) == len({row[:2] for row in rows})


def test_price_changes_of_odd_sales(spark, sf0001):
    tables = Tables(spark, sf0001)
    orders = [("a", "01/02/2024 10:00:00"), ("b", "1/2/2024 10:00:00"), ("c", "05/02/2024 00:00:00"), (None, "06/02/2024 10:00:00"), ("a", "02/02/2024 09:00:00")]
    raw = spark.createDataFrame(orders, "id string, created_date string")
    lines = [
        (1, "a", 7, 10.0), (2, "b", 7, 12.0), (3, "b", 7, None), (4, "c", 7, 13.0), (4, "c", 7, 13.0), (5, "c", 7, 11.0),
        (6, "a", None, 1.0), (7, "c", None, 2.0), (8, None, 7, 99.0), (9, "c", 8, 5.0), (10, "unknown", 7, 99.0),
    ]
    items = spark.createDataFrame(lines, "line_no long, order_id string, item_id long, unit_price double").withColumn("export_file", F.lit("F"))
    found = prices.item_price_changes(
        tables.order_items().limit(0).unionByName(items, allowMissingColumns=True),
        tables.insta_orders().limit(0).unionByName(raw, allowMissingColumns=True),
    )
    # sales at one time are not each other's predecessors, and a repeated line counts each time
    assert [(r.line_no, r.unit_price, str(r.previous_at), r.previous_price) for r in found.collect()] == [(4, 13.0, "2024-02-01 10:00:00", 12.0)] * 2


def test_price_changes_shuffle_the_sales_once(spark, sf0001):
    tables = Tables(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = prices.item_price_changes(tables.order_items(), tables.insta_orders())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # two joins of lines with their orders, of which the second only feeds one row per item and day
    assert plan.count("SortMergeJoin") == 2 and "hashpartitioning(item_id#" in plan and ", sold_at#" not in "".join(
        line for line in plan.splitlines() if "hashpartitioning" in line
    )


def test_deliveries_past_midnight_and_several_days(spark, sf0001):
    rows = [("a", "2024-03-02T02:58:10.000Z", 4), ("b", "2024-03-02T02:59:59.999Z", 3000), ("c", "2024-03-05T00:00:00.000Z", 0)]
    raw = Tables(spark, sf0001).quero_orders()
    made_up = spark.createDataFrame(rows, "pedidoId string, createdAt string, minutosEntrega long").select(
        "*", F.lit("ENTREGUE").alias("status"), F.lit(2).cast("long").alias("tipo_venda"), F.lit("F").alias("export_file"), F.lit(1).cast("long").alias("line_no")
    )
    found = deliveries.open_deliveries_by_minute(raw.limit(0).unionByName(made_up, allowMissingColumns=True)).toPandas()
    assert found.open.sum() == 3004 and len(found) == 3001 == found.minute.nunique()
    # 02:58 in UTC is two minutes to midnight in São Paulo
    assert found.sort_values("minute").open.tolist()[:5] == [1, 2, 2, 2, 1] and str(found.minute.min()) == "2024-03-01 23:58:00"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_spelling_equals_comparing_all(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("abç😀") for _ in range(pick.randint(1, 7))) for _ in range(150)]
    known = [(word, pick.randint(1, 9)) for word in words[:25]]
    names = sorted(set(words[25:]) | {"a" * 300})
    got = nearest_spelling(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(known, "spelling string, id long")
    ).collect()
    want = {}
    for name in names:
        distance, flavour = min((_edits(name, word), flavour) for word, flavour in known)
        if distance <= 2:
            want[name] = (flavour, distance)
    assert {r.name: (r.id, r.distance) for r in got} == want


def test_misspelt_names_of_the_tables(spark, sf001):
    rows = flavour_names.misspelt_flavours_job(spark, sf001).toPandas()
    plain = "lower(trim(regexp_replace({}, ' +', ' ', 'g')))"
    lines = duck(sf001, f"""
        WITH l AS (SELECT {plain.format('complement_name')} AS name FROM (SELECT complement_name FROM order_addons
                   UNION ALL SELECT complement_name FROM typed_addons))
        SELECT name, count(*) AS lines FROM l WHERE name <> '' AND name NOT IN
        (SELECT {plain.format('nome')} FROM flavours WHERE nome IS NOT NULL) GROUP BY 1""")
    assert_same_rows(rows[["name", "lines"]], lines)
    known = duck(sf001, f"SELECT DISTINCT {plain.format('nome')} AS name, id_interno FROM flavours WHERE trim(nome) <> ''")
    for row in rows.sample(40, random_state=1).itertuples():
        distance, flavour = min((_edits(row.name, n), i) for n, i in zip(known.name, known.id_interno))
        assert (row.distance, row.id_sabor) == (distance, flavour) if distance <= 2 else row.distance != row.distance
