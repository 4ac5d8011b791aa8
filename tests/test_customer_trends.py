"""Customers in any period, revenue levels and returns; series beyond the tables are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest
from fornada.plans import periods, returns
from helpers import assert_same_rows, duck


def test_estimates_are_within_five_percent(spark, sf001, scratch):
    got = periods.distinct_customers_any_period_job(spark, sf001, f"{scratch}/summaries").toPandas()
    want = duck(sf001, periods.DISTINCT_CUSTOMERS_ANY_PERIOD_SQL)
    keys = ["plataforma", "last_day", "days"]
    both = got.astype({"last_day": "datetime64[us]"}).merge(want.astype({"last_day": "datetime64[us]"}), on=keys)
    assert len(both) == len(got) == len(want)
    assert (abs(both.customers_approx_x - both.customers_approx_y) <= 0.05 * both.customers_approx_y).all()


def test_other_ranges_need_only_the_summaries(spark, scratch):
    rows = [(f"2024-01-{d:02d}", "P", f"c{c}") for d in (1, 2, 9, 20) for c in range(d)] + [("2024-01-05", "P", None)]
    periods.store_summaries(spark.createDataFrame(rows, "day string, plataforma string, customer string").selectExpr(
        "date(day) AS day", "plataforma", "customer"), f"{scratch}/s", 31)
    asked = [(f"2024-01-{last:02d}", days) for last in (1, 5, 20, 31) for days in (1, 2, 3, 5, 12, 31)]
    ranges = spark.createDataFrame(asked, "last_day string, days int").selectExpr("'P' AS plataforma", "date(last_day) AS last_day", "days")
    for r in periods.distinct_customers(ranges, f"{scratch}/s").collect():
        seen = [d for d in (1, 2, 9, 20) if r.last_day.day - r.days < d <= r.last_day.day]
        assert r.customers_approx == pytest.approx(max(seen, default=0), rel=0.02)


def _cheapest_cut(values):
    """(cost, number of stretches) by trying every cut."""
    spread, best = np.var(values), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(values)), k) for k in range(len(values))):
        parts = np.split(np.array(values), cuts)
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * spread * math.log(len(values)) * len(parts)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, [0, *cuts])
    return best


def test_returns_equal_their_sql(spark, sf001):
    got = returns.time_to_next_order_job(spark, sf001).toPandas()
    assert_same_rows(got, duck(sf001, returns.TIME_TO_NEXT_ORDER_SQL))
    assert got.sort_values("n").share_returned.is_monotonic_increasing


def test_nobody_has_ordered(spark):
    assert returns.time_to_next_order(spark.createDataFrame([], "usuarioId string, datahora timestamp_ntz")).count() == 0
