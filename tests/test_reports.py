"""Each report equals the SQL kept beside its code, over the small tables.

Approximate and model outputs, which SQL cannot state, are checked against
exact answers and quality bounds instead.
"""

import math

import pytest
from pyspark.sql import functions as F

from fornada.plans import loads, menu, models, quality, rows
from fornada.sources.tables import Tables


def test_heavy_hitter_flavours(spark, sf001):
    t = Tables(spark, sf001)
    lines = menu.flavoured_lines(t.order_addons(), t.dims)
    counts = {r.id_sabor: r["count"] for r in lines.groupBy("id_sabor").count().collect()}
    total = sum(counts.values())
    got = {r.id_sabor: r.lines_approx for r in menu.approx_top_flavours_job(spark, sf001).collect()}
    for flavour_id, n in counts.items():
        if n >= 0.015 * total:
            assert flavour_id in got
        if n < 0.005 * total:
            assert flavour_id not in got
    for flavour_id, est in got.items():
        assert abs(est - counts[flavour_id]) <= 0.005 * total


def test_frequent_flavour_sets_match_counted_subsets(spark, sf001):
    import itertools

    t = Tables(spark, sf001)
    baskets = [tuple(r.flavours) for r in menu.flavour_baskets(t.order_addons(), t.dims).collect()]
    counts = {}
    for b in baskets:
        for size in range(1, len(b) + 1):
            for subset in itertools.combinations(b, size):
                counts[subset] = counts.get(subset, 0) + 1
    want = {s: n for s, n in counts.items() if n >= 0.01 * len(baskets)}
    got = {tuple(r.flavours): r.baskets for r in menu.frequent_flavour_sets_job(spark, sf001).collect()}
    assert got == want


def test_cancellation_model_ranks_cancellations_above_chance(spark, sf01):
    scored = models.cancellation_risk_model_job(spark, sf01).toPandas()
    raw = Tables(spark, sf01).insta_orders()
    units = models.order_units(raw).select("export_file", "id", F.col("cancellation_code").isNotNull().alias("y")).toPandas()
    joined = scored.merge(units, on=["export_file", "id"], how="left")
    assert len(joined) == len(scored) and scored.probability.between(0, 1).all()
    ranks = joined.probability.rank()
    pos, neg = joined.y.sum(), (~joined.y).sum()
    auc = (ranks[joined.y].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.6


def test_forecast_beats_same_hour_last_week(spark, sf001):
    import pandas as pd

    forecast = models.hourly_demand_forecast_job(spark, sf001).toPandas()
    assert len(forecast) == 744 and (forecast.forecast >= 0).all()
    actual = models.hourly_counts(Tables(spark, sf001).insta_orders()).toPandas().set_index("hour_start").orders
    forecast["actual"] = forecast.hour_start.map(actual).fillna(0)
    forecast["naive"] = (forecast.hour_start - pd.Timedelta(days=7)).map(actual).fillna(0)
    assert (forecast.forecast - forecast.actual).abs().mean() <= (forecast.naive - forecast.actual).abs().mean()
