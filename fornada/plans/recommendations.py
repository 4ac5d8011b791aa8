"""Flavours that a customer has not tried yet, recommended from past orders.

The model is a ranking: flavours by the number of add-on lines that customers
ordered before the latest month. A customer is offered the first five that they
have not had. The menu has few flavours, so the ranking is one short list; it is
saved, and later recommendations read it without the orders it came from.

Per customer only the set of distinct flavours is kept, which the menu bounds,
so the customer with most orders costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA
from fornada.functions.times import parse_day
from fornada.operators.dedup import keep_first
from fornada.operators.lookups import flavour
from fornada.plans.models import last_month
from fornada.session import fresh_folder
from fornada.sources.tables import Tables

RECOMMENDED = 5


def ordered_flavours(insta: DataFrame, addons: DataFrame, dims) -> DataFrame:
    """(client_id, day, id_sabor) of each flavoured add-on line with a valid order and a customer."""
    valid = insta.filter(INSTA.valid() & F.col("id").isNotNull())
    orders = keep_first(
        valid.select("id", "client_id", "created_only_date", "export_file", "line_no"), ["id"], ["export_file", "line_no"]
    ).filter(F.col("client_id").isNotNull())
    lines = flavour(addons, dims).filter(F.col("id_sabor").isNotNull()).select("order_id", "id_sabor")
    return lines.join(orders, F.col("order_id") == F.col("id")).select(
        "client_id", parse_day("created_only_date").alias("day"), "id_sabor"
    )


def fit_ranking(lines: DataFrame) -> DataFrame:
    """(place, id_sabor): flavours by number of lines, ties by smaller id."""
    counts = lines.groupBy("id_sabor").agg(F.count(F.lit(1)).alias("lines"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("lines")).alias("lines"), F.col("id_sabor"))))
    return counts.agg(ranked.alias("all")).select(F.posexplode("all").alias("place", "flavour")).select(
        "place", F.col("flavour.id_sabor").alias("id_sabor")
    )


def recommend(lines: DataFrame, ranking: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """(client_id, rank, id_sabor): the best placed flavours that each customer of ``lines`` has not had."""
    order = [row.id_sabor for row in ranking.orderBy("place").collect()]
    menu = F.array(*[F.lit(f) for f in order]).cast("array<bigint>")
    had = lines.groupBy("client_id").agg(F.collect_set("id_sabor").alias("had"))
    new = F.slice(F.array_except(menu, "had"), 1, count)
    return had.select("client_id", F.posexplode(new).alias("place", "id_sabor")).select(
        "client_id", (F.col("place") + 1).alias("rank"), "id_sabor"
    )


def flavour_recommendations(insta: DataFrame, addons: DataFrame, dims, before: dt.date, model_path: str) -> DataFrame:
    """Fit the ranking on lines before a day, save it to ``model_path`` and recommend from the saved one."""
    lines = ordered_flavours(insta, addons, dims).filter(F.col("day") < F.lit(before))
    fit_ranking(lines).write.parquet(model_path)
    return recommend(lines, insta.sparkSession.read.parquet(model_path))


def flavour_recommendations_job(spark, tables_dir: str) -> DataFrame:
    """Five new flavours for each customer, learned from the orders before the latest month."""
    tables = Tables(spark, tables_dir)
    insta = tables.insta_orders()
    start, _ = last_month(insta.select(parse_day("created_only_date").alias("day")), "day")
    return flavour_recommendations(insta, tables.order_addons(), tables.dims, start, fresh_folder(spark, "flavour-ranking"))
