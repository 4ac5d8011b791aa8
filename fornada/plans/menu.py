"""Menu analytics: sizes, categories and flavours of what was sold.

Item and add-on lines are enriched the way the loading jobs do it (size,
category, canonical flavour). Lines are dated by their order: the earliest
order day among the valid platform-one rows of that order id. That order
table is reduced to one row per id before it is joined, so the join never
multiplies lines.

Baskets are one (order, item) pair of add-on lines, i.e. one pizza; their
flavours are the distinct canonical flavour ids. A basket holds at most the
flavours of the (fixed-size) flavour table, so collecting a basket's
flavour set is bounded.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fornada.feeds import INSTA
from fornada.functions.money import exact_sum
from fornada.functions.times import month_start, parse_day
from fornada.operators.cooccurrence import pair_counts
from fornada.operators.joins import broadcast_if_bounded
from fornada.operators.lookups import flavour, item_category, item_size
from fornada.sources.tables import Tables


def order_days(insta_raw: DataFrame) -> DataFrame:
    """Earliest order day per platform-one order id among its valid rows."""
    return (
        insta_raw.filter(INSTA.valid() & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("order_id"))
        .agg(F.min(parse_day("created_only_date")).alias("day"))
        .filter(F.col("day").isNotNull())
    )


def dated(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Lines whose order has a valid row, with that order's day."""
    return lines.join(days, "order_id")


def size_mix_daily(items: DataFrame, days: DataFrame, dims) -> DataFrame:
    """Item lines and quantities per order day and size ('' unknown item, null drink)."""
    return dated(item_size(items, dims), days).groupBy("day", "tamanho").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )


def menu_group_revenue(items: DataFrame, days: DataFrame, dims) -> DataFrame:
    """Monthly quantity and revenue (quantity times unit price) per menu category."""
    lines = dated(item_category(items, dims), days).withColumn("month", month_start("day"))
    return lines.groupBy("month", "categoria").agg(
        F.sum("quantity").alias("quantity"),
        exact_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )


def flavoured_lines(addons: DataFrame, dims) -> DataFrame:
    """Add-on lines with a canonical flavour."""
    return flavour(addons, dims).filter(F.col("id_sabor").isNotNull())


def flavour_popularity_monthly(addons: DataFrame, days: DataFrame, dims, top: int = 10) -> DataFrame:
    """The ``top`` flavours by quantity in each month (ties by flavour id)."""
    monthly = (
        dated(flavoured_lines(addons, dims), days)
        .groupBy(month_start("day").alias("month"), "id_sabor")
        .agg(F.sum("quantity").alias("quantity"))
    )
    order = Window.partitionBy("month").orderBy(F.col("quantity").desc_nulls_last(), F.col("id_sabor").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = dims.flavour_names.select("id_interno", F.col("nome").alias("nome_sabor"))
    return ranked.join(names, ranked.id_sabor == names.id_interno, "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "id_sabor", "nome_sabor", "quantity"
    )


def flavour_baskets(addons: DataFrame, dims) -> DataFrame:
    """One row per pizza (order id, item id) with its distinct flavours, sorted."""
    return flavoured_lines(addons, dims).groupBy("order_id", "item_id").agg(
        F.array_sort(F.collect_set("id_sabor")).alias("flavours")
    )


def flavour_pairs(addons: DataFrame, dims) -> DataFrame:
    """Pizzas holding each unordered pair of distinct flavours (flavour_a < flavour_b)."""
    pairs = pair_counts(flavour_baskets(addons, dims), "flavours")
    return pairs.select(F.col("item_a").alias("flavour_a"), F.col("item_b").alias("flavour_b"), "baskets")


def frequent_flavour_sets(addons: DataFrame, dims, min_support: float = 0.01) -> DataFrame:
    """Every flavour set found in at least ``min_support`` of the flavoured pizzas.

    Uses Spark MLlib's parallel FP-growth, which distributes the
    conditional pattern trees by item instead of enumerating subsets.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = flavour_baskets(addons, dims).select(F.col("flavours").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort(F.col("items")).cast("array<bigint>").alias("flavours"), F.col("freq").cast("long").alias("baskets")
    )


def flavour_count_violations(addons: DataFrame, dims) -> DataFrame:
    """Pizzas with more distinct flavours than their size allows."""
    counts = flavoured_lines(addons, dims).groupBy("order_id", "item_id").agg(
        F.countDistinct("id_sabor").alias("flavours")
    )
    allowed = dims.item_sizes.select("item_id", F.col("num_sabores").alias("allowed"))
    return counts.join(allowed, "item_id").filter(
        F.col("allowed").isNotNull() & (F.col("flavours") > F.col("allowed"))
    ).select("order_id", "item_id", "flavours", "allowed")


def approx_top_flavours(addons: DataFrame, dims, share: float = 0.01) -> DataFrame:
    """Flavours carrying at least ``share`` of all flavoured add-on lines, with their line counts.

    The flavour key domain is bounded by the flavour table, so each task's
    partial aggregate holds at most one counter per flavour: counting
    exactly costs no more than a sketch and has no error. The counts are
    kept for the threshold, and the total N (one number) is read from them.
    """
    counts = (
        flavoured_lines(addons, dims).groupBy("id_sabor").agg(F.count(F.lit(1)).alias("lines"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.filter(F.col("lines") >= F.lit(share * total)).select(
        "id_sabor", F.col("lines").cast("double").alias("lines_approx")
    )


def addon_revenue_monthly(addons: DataFrame, days: DataFrame, dims) -> DataFrame:
    """Monthly add-on lines, quantity and revenue (quantity times price) per canonical flavour."""
    lines = dated(flavoured_lines(addons, dims), days).withColumn("month", month_start("day"))
    return lines.groupBy("month", "id_sabor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.coalesce(exact_sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("revenue"),
    )


def plain_name(name: str):
    """A typed name without regard to case, outer spaces and repeated inner spaces."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def flavour_mapping_suggestions(addons: DataFrame, flavours: DataFrame) -> DataFrame:
    """A canonical flavour for each add-on id that the flavour lookup lacks, by the names on its lines.

    Lines are counted per id and name first, so a popular add-on is a few rows.
    """
    known = flavours.select(F.col("id").alias("complement_id")).distinct()
    unknown = addons.filter(F.col("complement_id") != 0).groupBy("complement_id", "complement_name").count()
    names = flavours.filter(F.trim("nome") != "").groupBy(plain_name("nome").alias("name")).agg(
        F.min("id_interno").alias("id_sabor")
    )
    per_flavour = (
        unknown.join(broadcast_if_bounded(known), "complement_id", "left_anti")
        .withColumn("name", plain_name("complement_name"))
        .join(broadcast_if_bounded(names), "name", "left")
        .groupBy("complement_id", "id_sabor")
        .agg(F.sum("count").alias("votes"))
    )
    voted = F.col("id_sabor").isNotNull()
    best = F.max(F.when(voted, F.struct("votes", (-F.col("id_sabor")).alias("id"))))
    return per_flavour.groupBy("complement_id").agg(F.sum("votes").alias("lines"), best.alias("best")).select(
        "complement_id", "lines", (-F.col("best.id")).alias("id_sabor"), F.coalesce("best.votes", F.lit(0)).cast("long").alias("votes")
    )


def flavour_mapping_suggestions_job(spark, tables_dir: str) -> DataFrame:
    """A suggested flavour for every add-on id missing from the flavour lookup."""
    tables = Tables(spark, tables_dir)
    return flavour_mapping_suggestions(tables.order_addons(), tables.lookup("flavours"))


# A flavour for each unknown add-on id, by the names on its lines.
FLAVOUR_MAPPING_SUGGESTIONS_SQL = """
WITH n AS (SELECT lower(trim(regexp_replace(nome, ' +', ' ', 'g'))) AS name, min(id_interno) AS id_sabor
           FROM flavours WHERE trim(nome) <> '' GROUP BY 1),
l AS (SELECT complement_id, id_sabor, count(*) AS votes FROM order_addons
      LEFT JOIN n ON n.name = lower(trim(regexp_replace(complement_name, ' +', ' ', 'g')))
      WHERE complement_id <> 0 AND complement_id NOT IN (SELECT id FROM flavours) GROUP BY ALL),
b AS (SELECT complement_id, id_sabor, votes FROM l WHERE id_sabor IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY complement_id ORDER BY votes DESC, id_sabor) = 1)
SELECT complement_id, sum(l.votes)::BIGINT AS lines, any_value(b.id_sabor) AS id_sabor, coalesce(any_value(b.votes), 0) AS votes
FROM l LEFT JOIN b USING (complement_id) GROUP BY complement_id
"""


def size_mix_daily_job(spark, tables_dir: str) -> DataFrame:
    """Item lines and quantities per order day and pizza size."""
    t = Tables(spark, tables_dir)
    return size_mix_daily(t.order_items(), order_days(t.insta_orders()), t.dims)


def menu_group_revenue_job(spark, tables_dir: str) -> DataFrame:
    """Monthly item quantity and revenue per menu category."""
    t = Tables(spark, tables_dir)
    return menu_group_revenue(t.order_items(), order_days(t.insta_orders()), t.dims)


def flavour_popularity_monthly_job(spark, tables_dir: str) -> DataFrame:
    """The ten most ordered canonical flavours in each month."""
    t = Tables(spark, tables_dir)
    return flavour_popularity_monthly(t.order_addons(), order_days(t.insta_orders()), t.dims)


def flavour_pairs_job(spark, tables_dir: str) -> DataFrame:
    """How many pizzas combine each pair of canonical flavours."""
    t = Tables(spark, tables_dir)
    return flavour_pairs(t.order_addons(), t.dims)


def frequent_flavour_sets_job(spark, tables_dir: str) -> DataFrame:
    """Flavour sets found on at least 1% of flavoured pizzas."""
    t = Tables(spark, tables_dir)
    return frequent_flavour_sets(t.order_addons(), t.dims)


def flavour_count_violations_job(spark, tables_dir: str) -> DataFrame:
    """Pizzas with more distinct flavours than their size allows."""
    t = Tables(spark, tables_dir)
    return flavour_count_violations(t.order_addons(), t.dims)


def addon_revenue_monthly_job(spark, tables_dir: str) -> DataFrame:
    """Monthly add-on lines, quantity and revenue per canonical flavour."""
    t = Tables(spark, tables_dir)
    return addon_revenue_monthly(t.order_addons(), order_days(t.insta_orders()), t.dims)


def approx_top_flavours_job(spark, tables_dir: str) -> DataFrame:
    """Flavours carrying at least 1% of flavoured add-on lines, with their line counts."""
    t = Tables(spark, tables_dir)
    return approx_top_flavours(t.order_addons(), t.dims)


_ORDER_DAYS_SQL = """
od AS (SELECT id AS order_id, min(strptime(created_only_date, '%d/%m/%Y')::DATE) AS day
       FROM insta_orders WHERE cancellation_code IS NULL AND id IS NOT NULL GROUP BY 1),
fi AS (SELECT id, id_interno FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
       FROM flavours) WHERE rn = 1),
fn AS (SELECT id_interno, nome FROM (SELECT *, row_number() OVER (PARTITION BY id_interno ORDER BY line_no) AS rn
       FROM flavours) WHERE rn = 1),
sz AS (SELECT item_id, tamanho, num_sabores FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_no) AS rn
       FROM item_sizes) WHERE rn = 1),
mg AS (SELECT group_id, item FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY line_no) AS rn
       FROM menu_groups) WHERE rn = 1),
fl AS (SELECT a.*, fi.id_interno AS id_sabor FROM order_addons a JOIN fi ON fi.id = nullif(a.complement_id, 0))
"""

SIZE_MIX_DAILY_SQL = f"""WITH {_ORDER_DAYS_SQL}
SELECT od.day, CASE WHEN sz.item_id IS NULL THEN '' ELSE sz.tamanho END AS tamanho, count(*) AS lines,
       sum(i.quantity) AS quantity
FROM order_items i JOIN od ON od.order_id = i.order_id LEFT JOIN sz ON sz.item_id = i.item_id GROUP BY 1, 2
"""
MENU_GROUP_REVENUE_SQL = f"""WITH {_ORDER_DAYS_SQL}
SELECT CAST(date_trunc('month', od.day) AS DATE) AS month, coalesce(mg.item, '') AS categoria,
       sum(i.quantity) AS quantity, CAST(sum(CAST(i.quantity * i.unit_price AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
FROM order_items i JOIN od ON od.order_id = i.order_id LEFT JOIN mg ON mg.group_id = i.group_id GROUP BY 1, 2
"""
FLAVOUR_POPULARITY_MONTHLY_SQL = f"""WITH {_ORDER_DAYS_SQL}
SELECT month, rank, id_sabor, fn.nome AS nome_sabor, quantity FROM (
  SELECT month, id_sabor, quantity,
         CAST(row_number() OVER (PARTITION BY month ORDER BY quantity DESC NULLS LAST, id_sabor) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', od.day) AS DATE) AS month, fl.id_sabor, sum(fl.quantity) AS quantity
        FROM fl JOIN od ON od.order_id = fl.order_id GROUP BY 1, 2)) r
LEFT JOIN fn ON fn.id_interno = r.id_sabor WHERE rank <= 10
"""
FLAVOUR_PAIRS_SQL = f"""WITH {_ORDER_DAYS_SQL},
b AS (SELECT DISTINCT order_id, item_id, id_sabor FROM fl)
SELECT x.id_sabor AS flavour_a, y.id_sabor AS flavour_b, count(*) AS baskets
FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id IS NOT DISTINCT FROM y.item_id AND x.id_sabor < y.id_sabor
GROUP BY 1, 2
"""
FLAVOUR_COUNT_VIOLATIONS_SQL = f"""WITH {_ORDER_DAYS_SQL}
SELECT b.order_id, b.item_id, b.flavours, sz.num_sabores AS allowed FROM (
  SELECT order_id, item_id, count(DISTINCT id_sabor) AS flavours FROM fl GROUP BY 1, 2) b
JOIN sz ON sz.item_id = b.item_id WHERE sz.num_sabores IS NOT NULL AND b.flavours > sz.num_sabores
"""
ADDON_REVENUE_MONTHLY_SQL = f"""WITH {_ORDER_DAYS_SQL}
SELECT CAST(date_trunc('month', od.day) AS DATE) AS month, fl.id_sabor, count(*) AS lines, sum(fl.quantity) AS quantity,
       coalesce(CAST(sum(CAST(fl.quantity * fl.price AS DECIMAL(20, 6))) AS DOUBLE), 0) AS revenue
FROM fl JOIN od ON od.order_id = fl.order_id GROUP BY 1, 2
"""
