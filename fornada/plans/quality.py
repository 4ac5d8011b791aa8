"""Data-quality jobs: validation, unmapped codes and reconciliations.

They answer "what in the exports does not fit": rows to quarantine, codes
without a name, files never announced, orders without items, copies that
disagree and rows that arrived late. All are filters, anti/semi joins on
one key and aggregations with a partial phase; the small sides (lookup
tables) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.money import exact_sum
from fornada.functions.times import hours_between, parse_day, parse_day_first, try_parse_day_first, utc_iso_to_local
from fornada.operators.dedup import keep_first
from fornada.operators.joins import broadcast_if_bounded
from fornada.operators.lookups import lookup
from fornada.plans.rows import order_codes
from fornada.session import fresh_folder
from fornada.sources.routing import ALL_PREFIXES, feed_of
from fornada.sources.tables import Tables

def validate_insta(raw: DataFrame, dims) -> DataFrame:
    """Every row with ``reason``: the first failed check, or null when it passes.

    Checks in order: missing_id, bad_created_date, missing_total,
    negative_total, unknown_channel, unknown_payment_code.
    """
    df = lookup(raw, F.col("delivery_method"), dims.sales_channels, "id", {}, hit_column="__channel_ok")
    df = lookup(df, F.col("payment_id").cast("string"), dims.payment_codes, "codigo_app", {}, hit_column="__code_ok")
    reason = (
        F.when(F.col("id").isNull() | (F.trim(F.col("id")) == F.lit("")), F.lit("missing_id"))
        .when(try_parse_day_first("created_date").isNull(), F.lit("bad_created_date"))
        .when(F.col("total").isNull(), F.lit("missing_total"))
        .when(F.col("total") < 0, F.lit("negative_total"))
        .when(~F.col("__channel_ok"), F.lit("unknown_channel"))
        .when(~F.col("__code_ok"), F.lit("unknown_payment_code"))
    )
    return df.withColumn("reason", reason).drop("__channel_ok", "__code_ok")


def write_validated(validated: DataFrame, path: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write checked rows once, split by outcome; returns (passing rows path, quarantine path).

    Passing rows land in ``<path>/outcome=pass`` for consolidation and
    failing rows, with their reason, in ``<path>/outcome=quarantine``. The
    input is read a single time.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("pass")).otherwise(F.lit("quarantine"))
    # an existing table at ``path`` is an error, never replaced
    validated.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").format(fmt).save(path)
    return f"{path}/outcome=pass", f"{path}/outcome=quarantine"


def export_validation_job(spark, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantined platform-one rows with their reason.

    Passing rows are written on for consolidation and failing rows to the
    quarantine table; the result is the quarantine table.
    """
    tables = Tables(spark, tables_dir)
    out = output_dir or fresh_folder(spark, "validation")
    write_validated(validate_insta(tables.insta_orders(), tables.dims), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    return checked.filter(F.col("outcome") == "quarantine").select("export_file", "line_no", "id", "reason")


def unknown_channel_codes_job(spark, tables_dir: str) -> DataFrame:
    """Channel codes of either platform with no channel name, and their row counts."""
    tables = Tables(spark, tables_dir)
    codes = lookup(order_codes(tables).drop("codigo"), F.col("code"), tables.dims.sales_channels, "id", {}, hit_column="__hit")
    return codes.filter(~F.col("__hit")).groupBy("plataforma", "code").agg(F.count(F.lit(1)).alias("rows"))


def unmapped_payment_codes_job(spark, tables_dir: str) -> DataFrame:
    """Payment codes that resolve to no method name, with the reason and row counts."""
    tables = Tables(spark, tables_dir)
    df = lookup(
        order_codes(tables).drop("code"), F.col("codigo"), tables.dims.payment_resolution, "codigo_app",
        {"method_name": "method_name"}, hit_column="__code_hit",
    )
    reason = F.when(~F.col("__code_hit"), F.lit("no_code")).when(F.col("method_name").isNull(), F.lit("no_method"))
    return (
        df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .groupBy("plataforma", "codigo", "reason").agg(F.count(F.lit(1)).alias("rows"))
    )


def first_order_flag_audit_job(spark, tables_dir: str) -> DataFrame:
    """Valid platform-one rows whose first-order flag contradicts the order count."""
    df = Tables(spark, tables_dir).insta_orders().filter(INSTA.valid())
    flag, count = F.col("client_first_order"), F.col("client_total_orders")
    return (
        df.filter(flag.isNotNull() & count.isNotNull() & ((flag == 1) != (count == 1)))
        .withColumn("issue", F.when(flag == 1, F.lit("flag_on_repeat")).otherwise(F.lit("flag_missing_on_first")))
        .select("export_file", "line_no", "id", "client_id", "issue")
    )


def item_order_reconciliation_job(spark, tables_dir: str) -> DataFrame:
    """Item lines naming no order, and valid orders with no item line."""
    tables = Tables(spark, tables_dir)
    item_orders = tables.order_items().select(F.col("order_id")).filter(F.col("order_id").isNotNull()).distinct()
    orders = tables.insta_orders().filter(F.col("id").isNotNull())
    all_ids = orders.select(F.col("id").alias("order_id")).distinct()
    valid_ids = orders.filter(INSTA.valid()).select(F.col("id").alias("order_id")).distinct()
    without_order = item_orders.join(all_ids, "order_id", "left_anti").withColumn("issue", F.lit("item_without_order"))
    without_items = valid_ids.join(item_orders, "order_id", "left_anti").withColumn("issue", F.lit("order_without_items"))
    return without_order.unionByName(without_items)


def unannounced_exports_job(spark, tables_dir: str) -> DataFrame:
    """Export files with rows but no upload notification, and announced exports without rows."""
    tables = Tables(spark, tables_dir)
    files = None
    for raw in (tables.insta_orders(), tables.quero_orders(), tables.order_items(), tables.order_addons()):
        f = raw.select(F.col("export_file").alias("name")).filter(F.col("name").isNotNull())
        files = f if files is None else files.unionByName(f)
    files = files.distinct()
    names = tables.upload_events().select("name").distinct()
    not_announced = files.join(names, "name", "left_anti").withColumn("issue", F.lit("not_announced"))
    exports = names.filter(feed_of("name", ALL_PREFIXES).isNotNull())
    no_rows = exports.join(files, "name", "left_anti").withColumn("issue", F.lit("no_rows"))
    return not_announced.unionByName(no_rows)


def upload_times(events: DataFrame) -> DataFrame:
    """Earliest creation time of each uploaded object name."""
    return events.groupBy(F.col("name").alias("export_file")).agg(F.min("time_created").alias("uploaded_at"))


def broadcast_upload_times(events: DataFrame) -> DataFrame:
    """``upload_times``, broadcast when the number of objects is within the checked bound.

    Joining export rows to a broadcast table leaves them where they are, so a
    very large export is not gathered into one task by a join on its name.
    """
    return broadcast_if_bounded(upload_times(events))


def late_export_rows_job(spark, tables_dir: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Order rows uploaded more than ``max_lag_hours`` after the order was placed."""
    tables = Tables(spark, tables_dir)
    insta = tables.insta_orders().select(
        F.lit(INSTA.name).alias("plataforma"), "export_file", "line_no", F.col("id").alias("order_id"),
        parse_day_first("created_date").alias("order_time"),
    )
    quero = tables.quero_orders().select(
        F.lit(QUERO.name).alias("plataforma"), "export_file", "line_no", F.col("pedidoId").alias("order_id"),
        utc_iso_to_local("createdAt").alias("order_time"),
    )
    rows = insta.unionByName(quero).join(broadcast_upload_times(tables.upload_events()), "export_file")
    return (
        rows.withColumn("lag_hours", hours_between("order_time", "uploaded_at"))
        .filter(F.col("lag_hours") > F.lit(max_lag_hours))
        .select("plataforma", "export_file", "line_no", "order_id", "order_time", "uploaded_at", "lag_hours")
    )


def cross_file_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Orders found in two or more export files; a missing total differs from any other."""
    distinct_totals = F.countDistinct("total") + F.max(F.when(F.col("total").isNull(), 1).otherwise(0))
    return (
        orders.groupBy("plataforma", "pedidoId").agg(
            F.countDistinct("export_file").alias("files"),
            F.min("export_file").alias("first_file"),
            F.max("export_file").alias("last_file"),
            (distinct_totals > 1).alias("totals_differ"),
        ).filter(F.col("files") >= 2)
    )


def cross_file_duplicate_orders_job(spark, tables_dir: str) -> DataFrame:
    """Orders consolidated from more than one export file, and whether their totals disagree."""
    from fornada.plans.reports import consolidated

    return cross_file_duplicate_orders(consolidated(Tables(spark, tables_dir)))


def cancellation_breakdown_daily_job(spark, tables_dir: str) -> DataFrame:
    """Rows and amount per day, platform and outcome (valid, cancellation code or status)."""
    tables = Tables(spark, tables_dir)
    insta = tables.insta_orders().select(
        parse_day("created_only_date").alias("day"), F.lit(INSTA.name).alias("plataforma"),
        F.when(F.col("cancellation_code").isNull(), F.lit("valid"))
        .otherwise(F.col("cancellation_code").cast("string")).alias("outcome"),
        F.col("total").alias("amount"),
    )
    quero = tables.quero_orders().select(
        parse_day("created_only_date").alias("day"), F.lit(QUERO.name).alias("plataforma"),
        F.col("status").alias("outcome"), F.col("precoTotal").alias("amount"),
    )
    return insta.unionByName(quero).groupBy("day", "plataforma", "outcome").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("amount")
    )


def timed_deliveries(raw: DataFrame) -> DataFrame:
    """Delivered platform-two delivery orders, first copy per export file, with both delivery times."""
    delivered = raw.filter(QUERO.valid() & (F.col("tipo_venda") == 2)).select(
        "export_file", "pedidoId", "line_no", "created_only_date", "createdAt", "minutosEntrega",
        "previsaoMinutosEntrega",
    )
    return keep_first(delivered, ["export_file", "pedidoId"], ["line_no"]).filter(
        F.col("minutosEntrega").isNotNull() & F.col("previsaoMinutosEntrega").isNotNull()
    )


def delivery_time_by_hour_job(spark, tables_dir: str) -> DataFrame:
    """Platform-two delivery minutes against promised minutes per weekday and hour, for staffing drivers."""
    from fornada.functions.calendar import weekday_label

    deliveries = timed_deliveries(Tables(spark, tables_dir).quero_orders()).withColumn(
        "local_time", utc_iso_to_local("createdAt")
    )
    late = F.col("minutosEntrega") > F.col("previsaoMinutosEntrega")
    return deliveries.groupBy(
        weekday_label(F.to_date("local_time")).alias("weekday"), F.hour("local_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(F.col("minutosEntrega").cast("double")).alias("mean_minutes"),
        F.avg(F.col("previsaoMinutosEntrega").cast("double")).alias("mean_promised"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
    )


def delivery_delay_daily_job(spark, tables_dir: str) -> DataFrame:
    """Daily count and share of platform-two deliveries later than promised, and the mean delay."""
    deliveries = timed_deliveries(Tables(spark, tables_dir).quero_orders())
    delay = F.col("minutosEntrega") - F.col("previsaoMinutosEntrega")
    return (
        deliveries.groupBy(parse_day("created_only_date").alias("day")).agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(delay > 0, 1)).alias("late"),
            F.avg(delay.cast("double")).alias("mean_delay"),
        ).withColumn("late_share", F.col("late") / F.col("deliveries"))
        .select("day", "deliveries", "late", "late_share", "mean_delay")
    )


EXPORT_VALIDATION_SQL = """
WITH ch AS (SELECT DISTINCT id FROM sales_channels), pc AS (SELECT DISTINCT codigo_app FROM payment_codes)
SELECT export_file, line_no, id, reason FROM (
  SELECT export_file, line_no, id,
    CASE WHEN id IS NULL OR trim(id) = '' THEN 'missing_id'
         WHEN try_strptime(created_date, '%d/%m/%Y %H:%M:%S') IS NULL THEN 'bad_created_date'
         WHEN total IS NULL THEN 'missing_total'
         WHEN total < 0 THEN 'negative_total'
         WHEN delivery_method IS NULL OR delivery_method NOT IN (SELECT id FROM ch) THEN 'unknown_channel'
         WHEN payment_id IS NULL OR CAST(payment_id AS VARCHAR) NOT IN (SELECT codigo_app FROM pc) THEN 'unknown_payment_code'
    END AS reason
  FROM insta_orders) WHERE reason IS NOT NULL
"""
UNKNOWN_CHANNEL_CODES_SQL = """
WITH codes AS (SELECT 'INSTADELIVERY' AS plataforma, delivery_method AS code FROM insta_orders
               UNION ALL SELECT 'QUERODELIVERY', tipo_venda FROM quero_orders)
SELECT plataforma, code, count(*) AS rows FROM codes
WHERE code IS NULL OR code NOT IN (SELECT id FROM sales_channels) GROUP BY 1, 2
"""
UNMAPPED_PAYMENT_CODES_SQL = """
WITH pc AS (SELECT codigo_app, id_forma_pagamento FROM (SELECT *, row_number() OVER (PARTITION BY codigo_app ORDER BY line_no) AS rn
            FROM payment_codes) WHERE rn = 1),
codes AS (SELECT 'INSTADELIVERY' AS plataforma, CAST(payment_id AS VARCHAR) AS codigo FROM insta_orders
          UNION ALL SELECT 'QUERODELIVERY', formaPagamento FROM quero_orders)
SELECT plataforma, codigo, reason, count(*) AS rows FROM (
  SELECT plataforma, codigo,
         CASE WHEN pc.codigo_app IS NULL THEN 'no_code'
              WHEN pc.id_forma_pagamento NOT IN (SELECT id FROM payment_methods) THEN 'no_method' END AS reason
  FROM codes LEFT JOIN pc ON pc.codigo_app = codes.codigo) WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
FIRST_ORDER_FLAG_AUDIT_SQL = """
SELECT export_file, line_no, id, client_id,
       CASE WHEN client_first_order = 1 THEN 'flag_on_repeat' ELSE 'flag_missing_on_first' END AS issue
FROM insta_orders WHERE cancellation_code IS NULL AND client_first_order IS NOT NULL AND client_total_orders IS NOT NULL
  AND (client_first_order = 1) <> (client_total_orders = 1)
"""
ITEM_ORDER_RECONCILIATION_SQL = """
SELECT DISTINCT order_id, 'item_without_order' AS issue FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM insta_orders WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT id, 'order_without_items' FROM insta_orders
WHERE id IS NOT NULL AND cancellation_code IS NULL AND id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
"""
UNANNOUNCED_EXPORTS_SQL = """
WITH files AS (SELECT export_file AS name FROM insta_orders UNION SELECT export_file FROM quero_orders
               UNION SELECT export_file FROM order_items UNION SELECT export_file FROM order_addons),
names AS (SELECT DISTINCT name FROM upload_events)
SELECT name, 'not_announced' AS issue FROM files WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM names)
UNION ALL
SELECT name, 'no_rows' FROM names
WHERE (starts_with(name, 'INSTADELIVERY') OR starts_with(name, 'QUERODELIVERY') OR starts_with(name, 'ITENS')
       OR starts_with(name, 'COMPLEMENTOS')) AND name NOT IN (SELECT name FROM files WHERE name IS NOT NULL)
"""
LATE_EXPORT_ROWS_SQL = """
WITH up AS (SELECT name, min(time_created) AS uploaded_at FROM upload_events GROUP BY 1),
r AS (SELECT 'INSTADELIVERY' AS plataforma, export_file, line_no, id AS order_id,
             strptime(created_date, '%d/%m/%Y %H:%M:%S') AS order_time FROM insta_orders
      UNION ALL
      SELECT 'QUERODELIVERY', export_file, line_no, pedidoId,
             date_trunc('second', timezone('America/Sao_Paulo', timezone('UTC',
               strptime(regexp_replace(createdAt, '(\\.[0-9]*)?Z$', ''), '%Y-%m-%dT%H:%M:%S')))) FROM quero_orders)
SELECT * FROM (
  SELECT plataforma, export_file, line_no, order_id, order_time, up.uploaded_at,
         epoch_us(up.uploaded_at - order_time) / 3600000000.0 AS lag_hours
  FROM r JOIN up ON up.name = r.export_file) WHERE lag_hours > 24
"""
CANCELLATION_BREAKDOWN_DAILY_SQL = """
SELECT day, plataforma, outcome, count(*) AS rows, sum(amount) AS amount FROM (
  SELECT strptime(created_only_date, '%d/%m/%Y')::DATE AS day, 'INSTADELIVERY' AS plataforma,
         CASE WHEN cancellation_code IS NULL THEN 'valid' ELSE CAST(cancellation_code AS VARCHAR) END AS outcome,
         total AS amount FROM insta_orders
  UNION ALL
  SELECT strptime(created_only_date, '%d/%m/%Y')::DATE, 'QUERODELIVERY', status, precoTotal FROM quero_orders)
GROUP BY 1, 2, 3
"""
DELIVERY_DELAY_DAILY_SQL = """
SELECT strptime(created_only_date, '%d/%m/%Y')::DATE AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE minutosEntrega > previsaoMinutosEntrega) AS late,
       count(*) FILTER (WHERE minutosEntrega > previsaoMinutosEntrega) / count(*) AS late_share,
       avg(minutosEntrega - previsaoMinutosEntrega) AS mean_delay
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export_file, pedidoId ORDER BY line_no) AS rn
      FROM quero_orders WHERE status = 'ENTREGUE' AND tipo_venda = 2) WHERE rn = 1)
WHERE minutosEntrega IS NOT NULL AND previsaoMinutosEntrega IS NOT NULL GROUP BY 1
"""


def _cross_file_sql() -> str:
    from fornada.plans.reports import _orders_sql

    return _orders_sql(
        "SELECT plataforma, pedidoId, count(DISTINCT export_file) AS files, min(export_file) AS first_file, "
        "max(export_file) AS last_file, "
        "(count(DISTINCT total) + max(CASE WHEN total IS NULL THEN 1 ELSE 0 END)) > 1 AS totals_differ "
        "FROM o GROUP BY 1, 2 HAVING count(DISTINCT export_file) >= 2"
    )


CROSS_FILE_DUPLICATE_ORDERS_SQL = _cross_file_sql()

# Delivery punctuality per weekday and local hour of platform-two delivery orders.
DELIVERY_TIME_BY_HOUR_SQL = """
SELECT ['segunda', 'terça', 'quarta', 'quinta', 'sexta', 'sabado', 'domingo'][isodow(t)] AS weekday,
       CAST(hour(t) AS INTEGER) AS hour, count(*) AS deliveries, avg(minutosEntrega) AS mean_minutes,
       avg(previsaoMinutosEntrega) AS mean_promised,
       count(*) FILTER (WHERE minutosEntrega > previsaoMinutosEntrega) / count(*) AS late_share
FROM (SELECT *, timezone('America/Sao_Paulo', timezone('UTC',
             strptime(regexp_replace(createdAt, '(\\.[0-9]*)?Z$', ''), '%Y-%m-%dT%H:%M:%S'))) AS t
      FROM (SELECT *, row_number() OVER (PARTITION BY export_file, pedidoId ORDER BY line_no) AS rn
            FROM quero_orders WHERE status = 'ENTREGUE' AND tipo_venda = 2) WHERE rn = 1)
WHERE minutosEntrega IS NOT NULL AND previsaoMinutosEntrega IS NOT NULL GROUP BY 1, 2
"""
