"""Daily reports over raw order rows.

``daily_summary`` computes, per order day, order counts, revenue and average
ticket overall and per sales channel, new customers and retention. Every
metric is a conditional aggregate inside one ``groupBy(day).agg(...)``: one
scan, a partial aggregation per task, one shuffle of at most one row per
day and task, and a final aggregation. Days come from the rows themselves,
so days without orders are not invented.

Rules, per feed (see ``fornada.feeds``):

* overall counts and revenue use every row of the day, valid or not;
* channel columns use valid rows of that channel only;
* tickets are revenue / orders rounded half to even to 2 decimals, 0 when
  there are no orders;
* new customers and retention count rows with a customer id, not distinct
  people;
* rows without a day are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO, Feed
from fornada.functions.calendar import weekday_label
from fornada.functions.money import MONEY, round_half_even, safe_ratio
from fornada.functions.times import parse_day, rezone
from fornada.sources.tables import Tables

HOURS = [f"{h:02d}" for h in range(24)]


def with_day(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows with a ``day`` date read from the feed's day text; rows without one dropped."""
    return df.filter(F.col(feed.day_text).isNotNull()).withColumn("day", parse_day(feed.day_text))


def summary_parts(raw: DataFrame, feed: Feed, keys=("day",)) -> DataFrame:
    """Additive parts of the daily summary per ``keys`` (counts and exact decimal sums).

    Parts of disjoint row sets add up: summing them per day and finishing
    with ``finish_summary`` gives the same report as computing it at once.
    """
    order_id, total, customer = F.col(feed.order_id), F.col(feed.total), F.col(feed.customer_id)
    valid, channel = feed.valid(), F.col(feed.channel)
    aggs = [
        F.count(order_id).alias("qtd_pedidos"),
        F.sum(total.cast(MONEY)).alias("vlr_total"),
        F.count(F.when(feed.new_customer(), customer)).alias("qtd_novos_clientes"),
        F.count(customer).alias("customers"),
        F.count(F.when(feed.retention_new(), customer)).alias("new_customers"),
    ]
    for suffix, code in feed.channels.items():
        in_channel = valid & (channel == F.lit(code))
        aggs.append(F.count(F.when(in_channel, order_id)).alias(f"qtd_pedidos_{suffix}"))
        aggs.append(F.sum(F.when(in_channel, total).cast(MONEY)).alias(f"vlr_total_{suffix}"))
    return with_day(raw, feed).groupBy(*keys).agg(*aggs)


def add_parts(parts: DataFrame, keys=("day",)) -> DataFrame:
    """Sum summary parts per ``keys``."""
    values = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def finish_summary(parts: DataFrame, feed: Feed, keys=("day",)) -> DataFrame:
    """Report columns from one row of summed parts per ``keys`` (which start with ``day``)."""
    money = ["vlr_total"] + [f"vlr_total_{s}" for s in feed.channels]
    daily = parts.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in money})
    metrics = {
        "dia_semana": weekday_label("day"),
        "ticket_medio": round_half_even(safe_ratio("vlr_total", "qtd_pedidos")),
        "taxa_retencao": round_half_even(
            safe_ratio(F.col("customers") - F.col("new_customers"), "customers") * F.lit(100.0)
        ),
    }
    for suffix in feed.channels:
        metrics[f"ticket_medio_{suffix}"] = round_half_even(safe_ratio(f"vlr_total_{suffix}", f"qtd_pedidos_{suffix}"))
    daily = daily.withColumns(metrics)
    return daily.select(*keys, "dia_semana", *summary_columns(feed))


def summary_columns(feed: Feed) -> list[str]:
    """Report columns after ``day`` and ``dia_semana``, in name order."""
    cols = ["qtd_novos_clientes", "qtd_pedidos", "taxa_retencao", "ticket_medio", "vlr_total"]
    for suffix in feed.channels:
        cols += [f"qtd_pedidos_{suffix}", f"ticket_medio_{suffix}", f"vlr_total_{suffix}"]
    return sorted(cols)


def daily_summary(raw: DataFrame, feed: Feed, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per order day (and per ``by`` columns) of ``raw`` with the feed's summary columns."""
    keys = ("day", *by)
    return finish_summary(summary_parts(raw, feed, keys), feed, keys).orderBy(*keys)


def hourly_order_matrix(raw: DataFrame, feed: Feed = INSTA, time_text: str = "created_only_time") -> DataFrame:
    """Order ids per day (rows) and two-digit hour of day (columns ``00``..``23``).

    Every row counts, valid or not; hours without orders hold 0. The hour
    columns are fixed, so the schema does not depend on the data.
    """
    hour = F.hour(F.to_timestamp_ntz(F.col(time_text), F.lit("H:m:s")))
    df = with_day(raw, feed).withColumn("__hour", hour)
    order_id = F.col(feed.order_id)
    counts = [F.count(F.when(F.col("__hour") == F.lit(int(h)), order_id)).alias(h) for h in HOURS]
    return df.groupBy("day").agg(*counts).orderBy("day")


def weekday_calendar(*raws: DataFrame, day_text: str = "created_only_date") -> DataFrame:
    """Every distinct order day of the inputs with its Portuguese weekday name."""
    days = None
    for raw in raws:
        d = raw.filter(F.col(day_text).isNotNull()).select(parse_day(day_text).alias("day"))
        days = d if days is None else days.unionByName(d)
    return days.distinct().withColumn("dia_semana", weekday_label("day")).orderBy("day")


def rezone_days(raw: DataFrame, fmt: str = "dd/MM/yyyy", source_zone: str = "GMT",
                target_zone: str = "America/Sao_Paulo", text: str = "created_only_date") -> DataFrame:
    """Each distinct date text read in ``source_zone`` and shown as ``target_zone`` wall time."""
    return (
        raw.filter(F.col(text).isNotNull()).select(text).distinct()
        .withColumn("local_time", rezone(text, fmt, source_zone, target_zone))
    )


def daily_summary_insta_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one daily summary over every raw order row."""
    return daily_summary(Tables(spark, tables_dir).insta_orders(), INSTA)


def daily_summary_quero_job(spark, tables_dir: str) -> DataFrame:
    """Platform-two daily summary over every raw order row."""
    return daily_summary(Tables(spark, tables_dir).quero_orders(), QUERO)


def store_daily_summary_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one daily summary per store, for chains with more than one store."""
    return daily_summary(Tables(spark, tables_dir).insta_orders(), INSTA, by=("store_id",))


def hourly_order_matrix_job(spark, tables_dir: str) -> DataFrame:
    """Platform-one orders per day and hour of day as a day-by-hour table."""
    return hourly_order_matrix(Tables(spark, tables_dir).insta_orders())


def weekday_calendar_job(spark, tables_dir: str) -> DataFrame:
    """Every order day of both platforms with its Portuguese weekday name."""
    tables = Tables(spark, tables_dir)
    return weekday_calendar(tables.insta_orders(), tables.quero_orders())


def rezone_timestamps_job(spark, tables_dir: str) -> DataFrame:
    """Each order date read as GMT midnight and shown as Sao Paulo wall time."""
    return rezone_days(Tables(spark, tables_dir).insta_orders())


_WEEKDAYS_SQL = "['segunda', 'terça', 'quarta', 'quinta', 'sexta', 'sabado', 'domingo']"


def _summary_sql(table: str, feed: Feed, new_customer: str, retention_new: str, by: str = "") -> str:
    oid, tot, cust, ch = feed.order_id, feed.total, feed.customer_id, feed.channel
    valid = "cancellation_code IS NULL" if feed is INSTA else "status = 'ENTREGUE'"
    chan_aggs, chan_cols = [], []
    for suffix, code in feed.channels.items():
        cond = f"{valid} AND {ch} = {code}"
        chan_aggs.append(f"count({oid}) FILTER (WHERE {cond}) AS qtd_pedidos_{suffix}")
        chan_aggs.append(f"coalesce(sum(CAST({tot} AS DECIMAL(20, 6))) FILTER (WHERE {cond}), 0) AS vlr_total_{suffix}")
        chan_cols.append(
            f"CASE WHEN qtd_pedidos_{suffix} = 0 THEN 0.0 ELSE CAST(round_even(vlr_total_{suffix} / qtd_pedidos_{suffix} * 100, 0) / 100 AS DOUBLE) END AS ticket_medio_{suffix}"
        )
        chan_cols += [f"qtd_pedidos_{suffix}", f"CAST(vlr_total_{suffix} AS DOUBLE) AS vlr_total_{suffix}"]
    return f"""
WITH a AS (
  SELECT strptime(created_only_date, '%d/%m/%Y')::DATE AS day, {by + ',' if by else ''}
         count({oid}) AS qtd_pedidos, coalesce(sum(CAST({tot} AS DECIMAL(20, 6))), 0) AS vlr_total,
         count({cust}) FILTER (WHERE {new_customer}) AS qtd_novos_clientes,
         count({cust}) AS t, count({cust}) FILTER (WHERE {retention_new}) AS n,
         {", ".join(chan_aggs)}
  FROM {table} WHERE created_only_date IS NOT NULL GROUP BY ALL)
SELECT day, {by + ',' if by else ''} {_WEEKDAYS_SQL}[isodow(day)] AS dia_semana, qtd_novos_clientes, qtd_pedidos,
       CAST(vlr_total AS DOUBLE) AS vlr_total,
       CASE WHEN qtd_pedidos = 0 THEN 0.0 ELSE CAST(round_even(vlr_total / qtd_pedidos * 100, 0) / 100 AS DOUBLE) END AS ticket_medio,
       CASE WHEN t = 0 THEN 0.0 ELSE round_even((t - n) / t * 100 * 100, 0) / 100 END AS taxa_retencao,
       {", ".join(chan_cols)}
FROM a
"""


# Platform-one daily summary over raw rows.
DAILY_SUMMARY_INSTA_SQL = _summary_sql(
    "insta_orders", INSTA, "client_first_order = 1 AND delivery_method IS DISTINCT FROM 3", "client_first_order = 1"
)
# Platform-two daily summary over raw rows.
DAILY_SUMMARY_QUERO_SQL = _summary_sql(
    "quero_orders", QUERO, "usuarioQtdPedidosEntreguesPlace = 0", "usuarioQtdPedidosEntreguesPlace = 1"
)

# Platform-one daily summary per store.
STORE_DAILY_SUMMARY_SQL = _summary_sql(
    "insta_orders", INSTA, "client_first_order = 1 AND delivery_method IS DISTINCT FROM 3", "client_first_order = 1",
    by="store_id",
)

HOURLY_ORDER_MATRIX_SQL = (
    "SELECT strptime(created_only_date, '%d/%m/%Y')::DATE AS day, "
    + ", ".join(
        f"count(id) FILTER (WHERE hour(strptime(created_only_time, '%H:%M:%S')) = {int(h)}) AS \"{h}\"" for h in HOURS
    )
    + " FROM insta_orders WHERE created_only_date IS NOT NULL GROUP BY 1"
)

WEEKDAY_CALENDAR_SQL = f"""
SELECT day, {_WEEKDAYS_SQL}[isodow(day)] AS dia_semana FROM (
  SELECT DISTINCT strptime(created_only_date, '%d/%m/%Y')::DATE AS day FROM (
    SELECT created_only_date FROM insta_orders UNION ALL SELECT created_only_date FROM quero_orders)
  WHERE created_only_date IS NOT NULL)
"""

REZONE_TIMESTAMPS_SQL = """
SELECT created_only_date,
       timezone('America/Sao_Paulo', strptime(created_only_date, '%d/%m/%Y') AT TIME ZONE 'GMT') AS local_time
FROM (SELECT DISTINCT created_only_date FROM insta_orders WHERE created_only_date IS NOT NULL)
"""
