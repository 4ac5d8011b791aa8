"""What later exports say about earlier ones: wrong revenue and changed labels.

The warehouse order table only grows, so an order that was later cancelled,
exported again or repriced keeps its old revenue there. ``order_corrections``
lists those orders with the amount to book. ``payment_label_drift`` lists the
labels each payment code has carried, to spot codes that changed their meaning.

Both are aggregations with a partial phase; what is joined has one row per order
or per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.money import exact_sum
from fornada.functions.times import parse_day_first
from fornada.plans.consolidate import CONSOLIDATED_ORDERS_SQL, consolidate_insta, consolidate_quero
from fornada.sources.tables import Tables


def latest_copies(raw: DataFrame, feed, updated: Column) -> DataFrame:
    """(plataforma, pedidoId, valid, latest_total) of the last updated copy of each order, valid or not."""
    age = F.struct(updated.alias("updated"), F.col("export_file"), F.col("line_no"))
    last = F.max_by(F.struct(F.coalesce(feed.valid(), F.lit(False)).alias("valid"), F.col(feed.total).alias("total")), age)
    return (
        raw.filter(F.col(feed.order_id).isNotNull())
        .groupBy(F.lit(feed.name).alias("plataforma"), F.col(feed.order_id).alias("pedidoId"))
        .agg(last.alias("last"))
        .select("plataforma", "pedidoId", F.col("last.valid").alias("valid"), F.col("last.total").alias("latest_total"))
    )


def order_corrections(insta: DataFrame, quero: DataFrame, dims) -> DataFrame:
    """Orders whose stored revenue no longer holds, with the amount that corrects it."""
    time = F.expr("try_cast(updated_at AS timestamp_ntz)"), F.expr("try_cast(rtrim('Z', updatedAt) AS timestamp_ntz)")
    latest = latest_copies(insta, INSTA, time[0]).unionByName(latest_copies(quero, QUERO, time[1]))
    stored = consolidate_insta(insta.filter(F.col(INSTA.order_id).isNotNull()), dims).unionByName(
        consolidate_quero(quero.filter(F.col(QUERO.order_id).isNotNull()), dims)
    )
    booked = stored.groupBy("plataforma", "pedidoId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("total").alias("stored_total"),
        F.coalesce(exact_sum("total"), F.lit(0.0)).alias("booked"),
    )
    issue = (
        F.when(~F.col("valid"), "cancelled")
        .when(F.col("copies") > 1, "repeated")
        .when(~F.col("stored_total").eqNullSafe(F.col("latest_total")), "repriced")
    )
    actual = F.when(F.col("valid"), F.coalesce("latest_total", F.lit(0.0))).otherwise(0.0)
    found = booked.join(latest, ["plataforma", "pedidoId"]).withColumn("issue", issue).filter(F.col("issue").isNotNull())
    return found.select(
        "plataforma", "pedidoId", "issue", "booked", actual.alias("actual"), (actual - F.col("booked")).alias("correction")
    )


def payment_label_drift(raw: DataFrame) -> DataFrame:
    """Each label a payment code has carried, when, and whether the code has several."""
    created = parse_day_first("created_date")
    found = raw.groupBy("payment_id", "payment_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min(created).alias("first_seen"), F.max(created).alias("last_seen")
    )
    # case and outer spaces make no other label, and a blank one is none
    label = F.nullif(F.lower(F.trim("payment_name")), F.lit(""))
    labels = found.groupBy(F.col("payment_id").alias("code")).agg(F.countDistinct(label).alias("labels"))
    return found.join(labels, F.col("payment_id").eqNullSafe(F.col("code"))).select(
        *found.columns, "labels", ((F.col("labels") > 1) & F.col("payment_id").isNotNull()).alias("changed")
    )


def order_corrections_job(spark, tables_dir: str) -> DataFrame:
    """Orders cancelled, exported again or repriced after they were stored, with the amount to correct."""
    tables = Tables(spark, tables_dir)
    return order_corrections(tables.insta_orders(), tables.quero_orders(), tables.dims)


def payment_label_drift_job(spark, tables_dir: str) -> DataFrame:
    """Labels of each platform-one payment code, to spot codes whose label changed."""
    return payment_label_drift(Tables(spark, tables_dir).insta_orders())


# Orders whose stored revenue no longer holds.
ORDER_CORRECTIONS_SQL = f"""
WITH c AS ({CONSOLIDATED_ORDERS_SQL}),
raw AS (SELECT 'INSTADELIVERY' AS plataforma, id AS pedidoId, cancellation_code IS NULL AS valid, total,
               try_cast(updated_at AS TIMESTAMP) AS updated, export_file, line_no FROM insta_orders
        UNION ALL SELECT 'QUERODELIVERY', pedidoId, status = 'ENTREGUE', precoTotal,
               try_cast(rtrim(updatedAt, 'Z') AS TIMESTAMP), export_file, line_no FROM quero_orders),
l AS (SELECT * FROM raw WHERE pedidoId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY plataforma, pedidoId
      ORDER BY updated DESC NULLS LAST, export_file DESC, line_no DESC) = 1),
s AS (SELECT plataforma, pedidoId, count(*) AS copies, max(total) AS stored, coalesce(sum(total), 0) AS booked
      FROM c GROUP BY ALL),
f AS (SELECT s.*, CASE WHEN NOT l.valid THEN 'cancelled' WHEN copies > 1 THEN 'repeated'
                       WHEN stored IS DISTINCT FROM l.total THEN 'repriced' END AS issue,
             CASE WHEN l.valid THEN coalesce(l.total, 0) ELSE 0 END AS actual
      FROM s JOIN l USING (plataforma, pedidoId))
SELECT plataforma, pedidoId, issue, booked, actual, actual - booked AS correction FROM f WHERE issue IS NOT NULL
"""

# Labels of each payment code.
PAYMENT_LABEL_DRIFT_SQL = """
WITH g AS (SELECT payment_id, payment_name, count(*) AS rows, min(strptime(created_date, '%d/%m/%Y %H:%M:%S')) AS first_seen,
                  max(strptime(created_date, '%d/%m/%Y %H:%M:%S')) AS last_seen FROM insta_orders GROUP BY ALL),
n AS (SELECT payment_id AS code, count(DISTINCT nullif(lower(trim(payment_name)), '')) AS labels FROM g GROUP BY ALL)
SELECT g.*, labels, labels > 1 AND payment_id IS NOT NULL AS changed FROM g JOIN n ON payment_id IS NOT DISTINCT FROM code
"""
