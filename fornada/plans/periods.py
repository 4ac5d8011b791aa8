"""Different customers in any range of days, from stored summaries.

A HyperLogLog sketch per platform and day sums up that day's customers in at most
16 KB. Sketches merge without counting anyone twice, even where they overlap. So
besides single days, sketches of 2, 4, 8 ... days from every start are stored, and
any range is answered by two of them that cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.plans.customers import daily_customers
from fornada.session import fresh_folder
from fornada.sources.tables import Tables

#: 2 to this power cells in a sketch: a standard error of 0.8%.
SKETCH_POWER = 14
PERIODS = (7, 30, 90, 365)

SUMMARY = T.StructType(
    [T.StructField("plataforma", T.StringType()), T.StructField("start", T.DateType()), T.StructField("sketch", T.BinaryType()), T.StructField("power", T.IntegerType())]
)


def store_summaries(rows: DataFrame, folder: str, longest: int = max(PERIODS)) -> None:
    """Write the sketches that answer ranges of up to ``longest`` days to a new folder.

    ``rows`` has ``day``, ``plataforma`` and ``customer``.
    """
    level = rows.groupBy("plataforma", F.col("day").alias("start")).agg(F.hll_sketch_agg("customer", SKETCH_POWER).alias("sketch"))
    for power in range(longest.bit_length()):
        if power:
            half = 2 ** (power - 1)
            starts = F.explode(F.array(F.col("start"), F.date_sub("start", half)))
            level = _level(rows.sparkSession, folder, power - 1).select("plataforma", starts.alias("start"), "sketch")
            level = level.groupBy("plataforma", "start").agg(F.hll_union_agg("sketch").alias("sketch"))
        level.withColumn("power", F.lit(power)).write.partitionBy("power").mode("append").parquet(folder)


def _level(spark: SparkSession, folder: str, power: int) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder).filter(F.col("power") == power)


def distinct_customers(ranges: DataFrame, folder: str) -> DataFrame:
    """``ranges`` (plataforma, last_day, days) with ``customers_approx``, from the summaries in ``folder`` alone."""
    power = F.floor(F.log2(F.col("days") + 0.5)).cast("int")
    first = F.date_sub(F.date_add("last_day", 1), F.col("days"))
    second = F.date_sub(F.date_add("last_day", 1), F.pow(F.lit(2), power).cast("int"))
    parts = ranges.select("*", power.alias("power"), F.explode(F.array_distinct(F.array(first, second))).alias("start"))
    summaries = ranges.sparkSession.read.schema(SUMMARY).parquet(folder)
    merged = parts.join(summaries, ["plataforma", "power", "start"], "left").groupBy(*ranges.columns).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*ranges.columns, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("customers_approx"))


def distinct_customers_any_period_job(spark, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Different customers of each platform in the 7, 30, 90 and 365 days up to every day."""
    folder = folder or fresh_folder(spark, "customer-summaries")
    store_summaries(daily_customers(Tables(spark, tables_dir)), folder)
    days = _level(spark, folder, 0).select("plataforma", F.col("start").alias("last_day"))
    periods = F.explode(F.array(*[F.lit(n) for n in PERIODS]))
    return distinct_customers(days.select("plataforma", "last_day", periods.alias("days")), folder)


# Exact number of different customers in the days up to every day.
DISTINCT_CUSTOMERS_ANY_PERIOD_SQL = """
WITH r AS (SELECT 'INSTADELIVERY' AS plataforma, strptime(created_only_date, '%d/%m/%Y')::DATE AS day, client_id AS customer
           FROM insta_orders WHERE cancellation_code IS NULL
           UNION SELECT 'QUERODELIVERY', strptime(created_only_date, '%d/%m/%Y')::DATE, usuarioId FROM quero_orders WHERE status = 'ENTREGUE'),
p AS (SELECT plataforma, day AS last_day, unnest([7, 30, 90, 365]) AS days FROM (SELECT DISTINCT plataforma, day FROM r))
SELECT p.*, count(DISTINCT customer)::DOUBLE AS customers_approx FROM p JOIN r
ON r.plataforma = p.plataforma AND r.day BETWEEN last_day - days + 1 AND last_day GROUP BY ALL
"""
