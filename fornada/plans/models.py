"""Models: cancellation risk of new orders and hourly demand forecast.

Both train on Spark: features are DataFrame expressions, the classifier is
an MLlib pipeline, and the forecast is a seasonal profile computed with
aggregations. Only a handful of scalars (the forecast month, the growth
factor) are read on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA
from fornada.functions.times import hour_start, local_literal, parse_day, parse_day_first
from fornada.operators.dedup import keep_first
from fornada.session import ensure_rdd_checkpoint_dir, fresh_folder
from fornada.sources.tables import Tables

# ---------------------------------------------------------------- risk model

RISK_CATEGORICAL = ("payment_code", "channel", "hour_text", "weekday_text", "first_order_text", "source_text")
RISK_NUMERIC = (
    "log_total", "log_orders", "missing_client", "missing_phone", "missing_total", "unmapped_payment", "late_night",
)


# Export columns the risk features and labels read.
RISK_INPUTS = (
    "export_file", "id", "line_no", "created_date", "created_only_date", "cancellation_code", "payment_id",
    "delivery_method", "client_first_order", "source", "total", "client_total_orders", "client_id", "client_phone",
)


def order_units(raw: DataFrame) -> DataFrame:
    """First row per (export file, order id) of platform-one exports, valid or not."""
    return keep_first(raw.select(*RISK_INPUTS), ["export_file", "id"], ["line_no"])


def risk_features(units: DataFrame, dims) -> DataFrame:
    """Model inputs known when the order is placed (nothing from its later outcome)."""
    from fornada.operators.lookups import lookup

    created = parse_day_first("created_date")
    units = lookup(units, F.col("payment_id").cast("string"), dims.payment_codes, "codigo_app", {}, hit_column="__known")
    return units.select(
        "export_file", "id",
        parse_day("created_only_date").alias("order_day"),
        F.col("cancellation_code").isNotNull().cast("double").alias("label"),
        F.coalesce(F.col("payment_id").cast("string"), F.lit("none")).alias("payment_code"),
        F.coalesce(F.col("delivery_method").cast("string"), F.lit("none")).alias("channel"),
        F.coalesce(F.hour(created).cast("string"), F.lit("none")).alias("hour_text"),
        F.coalesce(F.weekday(F.to_date(created)).cast("string"), F.lit("none")).alias("weekday_text"),
        F.coalesce(F.col("client_first_order").cast("string"), F.lit("none")).alias("first_order_text"),
        F.coalesce(F.col("source"), F.lit("none")).alias("source_text"),
        F.log1p(F.greatest(F.coalesce(F.col("total"), F.lit(0.0)), F.lit(0.0))).alias("log_total"),
        F.log1p(F.greatest(F.coalesce(F.col("client_total_orders"), F.lit(0)), F.lit(0)).cast("double")).alias("log_orders"),
        F.col("client_id").isNull().cast("double").alias("missing_client"),
        F.col("client_phone").isNull().cast("double").alias("missing_phone"),
        F.col("total").isNull().cast("double").alias("missing_total"),
        (~F.col("__known")).cast("double").alias("unmapped_payment"),
        F.coalesce(F.hour(created) < 3, F.lit(False)).cast("double").alias("late_night"),
    )


def fit_risk_model(train: DataFrame):
    """Logistic regression over one-hot categories and scaled numeric inputs."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    indexed = [f"{c}_idx" for c in RISK_CATEGORICAL]
    encoded = [f"{c}_vec" for c in RISK_CATEGORICAL]
    stages = [
        StringIndexer(inputCols=list(RISK_CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=list(RISK_NUMERIC), outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
        VectorAssembler(inputCols=encoded + ["numeric"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(train)


def score_risk(model, units: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(units).select(
        "export_file", "id", vector_to_array("probability")[1].alias("probability")
    )


def cancellation_risk(raw: DataFrame, dims, cutoff: dt.date, end: dt.date, model_path: str) -> DataFrame:
    """Train on units before ``cutoff``, save the model to ``model_path`` (which must not
    exist yet), and score units in [cutoff, end) with the saved model."""
    from pyspark.ml import PipelineModel

    ensure_rdd_checkpoint_dir(raw.sparkSession)
    # written once: each fitting stage and the scoring read them
    features = risk_features(order_units(raw), dims).checkpoint()
    train = features.filter(F.col("order_day") < F.lit(cutoff))
    fit_risk_model(train).write().save(model_path)
    scoring = features.filter((F.col("order_day") >= F.lit(cutoff)) & (F.col("order_day") < F.lit(end)))
    return score_risk(PipelineModel.load(model_path), scoring)


def last_month(df: DataFrame, day: str) -> tuple[dt.date, dt.date]:
    """First day of the latest month in ``df`` and of the month after it (today's month when empty)."""
    latest = df.agg(F.max(day)).first()[0] or dt.date.today()
    start = latest.replace(day=1)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    return start, end


def cancellation_risk_model_job(spark, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the orders of the latest month with a model trained on all earlier months."""
    tables = Tables(spark, tables_dir)
    raw = tables.insta_orders()
    start, end = last_month(raw.select(parse_day("created_only_date").alias("d")), "d")
    path = f"{model_dir or fresh_folder(spark, 'models')}/cancellation_risk-{uuid.uuid4().hex[:12]}"
    return cancellation_risk(raw, tables.dims, start, end, path)


# ----------------------------------------------------------- demand forecast


def hourly_counts(raw: DataFrame) -> DataFrame:
    """Valid platform-one rows per local clock hour (hours without rows absent)."""
    return (
        raw.filter(INSTA.valid())
        .groupBy(hour_start(parse_day_first("created_date")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def hour_calendar(spark, start: dt.datetime, hours: int) -> DataFrame:
    """Every clock hour from ``start``, ``hours`` of them."""
    return spark.range(hours).select(
        (local_literal(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    )


def forecast_hourly_demand(
    counts: DataFrame, start: dt.datetime, end: dt.datetime, profile_weeks: int = 6, trend_weeks: int = 3
) -> DataFrame:
    """Forecast orders for every hour in [start, end) from the hours before ``start``.

    The forecast is a weekday-by-hour profile (mean of the last
    ``profile_weeks`` weeks, hours without orders counting 0) scaled by the
    recent weekly growth, compounded per week ahead and clipped to ±10% per
    week.
    """
    spark = counts.sparkSession
    window_hours = profile_weeks * 7 * 24
    history_start = start - dt.timedelta(hours=window_hours)
    history = hour_calendar(spark, history_start, window_hours).join(counts, "hour_start", "left").fillna(0, ["orders"])
    history = history.withColumn("weekday", F.weekday(F.to_date("hour_start"))).withColumn("hour", F.hour("hour_start"))
    profile = history.groupBy("weekday", "hour").agg(F.avg("orders").alias("base"))

    recent_from = start - dt.timedelta(weeks=trend_weeks)
    earlier_from = recent_from - dt.timedelta(weeks=trend_weeks)
    sums = history.agg(
        F.sum(F.when(F.col("hour_start") >= local_literal(recent_from), F.col("orders"))).alias("recent"),
        F.sum(F.when((F.col("hour_start") >= local_literal(earlier_from)) & (F.col("hour_start") < local_literal(recent_from)),
                     F.col("orders"))).alias("earlier"),
    ).first()
    growth = 1.0
    if sums["recent"] and sums["earlier"]:
        growth = min(1.1, max(0.9, (sums["recent"] / sums["earlier"]) ** (1.0 / trend_weeks)))

    centre = start - dt.timedelta(hours=window_hours / 2)
    hours = int((end - start).total_seconds() // 3600)
    weeks_ahead = F.timestamp_diff("HOUR", local_literal(centre), F.col("hour_start")) / F.lit(168.0)
    return (
        hour_calendar(spark, start, hours)
        .withColumn("weekday", F.weekday(F.to_date("hour_start")))
        .withColumn("hour", F.hour("hour_start"))
        .join(F.broadcast(profile), ["weekday", "hour"], "left")
        .select(
            "hour_start",
            F.greatest(F.coalesce(F.col("base"), F.lit(0.0)) * F.pow(F.lit(growth), weeks_ahead), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def hourly_demand_forecast_job(spark, tables_dir: str) -> DataFrame:
    """Forecast every hour of the latest month from the months before it."""
    raw = Tables(spark, tables_dir).insta_orders()
    start, end = last_month(raw.select(parse_day("created_only_date").alias("d")), "d")
    start_ts = dt.datetime.combine(start, dt.time())
    counts = hourly_counts(raw).filter(F.col("hour_start") < local_literal(start_ts))
    return forecast_hourly_demand(counts, start_ts, dt.datetime.combine(end, dt.time()))
