"""Column expressions: fees, rounding, weekday labels and time handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fornada.functions import (
    WEEKDAY_LABELS,
    credit_surcharge,
    parse_day,
    parse_day_first,
    platform_commission,
    rezone,
    round_half_even,
    utc_iso_to_local,
    weekday_label,
)


def test_credit_surcharge_applies_only_to_credit(spark):
    df = spark.createDataFrame([(10.5, "CREDITO"), (10.5, "DEBITO"), (50.2, "CREDITO"), (None, "CREDITO")], "t double, m string")
    got = [r[0] for r in df.select(credit_surcharge("t", "m")).collect()]
    assert got[0] == pytest.approx(10.92)
    assert got[1] == 10.5
    assert got[2] == pytest.approx(52.208)
    assert got[3] is None


def test_platform_commission_is_eight_percent_unrounded(spark):
    df = spark.createDataFrame([(10.5,), (50.2,)], "t double")
    got = [r[0] for r in df.select(platform_commission("t")).collect()]
    assert got == [pytest.approx(0.84), pytest.approx(4.016)]


def test_round_half_even_scales_then_rounds(spark):
    df = spark.createDataFrame([(10.125,), (10.135,), (33.0,), (37.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [10.12, 10.14, 33.0, 37.5]


def test_weekday_labels_monday_first(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 6, 7)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    assert [r[0] for r in df.select(weekday_label("day")).collect()] == ["segunda", "terça", "quinta", "sexta", "sabado", "domingo"]
    assert WEEKDAY_LABELS[1] == "terça" and WEEKDAY_LABELS[5] == "sabado"


def test_weekday_labels_of_no_days(spark):
    df = spark.createDataFrame([], "day date")
    assert df.select(weekday_label("day")).collect() == []


def test_day_first_times_accept_missing_leading_zeros(spark):
    df = spark.createDataFrame([("6/1/2024 18:05:00",), ("06/01/2024 8:5:0",)], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [dt.datetime(2024, 1, 6, 18, 5), dt.datetime(2024, 1, 6, 8, 5)]


def test_bad_day_first_text_fails_the_job(spark):
    df = spark.createDataFrame([("not a date",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_day_first("t")).collect()


def test_utc_text_becomes_sao_paulo_time_without_fraction(spark):
    df = spark.createDataFrame(
        [("2018-01-15T12:00:00.999Z",), ("2024-04-22T00:36:55.253Z",), ("2024-04-21T23:51:51.325Z",)], "t string"
    )
    got = [r[0] for r in df.select(utc_iso_to_local("t")).collect()]
    # January 2018 was daylight-saving time in Sao Paulo (UTC-2)
    assert got == [dt.datetime(2018, 1, 15, 10, 0, 0), dt.datetime(2024, 4, 21, 21, 36, 55), dt.datetime(2024, 4, 21, 20, 51, 51)]


def test_rezone_gmt_midnight_to_sao_paulo(spark):
    df = spark.createDataFrame([("01/01/2024",)], "d string")
    got = df.select(rezone("d", "dd/MM/yyyy", "GMT", "America/Sao_Paulo")).first()[0]
    assert got == dt.datetime(2023, 12, 31, 21, 0)


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-04-22T00:36:55.253Z", "22/04/2024")], "t string, d string")
    before = df.select(utc_iso_to_local("t"), parse_day("d"), F.hour(parse_day_first(F.lit("22/04/2024 23:10:00")))).first()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = df.select(utc_iso_to_local("t"), parse_day("d"), F.hour(parse_day_first(F.lit("22/04/2024 23:10:00")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
