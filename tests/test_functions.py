import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelscope.functions import (
    calendar_days,
    elapsed_days,
    elapsed_hours,
    haversine_km,
    parse_time,
    one_decimal,
    place_label,
    right_closed_bin,
    year_month,
)


def test_parse_time_accepts_only_real_full_times(spark):
    df = spark.createDataFrame(
        [("2017-03-10 15:00:00",), ("0000-00-00 00:00:00",), ("2017-02-30 10:00:00",), ("",), (None,),
         ("2017-03-10",), (" 2017-03-10 15:00:00",), ("2017-03-10T15:00:00",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got[0] == dt.datetime(2017, 3, 10, 15, 0, 0)
    assert got[1:] == [None] * 7


def test_elapsed_time_ignores_session_zone_gaps(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-16 00:30:00")], "a string, b string")
        r = df.select(elapsed_days(parse_time("a"), parse_time("b")).alias("d"),
                      year_month(parse_time("a")).alias("ym")).first()
        assert r.d == 1.0
        assert r.ym == "2017-10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [("2017-01-01 10:50:00", "2017-01-01 12:10:00"), ("2017-01-01 12:10:00", "2017-01-01 10:50:00")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(elapsed_hours(parse_time("a"), parse_time("b"))).collect()]
    assert got == [1, -1]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame([("2017-03-10 00:00:00", "2017-03-10 15:00:00")], "est string, arr string")
    r = df.select(calendar_days(parse_time("arr"), parse_time("est")).alias("d"),
                  elapsed_days(parse_time("est"), parse_time("arr")).alias("delay")).first()
    assert r.d == 0
    assert r.delay == pytest.approx(0.625)


def test_haversine_known_distances_and_nulls(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None
    assert got[3] == 0.0


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (100.5,), (200.0,), (None,), (-5.0,)], "x double")
    got = [r[0] for r in df.select(right_closed_bin(F.col("x"), 100)).collect()]
    assert got == [None, 0, 100, 100, None, None]


def test_place_label(spark):
    df = spark.createDataFrame([("rio", 9.187, 42)], "name string, t double, n long")
    assert df.select(place_label(F.lit("city"), "name", "t", "n")).first()[0] == "city :rio | transit: 9.2 | order: 42"


def test_one_decimal_rounds_exact_values(spark):
    values = [0.0, 0.25, 0.35, 0.75, 8.35, 8.45, 9.95, 9.25, 1234.05, 0.05, 0.15, 99.949999999999989, 20.65, 3.0] + [i * 1080 / 86400 for i in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", one_decimal("v").alias("t")).collect()
    assert [r.t for r in rows] == [f"{r.v:.1f}" for r in rows]


def test_time_with_a_trailing_newline_is_missing(spark):
    row = spark.range(1).select(parse_time(F.lit("2018-01-01 00:00:00\n")).alias("t"), year_month(F.lit(None).cast("timestamp_ntz")).alias("m")).first()
    assert row.t is None and row.m is None
