"""Boundary cases of the column functions, and their SQL forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from isobar.functions import (
    date_key,
    lead_hours,
    point_latitude,
    point_longitude,
    register_sql_functions,
    season,
    valid_point,
    wind_direction,
    wind_speed_category,
)


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_wind_direction_boundaries(spark):
    values = [-90.0, 0.0, 22.49, 337.5, 360.0, 450.0, 22.5, 67.5, 112.5, 157.5, 202.5, 247.5,
              292.5, 337.49, None]
    expected = ["N", "N", "N", "N", "N", "N", "NE", "E", "SE", "S", "SW", "W", "NW", "NW", "Unknown"]
    assert _one_column(spark, values, "double", wind_direction) == expected


def test_wind_speed_category_boundaries(spark):
    values = [Decimal(x) if x is not None else None for x in
              ["-1", "0", "10.99", "11", "28", "29", "49", "28.01", "28.99", "49.01", None]]
    expected = ["Light", "Light", "Light", "Moderate", "Moderate", "Strong", "Strong",
                "Gale", "Gale", "Gale", "Gale"]
    assert _one_column(spark, values, "decimal(6,2)", wind_speed_category) == expected


def test_sql_functions_match_columns(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([(d, s) for d in [-10.0, 22.5, 200.0, 337.5, 720.0, None]
                                for s in [-1.0, 10.99, 11.0, 28.5, 29.0, 50.0, None]],
                               "deg double, speed double")
    via_sql = df.selectExpr("get_wind_direction(deg) AS d", "get_wind_category(speed) AS c").collect()
    via_col = df.select(wind_direction("deg").alias("d"), wind_speed_category("speed").alias("c")).collect()
    assert via_sql == via_col


def test_season_and_date_key(spark):
    days = [dt.date(2026, m, 15) for m in (12, 2, 3, 5, 6, 8, 9, 11)]
    assert _one_column(spark, days, "date", season) == [
        "Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn"]
    assert _one_column(spark, [dt.date(2024, 2, 29), dt.date(2024, 12, 30)], "date", date_key) == [
        20240229, 20241230]


def test_lead_hours_counts_hour_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 30), dt.date(2024, 1, 2)),
         (dt.datetime(2024, 1, 2, 0, 30), dt.date(2024, 1, 2)),
         (dt.datetime(2024, 1, 2, 10, 30), dt.date(2024, 1, 2)),
         (None, dt.date(2024, 1, 2))],
        "issued timestamp_ntz, day date")
    assert [r[0] for r in df.select(lead_hours("issued", "day")).collect()] == [14, 0, -10, None]


def test_point_parsing(spark):
    points = ["POINT(-4.1179 50.7505)", "POINT(-4.11790 50.75050)", " POINT( 1 2 ) ",
              "POINT(1)", "LINESTRING(1 2, 3 4)", None, "POINT(abc def)"]
    df = spark.createDataFrame([(p,) for p in points], "p string")
    rows = df.select(point_longitude("p"), point_latitude("p"), valid_point("p")).collect()
    assert rows[0][:2] == (-4.1179, 50.7505)
    assert rows[1][:2] == rows[0][:2]
    assert rows[2][:2] == (1.0, 2.0)
    for r in rows[3:]:
        assert r[0] is None and r[1] is None
    assert [r[2] for r in rows] == [True, True, True, False, False, None, False]


def test_contiguous_speed_bands(spark):
    values = [Decimal(x) if x is not None else None for x in
              ["10.99", "11", "28.5", "28.99", "29", "49", "49.01", None]]
    got = _one_column(spark, values, "decimal(6,2)", lambda c: wind_speed_category(c, contiguous=True))
    assert got == ["Light", "Moderate", "Moderate", "Moderate", "Strong", "Strong", "Gale", None]


def test_iso_week_day(spark):
    from isobar.plans.star import dim_date
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "validity_date date")
    got = {r.date: r.week_day for r in dim_date(df, fill_week_day=True).collect()}
    assert [got[d] for d in days] == [1, 2, 3, 4, 5, 6, 7]
    assert {r.week_day for r in dim_date(df).collect()} == {None}


def test_wall_clock_spans_ignore_the_session_time_zone(spark):
    from isobar.functions.calendar import hour_start, wall_clock_micros
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2026, 3, 29, 1, 30, 0, 250), dt.datetime(2026, 3, 29, 3, 0)),
             (dt.datetime(2026, 10, 25, 1, 30), dt.datetime(2026, 10, 25, 2, 0))],
            "a timestamp_ntz, b timestamp_ntz")
        rows = df.select((wall_clock_micros("b") - wall_clock_micros("a")).alias("d"),
                         hour_start("a").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.d for r in rows] == [90 * 60_000_000 - 250, 30 * 60_000_000]
    assert [r.h for r in rows] == [dt.datetime(2026, 3, 29, 1), dt.datetime(2026, 10, 25, 1)]
