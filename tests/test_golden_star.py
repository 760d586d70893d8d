"""The hand-worked feed through the full refresh, the dimensions and every report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from isobar.plans import reports
from isobar.plans.star import flatten_star
from isobar.sources.feeds import stage_daily
from tests.golden import daily_dicts, frames, hourly_dicts, star_from

D = Decimal


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return star_from(spark, str(tmp_path_factory.mktemp("golden")))


def by_date(rows, idx=1):
    return sorted(rows, key=lambda r: r[idx])


def test_dimensions(star):
    loc = star.dim_location.orderBy("location_key").collect()
    assert [(r.location_key, r.postcode, r.longitude, r.latitude) for r in loc] == [
        (1, "A", -2.1, 57.1), (2, "B", -0.1, 51.5)]
    wt = star.dim_weather_type.orderBy("weather_type_key").collect()
    assert [(r.weather_type_code, r.weather_description) for r in wt] == [
        (1, "Clear"), (3, "Partly Cloudy"), (6, "Fog"), (12, "Rain"), (13, "Snow"), (None, None)]
    dates = star.dim_date.orderBy("date_key").collect()
    assert [(r.date_key, r.season, r.quarter, r.week_day) for r in dates] == [
        (20240228, "Winter", 1, None), (20240229, "Winter", 1, None), (20240302, "Spring", 1, None),
        (20240303, "Spring", 1, None), (20240304, "Spring", 1, None)]
    wind = star.dim_wind_type.orderBy("wind_type_key").collect()
    assert [(r.wind_direction, r.wind_speed_category) for r in wind] == [
        ("E", "Light"), ("N", "Light"), ("NE", "Gale"), ("NE", "Light"), ("S", "Gale"),
        ("S", "Moderate"), ("SE", "Moderate"), ("SW", "Strong"), ("Unknown", "Gale"), ("W", "Strong")]


def test_fact_rows(star):
    rows = flatten_star(star).orderBy("postcode", "date").collect()
    got = [(r.postcode, r.date.isoformat(), r.avg_temperature_day, r.past_day_temperature_delta,
            r.weather_description_midday, r.weather_description_midnight,
            f"{r.wind_label_midday} {r.wind_band_midday}", f"{r.wind_label_midnight} {r.wind_band_midnight}",
            r.wind_direction_midday, r.wind_direction_midnight) for r in rows]
    assert got == [
        ("A", "2024-02-28", D("1.01"), D("0.00"), "Clear", "Fog", "N Light", "N Light", D(0), D(338)),
        ("A", "2024-02-29", D("4.51"), D("3.50"), "Partly Cloudy", "Partly Cloudy", "NE Light",
         "E Light", D(23), D(90)),
        ("A", "2024-03-02", D("-2.00"), D("6.51"), "Clear", "Clear", "S Gale", "S Moderate",
         D(180), D(180)),
        ("A", "2024-03-03", None, None, "Rain", "Fog", "W Strong", "W Strong", D(270), D(270)),
        ("A", "2024-03-04", D("6.00"), D("0.00"), "Partly Cloudy", "Rain", "N Light", "NE Gale",
         D(360), D(45)),
        ("B", "2024-02-28", D("5.00"), D("0.00"), "Rain", None, "Unknown Gale", "SE Moderate",
         None, D(135)),
    ]
    ids = [r.id for r in star.fact.collect()]
    assert len(set(ids)) == len(ids) == 6


def test_dashboard_reports(star):
    lead = reports.forecast_lead_time(star).collect()
    assert [r.forecast_lead_time_hours for r in lead] == [134, 110, 86, 38, 14, -10]

    outdoor = reports.outdoor_work_days(star).collect()
    assert [(r.postcode, r.date.isoformat()) for r in outdoor] == [("A", "2024-02-28"), ("A", "2024-03-04")]

    vol = reports.weather_volatility(star).collect()
    assert [tuple(r) for r in vol] == [("A", D("2.50"), 3, D("6.51"))]

    fog = {(r.postcode, r.date.isoformat()): r.fog_probability_pct for r in reports.fog_risk(star).collect()}
    assert fog == {("A", "2024-02-28"): 2, ("A", "2024-02-29"): 1, ("A", "2024-03-03"): 1,
                   ("B", "2024-02-28"): 1}

    amp = by_date([(r.postcode, r.date, r.temp_amplitude)
                   for r in reports.temperature_amplitude(star).collect()], 1)
    assert sorted(amp) == sorted([("A", dt.date(2024, 2, 28), D(8)), ("A", dt.date(2024, 2, 29), D(9)),
                                  ("A", dt.date(2024, 3, 2), D(8)), ("A", dt.date(2024, 3, 3), D(13)),
                                  ("A", dt.date(2024, 3, 4), D(6)), ("B", dt.date(2024, 2, 28), None)])

    vis = reports.visibility_by_region(star).collect()
    assert [int(r.avg_visibility_meters) for r in vis] == [12000, 8000, 15000, 10000, 20000, 30000]

    chill = reports.chill_factor(star).collect()
    assert [r.daily_chill_factor for r in chill] == [D("2.0"), D("0.5"), D("1.0"), D("3.0"), D("0.0")]

    shocks = reports.temperature_shocks(star).collect()
    assert [(r.postcode, r.date_x, r.past_day_temperature_delta) for r in shocks] == [
        ("A", dt.datetime(2024, 3, 2), D("6.51"))]

    inst = reports.day_night_instability(star).collect()
    assert [(r.daily_instability_index, r.main_day_weather) for r in inst] == [
        (2.0, "Clear"), (1.0, "Partly Cloudy"), (1.0, "Clear"), (2.0, "Rain"), (2.0, "Partly Cloudy")]

    hdd = reports.heating_degree_days(star).collect()
    assert [r.heating_degree_days for r in hdd[:3]] == [D(11), D(8), D(6)]
    assert sorted(r.heating_degree_days for r in hdd) == sorted([D(8), D(0), D(0), D(6), D(11), D(0)])


def test_small_reports(star):
    assert reports.mean_heating_deficit(star).collect()[0].avg_hdd == pytest.approx(4.6)
    assert tuple(reports.load_audit(star).collect()[0]) == (6, 2)
    series = reports.delta_series(star).collect()
    assert [(r.postcode, r.date.isoformat()) for r in series] == [
        ("A", "2024-02-28"), ("A", "2024-02-29"), ("A", "2024-03-02"), ("A", "2024-03-03"),
        ("A", "2024-03-04"), ("B", "2024-02-28")]
    assert reports.fact_preview(star).count() == 6


def test_readme_reports(star):
    risk = {(r.postcode, r.date.isoformat()) for r in reports.wind_risk(star).collect()}
    assert risk == {("A", "2024-03-02"), ("A", "2024-03-03"), ("A", "2024-03-04"), ("B", "2024-02-28")}
    zones = {r.postcode: (r.low_nights, int(r.min_visibility), r.last_date.isoformat())
             for r in reports.night_visibility_zones(star).collect()}
    assert zones == {"A": (3, 499, "2024-03-03"), "B": (1, 200, "2024-02-28")}
    alerts = reports.lead_time_alerts(star, expected_hours=86).collect()
    assert [r.forecast_lead_time_hours for r in alerts] == [134, 110]
    thaw = {(r.postcode, r.date.isoformat()) for r in reports.freeze_thaw_days(star).collect()}
    assert thaw == {("A", "2024-03-03")}
    shares = {r.postcode: r.share for r in reports.heating_budget_shares(star, budget=250).collect()}
    assert shares["A"] == pytest.approx(250.0) and shares["B"] == 0.0
    spells = [(r.postcode, r.start_date.isoformat(), r.nights) for r in reports.frost_spells(star).collect()]
    assert spells == [("A", "2024-03-03", 1)]
    top = reports.top_shock_sectors(star).collect()
    assert [(r.rank, r.postcode, r.shocks) for r in top] == [(1, "A", 1)]


def test_empty_hourly_feed(spark, scratch):
    star = star_from(spark, scratch, hourly=[])
    rows = star.fact.collect()
    assert len(rows) == 6
    assert all(r.avg_temperature_day is None and r.past_day_temperature_delta is None for r in rows)


def test_empty_daily_feed(spark, scratch):
    star = star_from(spark, scratch, daily=[])
    for name in ("dim_location", "dim_weather_type", "dim_date", "dim_wind_type", "fact_weather_forecast"):
        assert star.table(name).count() == 0
    assert tuple(reports.load_audit(star).collect()[0]) == (0, 0)
    assert reports.mean_heating_deficit(star).collect()[0].avg_hdd is None


def _variant(**change):
    rows = daily_dicts()
    for idx, fields in change.items():
        rows[int(idx[1:])].update(fields)
    return rows


def test_moved_point_multiplies_rows(spark, scratch):
    star = star_from(spark, scratch, daily=_variant(r0={"point": "POINT(-2.2 57.1)"}))
    assert star.dim_location.count() == 3
    assert star.fact.count() == 11


def test_relabelled_code_multiplies_rows(spark, scratch):
    star = star_from(spark, scratch, daily=_variant(r6={"significant_weather_type_day": "Showers"}))
    assert star.fact.count() == 9


def test_null_sector_drops_from_fact(spark, scratch):
    star = star_from(spark, scratch, daily=_variant(r6={"pc_sect": None}))
    assert star.fact.count() == 5
    assert star.dim_location.filter(F.col("postcode").isNull()).count() == 1


def test_null_issue_time_wins(spark, scratch):
    star = star_from(spark, scratch, daily=_variant(r0={"issued_at": None}))
    row = flatten_star(star).filter((F.col("postcode") == "A")
                                    & (F.col("date") == dt.date(2024, 2, 28))).collect()
    assert [r.max_temperature_day for r in row] == [D(1)]


def test_case_sensitive_outdoor_pattern(spark, scratch):
    rows = daily_dicts()
    for r in rows:
        for side in ("day", "night"):
            if r[f"significant_weather_type_{side}"] == "Partly Cloudy":
                r[f"significant_weather_type_{side}"] = "Partly cloudy"
    star = star_from(spark, scratch, daily=rows)
    assert [r.date.isoformat() for r in reports.outdoor_work_days(star).collect()] == ["2024-02-28"]


def test_mode_tie_takes_lowest(spark, scratch):
    star = star_from(spark, scratch, daily=_variant(
        r6={"significant_weather_night": 12, "significant_weather_type_night": "Rain"}))
    first = reports.day_night_instability(star).collect()[0]
    assert (first.daily_instability_index, first.main_day_weather) == (1.5, "Clear")


def test_overflow_fails_the_load(spark, scratch):
    # The provider's column is wider than the declared decimal(6,2); staging must refuse 10000.
    daily, _ = frames(spark)
    wide = daily.withColumn("max_temperature_day", F.col("max_temperature_day").cast("decimal(8,2)"))
    too_hot = wide.withColumn("max_temperature_day",
                              F.when(F.col("pc_sect") == "B", F.lit(D("10000.00")).cast("decimal(8,2)"))
                               .otherwise(F.col("max_temperature_day")))
    with pytest.raises(Exception, match="does not fit"):
        stage_daily(too_hot).collect()
    assert stage_daily(wide).schema["max_temperature_day"].dataType.simpleString() == "decimal(6,2)"
    assert stage_daily(wide).count() == len(daily_dicts())


def test_input_order_does_not_matter(spark, tmp_path_factory):
    forward = star_from(spark, str(tmp_path_factory.mktemp("fwd")))
    backward = star_from(spark, str(tmp_path_factory.mktemp("bwd")),
                         daily=list(reversed(daily_dicts())), hourly=list(reversed(hourly_dicts())))
    assert sorted(map(tuple, flatten_star(forward).collect()), key=str) == \
        sorted(map(tuple, flatten_star(backward).collect()), key=str)


def test_second_refresh_gives_the_same_tables(spark, tmp_path_factory):
    first = star_from(spark, str(tmp_path_factory.mktemp("again")))
    root = str(tmp_path_factory.mktemp("again2"))
    second = star_from(spark, root)
    for name in ("dim_location", "dim_weather_type", "dim_date", "dim_wind_type", "fact_weather_forecast"):
        assert sorted(map(tuple, first.table(name).collect()), key=str) == \
            sorted(map(tuple, second.table(name).collect()), key=str), name


def test_older_issue_with_same_labels_changes_nothing(spark, tmp_path_factory):
    base = star_from(spark, str(tmp_path_factory.mktemp("base")))
    rows = daily_dicts()
    stale = dict(rows[1], issued_at=dt.datetime(2024, 2, 1, 0, 0), max_temperature_day=D("-30"))
    more = star_from(spark, str(tmp_path_factory.mktemp("more")), daily=rows + [stale])
    assert sorted(map(tuple, flatten_star(base).collect()), key=str) == \
        sorted(map(tuple, flatten_star(more).collect()), key=str)
