"""Summaries, rounding, strict staging and publication against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import jobs
from isobar.plans import quality, reports
from isobar.plans.star import flatten_star
from isobar.schemas import conform
from isobar.sources.store import MARKER, TableStore
from tests.golden import daily_dicts, frames, hourly_dicts, star_from


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return star_from(spark, str(tmp_path_factory.mktemp("summaries")))


def rows(df) -> set:
    return {tuple(float(v) if isinstance(v, Decimal) else v if v is None or isinstance(v, (int, float)) else str(v) for v in r)
            for r in df.collect()}


def test_months_and_seasons(star):
    assert rows(reports.monthly_climate_summary(star)) == {
        ("A", 2024, 2, 2, 14, 5.5, 8, 2), ("A", 2024, 3, 3, 13, 4, 17, 1), ("B", 2024, 2, 1, None, 3, 0, 1)}
    assert rows(reports.season_summary(star)) == {
        ("A", "Winter", 2, 8.5, 2.76), ("A", "Spring", 3, 9, 2), ("B", "Winter", 1, None, 5)}
    assert rows(reports.fog_nights_by_sector_month(star)) == {
        ("A", 2024, 2, 1, 1, 499), ("A", 2024, 3, 0, 1, 999), ("B", 2024, 2, 0, 1, 200)}
    assert rows(reports.outdoor_work_calendar(star)) == {("A", 2024, 2, 1, 1), ("A", 2024, 3, 1, 1)}


def test_frequencies(star):
    assert rows(reports.weather_type_frequency(star)) == {
        ("2024-02-28", "Clear", 1, 0.5), ("2024-02-28", "Rain", 1, 0.5), ("2024-02-29", "Partly Cloudy", 1, 1),
        ("2024-03-02", "Clear", 1, 1), ("2024-03-03", "Rain", 1, 1), ("2024-03-04", "Partly Cloudy", 1, 1)}
    assert {r[0]: r[1] for r in rows(reports.lead_time_histogram(star))} == {-1: 1, 0: 1, 1: 1, 3: 1, 4: 1, 5: 1}
    assert {r for r in rows(reports.wind_rose(star)) if r[0] == "midnight"} == {
        ("midnight", "N", "Light", 1), ("midnight", "E", "Light", 1), ("midnight", "S", "Moderate", 1),
        ("midnight", "W", "Strong", 1), ("midnight", "NE", "Gale", 1), ("midnight", "SE", "Moderate", 1)}


def test_extremes(star):
    got = {r for r in rows(reports.daily_extremes(star)) if r[0] in ("2024-02-28", "2024-03-04")}
    assert got == {("2024-02-28", "warmest", "A", 10), ("2024-02-28", "coldest", "A", 2),
                   ("2024-03-04", "warmest", "A", 7), ("2024-03-04", "coldest", "A", 1)}


def test_means_are_rounded_once(spark):
    """One gap of 0.04 among 30,000 of 0.05 pulls the mean to just under 0.05."""
    gaps = spark.range(30_001).select(F.when(F.col("id") == 0, F.lit(0.04)).otherwise(F.lit(0.05)).cast("decimal(7,2)").alias("x"))
    mean = lambda places, df: df.agg(reports.mean_of_hundredths(F.col("x"), places, T.DecimalType(6, places))).first()[0]
    assert mean(1, gaps) == 0 and mean(2, gaps) == Decimal("0.05")
    assert mean(1, gaps.where("id > 0")) == Decimal("0.1") and mean(1, gaps.where("id > 0").select((-F.col("x")).alias("x"))) == Decimal("-0.1")
    assert mean(1, gaps.limit(0)) is None


@pytest.mark.parametrize("value, kind", [("3.7D", "int"), ("4.256", "decimal(6,2)"), ("timestamp_ntz'2024-01-01 06:00:00'", "date")])
def test_values_that_do_not_fit_fail(spark, value, kind):
    frame = spark.range(1).select(F.expr(value).alias("x"))
    with pytest.raises(Exception, match="does not fit"):
        conform(frame, T.StructType.fromDDL(f"x {kind}")).collect()


def test_equal_values_fit(spark):
    frame = spark.range(1).select(F.expr("4.250").alias("x"), F.expr("timestamp_ntz'2024-01-01 00:00:00'").alias("y"), F.lit(3.0).alias("z"))
    assert conform(frame, T.StructType.fromDDL("x decimal(6,2), y date, z int")).first().x == Decimal("4.25")


@pytest.mark.parametrize("content", [b"", b'{"applied": [1'])
def test_incomplete_marker_counts_as_none(spark, scratch, content):
    store = TableStore(spark, scratch)
    first, second = store.new_version() + "a", store.new_version() + "b"
    for version in (first, second):
        store.write(version, "t", spark.range(3))
    store.commit(first, {"applied": [1]})
    with open(f"{scratch}/{second}/{MARKER}", "wb") as marker:
        marker.write(content)
    assert store.latest_version() == first and store.meta(first) == {"applied": [1]}
    store = TableStore(spark, scratch)
    assert store.read("t").count() == 3


def test_conflicting_members_are_listed(spark, scratch):
    daily = daily_dicts()
    daily[2] = {**daily[2], "significant_weather_type_day": "Partly cloudy"}
    conflicts = reports.dimension_conflicts(star_from(spark, scratch, daily))
    assert conflicts.count() == 1 and "3" in str(conflicts.first())


def test_coverage_gaps(spark):
    daily, hourly = frames(spark)
    assert rows(quality.hourly_coverage_gaps(daily, hourly)) == {("A", "2024-03-03", 0)}
    lower = [{**r, "pc_sect": " a"} if str(r["validity_date_and_time"]).startswith("2024-03-04") else r for r in hourly_dicts()]
    assert ("A", "2024-03-04", 1) in rows(quality.hourly_coverage_gaps(*frames(spark, hourly=lower)))


def test_merges_end_where_a_full_refresh_does(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = jobs.build_star(spark, folder)
    got = jobs.incremental_star_refresh(spark, folder)
    assert got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert flatten_star(jobs.current_star(spark, folder)).count() == want.count()


