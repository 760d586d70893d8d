"""Jobs called the way users call them: with a session and a folder of feeds."""

from __future__ import annotations

from isobar import jobs
from isobar.plans import quality

DIMENSIONS = ("dim_location", "dim_date", "dim_weather_type", "dim_wind_type")


def same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_dimensions_need_only_the_daily_feed(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{folder}/daily_forecasts.parquet").write.parquet(f"{scratch}/daily_forecasts.parquet")
    star = jobs.current_star(spark, folder)
    for name in DIMENSIONS:
        assert same_rows(getattr(jobs, name)(spark, scratch), star.table(name)), name
    assert jobs.dimension_conflicts(spark, scratch).columns == ["kind", "natural_key", "members"]


def test_quarantine_returns_what_it_wrote(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert same_rows(jobs.quarantine_bad_rows(spark, folder), quality.quarantine_bad_rows(jobs.daily(spark, folder)))


def test_star_is_open_to_sql(spark, data_dir):
    star = jobs.current_star(spark, f"{data_dir}/sf0.001")
    star.create_views(spark)
    rows = spark.sql("""
        SELECT l.postcode, get_wind_category(f.wind_speed_midday) AS band
        FROM fact_weather_forecast f JOIN dim_location l ON f.dim_location_key = l.location_key""")
    assert rows.count() == star.fact.count()
    assert rows.where("band IS NULL").isEmpty()
