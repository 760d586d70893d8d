"""Reports put together from monthly figures equal the reports over a full refresh, after every batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans import reports
from isobar.plans.current_reports import CurrentReports
from isobar.plans.star import build_star
from isobar.sources.store import TableStore
from tests.golden import frames


def _full(star):
    """Both reports over the whole star; the commonest weather is given as all that are equally common."""
    found = {("weather_volatility", r.postcode): (None if r.avg_instability_index is None else float(r.avg_instability_index),
                                                  r.unique_weather_types_seen, r.peak_temperature_swing)
             for r in reports.weather_volatility(star).collect()}
    for r in reports.day_night_instability(star).collect():
        found["day_night_instability", str(r.date)] = (r.daily_instability_index, None, None, r.main_day_weather)
    return found


def _current(current):
    rows = current.reports().collect() if isinstance(current, CurrentReports) else current.collect()
    found = {(r.report, r.item): (r.instability_index, r.weather_types, r.peak_swing) + ((r.main_weather,) if r.report != "weather_volatility" else ())
             for r in rows}
    assert len(found) == len(rows)
    return found


def _later(df, days):
    return df.withColumn("issued_at", F.col("issued_at") + F.expr(f"INTERVAL {days} DAYS"))


def test_replaced_forecasts_leave_the_reports(spark, scratch, tmp_path_factory):
    daily, hourly = frames(spark)
    march = F.month("validity_date") == 3
    # The fog of 3 March and the frost of 2 March are replaced; a moved centre doubles a sector's rows.
    calmer = _later(daily.where("pc_sect = 'A' AND validity_date = DATE'2024-03-03'"), 1).withColumn("significant_weather_day", F.lit(1).cast(daily.schema["significant_weather_day"].dataType))
    warmer = _later(hourly.where("pc_sect = 'A' AND to_date(validity_date_and_time) = DATE'2024-03-02'"), 1).withColumn("screen_temperature", F.lit("4.00").cast("decimal(6,2)"))
    moved = _later(daily.where("pc_sect = 'A' AND validity_date = DATE'2024-02-29'"), 2).withColumn("point", F.lit("POINT(-2.2 57.1)"))
    batches = [(daily.where(march), hourly), (daily.where(~march), hourly.limit(0)), (calmer, warmer), (daily, hourly), (moved, hourly.limit(0))]
    current, seen_d, seen_h = CurrentReports(spark, scratch), daily.limit(0), hourly.limit(0)
    assert current.reports().isEmpty()
    peaks = []
    for i, (d, h) in enumerate(batches):
        current.apply(str(i), d, h)
        seen_d, seen_h = seen_d.union(d), seen_h.union(h)
        got = _current(current)
        assert got == _full(current.target.star()), i
        peaks.append(got.get(("weather_volatility", "A")))
    assert [p and float(p[2]) for p in peaks[1:3]] == [6.51, 3.5]
    assert got == _full(build_star(spark, seen_d, seen_h, TableStore(spark, str(tmp_path_factory.mktemp("full")))))


def test_a_stop_between_star_and_reports_is_made_good(spark, scratch):
    daily, hourly = frames(spark)
    current = CurrentReports(spark, scratch)
    current.apply("1", daily.where("pc_sect = 'A'"), hourly)
    before = _current(current)
    # The star takes the batch, and the run ends before the reports follow.
    current.target.apply("2", daily.where("pc_sect = 'B'"), hourly.limit(0))
    again = CurrentReports(spark, scratch)
    assert _current(again) == before
    again.apply("2", daily.where("pc_sect = 'B'"), hourly.limit(0))
    assert _current(again) == _full(again.target.star())
    assert again.catch_up() == set()


def test_a_batch_computes_only_its_months_again(spark, scratch):
    daily, hourly = frames(spark)
    current = CurrentReports(spark, scratch)
    current.apply("1", daily, hourly)
    current.target.apply("2", _later(daily.where("validity_date = DATE'2024-03-04'"), 1), hourly.limit(0))
    assert current.catch_up() == {202403}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_feeds_end_at_the_reports(spark, data_dir, folder, tmp_path_factory):
    source = f"{data_dir}/{folder}"
    got = _current(jobs.incremental_report_refresh(spark, source))
    want = _full(jobs.refresh_star(spark, source, str(tmp_path_factory.mktemp("full"))))
    differing = {k for k in got.keys() | want.keys() if got.get(k) != want.get(k)}
    assert got and not differing
    assert _current(jobs.incremental_report_refresh(spark, source)) == got
