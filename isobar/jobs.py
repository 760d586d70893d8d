"""Runnable jobs: one ``(spark, source_dir) -> DataFrame`` function per job.

``source_dir`` is a folder holding the feeds as Parquet tables named
daily_forecasts, hourly_forecasts and three_hourly_forecasts. Report jobs run
over the star built from that folder: the first report builds and publishes it
(a full refresh) under the shared checkpoint folder, and later reports, also of
other applications, read the published tables, as a dashboard reads the
warehouse after the nightly load. The star is rebuilt when the feed files
change.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import streaming
from isobar.plans import approx, clusters, forecasts, planning, quality, reports, skill, spatial, three_hourly as th
from isobar.plans.current_reports import CurrentReports
from isobar.plans.dashboard import publish_dashboard
from isobar.plans.incremental import IncrementalStar, issue_month_batches
from isobar.plans import star as star_plans
from isobar.plans.star import Star, flatten_star
from isobar.session import lasting_path, scratch_path
from isobar.sources.feeds import feed_files, feed_path, publish_staging, read_feed, read_raw, stage
from isobar.sources.store import TableStore

# Caller-given parameters of the parameterised reports, as run by these jobs.
LEAD_TIME_EXPECTED_HOURS = 72
HEATING_BUDGET = 1_000_000.0


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "daily")


def hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "hourly")


def three_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "three_hourly")


def _fingerprint(spark: SparkSession, source_dir: str, feeds: tuple[str, ...] = ("daily", "hourly")) -> str:
    """A digest of the names, sizes and times of the feed files, to notice changed input."""
    files = [f"{feed} {path.rsplit('/', 1)[-1]} {state}" for feed in feeds for path, state in feed_files(spark, source_dir, feed).items()]
    return hashlib.sha1("\n".join(sorted(files)).encode("utf-8")).hexdigest()


def _kept(spark: SparkSession, purpose: str, source_dir: str, *feeds: str) -> str:
    """Where a job that works in steps keeps what it has done for this state of the feeds.

    A job that was stopped goes on there when it is called again, also by another application. Changed feed files
    lead to a new place, so that nothing stale is mixed in.
    """
    return lasting_path(spark, purpose, f"{source_dir.rstrip('/')} {_fingerprint(spark, source_dir, feeds)}")


def star_store(spark: SparkSession, source_dir: str, place: str | None = None) -> TableStore:
    """The store holding stars built from ``source_dir``, by default one that outlives the application."""
    return TableStore(spark, place or lasting_path(spark, "star", source_dir))


def refresh_star(spark: SparkSession, source_dir: str, place: str | None = None) -> Star:
    """Full refresh of the star from the feeds of ``source_dir``; returns the published star."""
    feeds = _fingerprint(spark, source_dir)  # before the build: a feed that changes meanwhile makes it stale
    return star_plans.build_star(spark, daily(spark, source_dir), hourly(spark, source_dir),
                                 star_store(spark, source_dir, place), feeds=feeds)


def current_star(spark: SparkSession, source_dir: str, place: str | None = None) -> Star:
    """The stored star for ``source_dir``, built if there is none or the feeds have changed since."""
    stored = star_plans.stored_star(star_store(spark, source_dir, place), _fingerprint(spark, source_dir))
    return stored or refresh_star(spark, source_dir, place)


def shared_star(spark, source_dir, place=None):
    """Keep the star at ``place`` for other applications, and list what their SQL finds there.

    Any application calls ``isobar.plans.star.open_star(spark, place)`` to have the five tables and both wind functions
    by name. The star is loaded again only when a feed has changed.
    """
    store = star_store(spark, source_dir, place)
    current_star(spark, source_dir, place)
    return star_plans.offered_by_star(spark, store.root)


# -- staging and newest forecasts ------------------------------------------------

def _staging_table(spark, staged: DataFrame, name: str) -> DataFrame:
    return publish_staging(staged, TableStore(spark, scratch_path(spark, name)), name)


def stage_daily_feed(spark, source_dir):
    """Stage the daily feed and write it as the staging_daily_weather table."""
    return _staging_table(spark, daily(spark, source_dir), "staging_daily_weather")


def stage_hourly_feed(spark, source_dir):
    """Stage the hourly feed and write it as the staging_hourly_weather table."""
    return _staging_table(spark, hourly(spark, source_dir), "staging_hourly_weather")


def stage_three_hourly_feed(spark, source_dir):
    """Stage the three-hourly feed and write it as the staging_three_hourly_weather table."""
    return _staging_table(spark, three_hourly(spark, source_dir), "staging_three_hourly_weather")


def latest_daily_forecasts(spark, source_dir):
    """Newest issue of the daily feed per sector and validity date."""
    return forecasts.latest_daily(daily(spark, source_dir))


def latest_hourly_forecasts(spark, source_dir):
    """Newest issue of the hourly feed per sector and validity hour."""
    return forecasts.latest_hourly(hourly(spark, source_dir))


def latest_three_hourly_forecasts(spark, source_dir):
    """Newest issue of the three-hourly feed per sector and step."""
    return forecasts.latest_three_hourly(three_hourly(spark, source_dir))


def daily_avg_temperature(spark, source_dir):
    """Mean of the newest hourly temperatures per sector and day, two places."""
    return forecasts.daily_avg_temperature(hourly(spark, source_dir))


def daily_with_previous_avg(spark, source_dir):
    """Newest daily forecasts with hourly mean, previous row's mean and the change."""
    needed = daily(spark, source_dir).select("pc_sect", "validity_date", "issued_at")
    return forecasts.daily_with_previous_avg(needed, hourly(spark, source_dir)) \
        .select("pc_sect", "validity_date", "issued_at", "daily_avg", "prev_avg", "delta")


def wind_classification(spark, source_dir):
    """Compass sector and speed band of each newest daily forecast's winds."""
    return forecasts.wind_classification(daily(spark, source_dir))


def sector_coordinates(spark, source_dir):
    """Coordinates of each distinct (sector, point text) of the daily feed."""
    return forecasts.sector_coordinates(daily(spark, source_dir))


# -- the star --------------------------------------------------------------------

def build_star(spark, source_dir):
    """Full refresh, returning the fact rows with their dimension members."""
    return flatten_star(refresh_star(spark, source_dir))


def _dimension(spark, source_dir, name):
    """One dimension built from the daily feed alone, written and read back; its keys are those of the star."""
    built = star_plans.DIMENSION_BUILDERS[name](daily(spark, source_dir))
    return publish_staging(built, TableStore(spark, scratch_path(spark, name)), name)


def dim_location(spark, source_dir):
    """The location dimension of the daily feed."""
    return _dimension(spark, source_dir, "dim_location")


def dim_date(spark, source_dir):
    """The date dimension of the daily feed."""
    return _dimension(spark, source_dir, "dim_date")


def dim_weather_type(spark, source_dir):
    """The weather-type dimension of the daily feed."""
    return _dimension(spark, source_dir, "dim_weather_type")


def dim_wind_type(spark, source_dir):
    """The wind-type dimension of the daily feed."""
    return _dimension(spark, source_dir, "dim_wind_type")


def fact_weather_forecast(spark, source_dir):
    """The fact table of the newest star."""
    return current_star(spark, source_dir).fact


# -- reports ---------------------------------------------------------------------

def _report(fn, **params):
    def job(spark, source_dir):
        return fn(current_star(spark, source_dir), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


forecast_lead_time = _report(reports.forecast_lead_time)
outdoor_work_days = _report(reports.outdoor_work_days)
weather_volatility = _report(reports.weather_volatility)
fog_risk = _report(reports.fog_risk)
temperature_amplitude = _report(reports.temperature_amplitude)
visibility_by_region = _report(reports.visibility_by_region)
chill_factor = _report(reports.chill_factor)
temperature_shocks = _report(reports.temperature_shocks)
day_night_instability = _report(reports.day_night_instability)
heating_degree_days = _report(reports.heating_degree_days)
mean_heating_deficit = _report(reports.mean_heating_deficit)
load_audit = _report(reports.load_audit)
delta_series = _report(reports.delta_series)
fact_preview = _report(reports.fact_preview)
wind_risk = _report(reports.wind_risk)
night_visibility_zones = _report(reports.night_visibility_zones)
lead_time_alerts = _report(reports.lead_time_alerts, expected_hours=LEAD_TIME_EXPECTED_HOURS)
freeze_thaw_days = _report(reports.freeze_thaw_days)
heating_budget_shares = _report(reports.heating_budget_shares, budget=HEATING_BUDGET)
monthly_climate_summary = _report(reports.monthly_climate_summary)
wind_rose = _report(reports.wind_rose)
weather_type_frequency = _report(reports.weather_type_frequency)
daily_extremes = _report(reports.daily_extremes)
top_shock_sectors = _report(reports.top_shock_sectors)
outdoor_work_calendar = _report(reports.outdoor_work_calendar)
fog_nights_by_sector_month = _report(reports.fog_nights_by_sector_month)
season_summary = _report(reports.season_summary)
lead_time_histogram = _report(reports.lead_time_histogram)
frost_spells = _report(reports.frost_spells)


def dimension_conflicts(spark, source_dir):
    """Natural keys of the daily feed with several dimension members; no fact is built for it."""
    return reports.dimension_conflicts(Star(
        dim_location=dim_location(spark, source_dir), dim_weather_type=dim_weather_type(spark, source_dir),
        dim_date=None, dim_wind_type=None, fact_weather_forecast=None))


# -- feed checks -------------------------------------------------------------------

def quarantine_bad_rows(spark, source_dir):
    """Daily feed rows that cannot enter the star cleanly, one row per failed check.

    They are written to one table and the rows that fail no check to another beside it.
    """
    folder = scratch_path(spark, "quarantine")
    quality.split_quarantine(daily(spark, source_dir), f"{folder}/quarantined", f"{folder}/clean")
    return spark.read.parquet(f"{folder}/quarantined")


def feed_freshness(spark, source_dir):
    """Per feed and sector: newest issue, distinct issues, validity range and rows."""
    return quality.feed_freshness(daily(spark, source_dir), hourly(spark, source_dir),
                                  three_hourly(spark, source_dir))


def forecast_revision_spread(spark, source_dir):
    """How far each sector-date's day maximum moved across its issues."""
    return quality.forecast_revision_spread(daily(spark, source_dir))


def forecast_revision_history(spark, source_dir, place=None):
    """Keep the revision history of the daily feed at ``place`` and return it; a later call merges only the feed's new files."""
    store = TableStore(spark, place or lasting_path(spark, "revision-history", source_dir))
    return quality.publish_revision_history(store, feed_files(spark, source_dir, "daily"),
                                            lambda paths: stage(read_raw(spark, paths), "daily"))


def issue_time_ties(spark, source_dir):
    """Sector-dates whose newest issue time is shared by differing rows."""
    return quality.issue_time_ties(daily(spark, source_dir))


def hourly_coverage_gaps(spark, source_dir):
    """Newest daily forecasts with no hourly data for their exact sector and date."""
    return quality.hourly_coverage_gaps(daily(spark, source_dir), hourly(spark, source_dir))


def feed_temperature_agreement(spark, source_dir):
    """Newest day maximum against the largest newest hourly temperature of the day."""
    return quality.feed_temperature_agreement(daily(spark, source_dir), hourly(spark, source_dir))


def star_integrity_check(spark, source_dir):
    """The integrity counts of the current star; fails when any check finds offending rows."""
    star = current_star(spark, source_dir)
    quality.assert_star_integrity(star)
    return quality.star_integrity_check(star)


def stale_forecast_periods(spark, source_dir):
    """Periods of 48 hours or more in which a sector got no new issue from a feed."""
    return quality.stale_forecast_periods({name: read(spark, source_dir) for name, read in
                                           (("daily", daily), ("hourly", hourly), ("three_hourly", three_hourly))})


def forecast_convergence(spark, source_dir):
    """Per lead day, the gap between each daily issue and the final issue."""
    return skill.forecast_convergence(daily(spark, source_dir))


def hourly_forecast_convergence(spark, source_dir):
    """Per lead day, the gap between each hourly issue's temperature and the final issue."""
    return skill.hourly_forecast_convergence(hourly(spark, source_dir))


# -- planning ahead ------------------------------------------------------------------

def warning_reliability(spark, source_dir):
    """How often fog, wind and freeze-thaw warnings known days ahead were confirmed, withdrawn or missing."""
    return planning.warning_reliability(daily(spark, source_dir))


def open_ground_season(spark, source_dir):
    """Per sector and year, the season between the last spring and the first autumn frost."""
    return planning.open_ground_season(daily(spark, source_dir))


def neighbour_sector_correlation(spark, source_dir):
    """How closely each sector's day-to-day temperature changes follow those of its five nearest sectors."""
    return spatial.neighbour_sector_correlation(daily(spark, source_dir))


# -- approximate statistics ----------------------------------------------------------

def approx_sectors_per_day(spark, source_dir):
    """Approximate distinct sectors per validity date (HyperLogLog++)."""
    return approx.approx_sectors_per_day(daily(spark, source_dir))


def approx_lead_time_quantiles(spark, source_dir):
    """Approximate median, 90th and 99th percentile of hourly lead times."""
    return approx.approx_lead_time_quantiles(hourly(spark, source_dir))


def approx_temperature_quantiles_by_sector(spark, source_dir):
    """Approximate 10th, 50th and 90th percentile of newest hourly temperatures per sector."""
    return approx.approx_temperature_quantiles_by_sector(hourly(spark, source_dir))


def heavy_hitter_sectors(spark, source_dir):
    """Sectors carrying at least one percent of the hourly feed's rows."""
    return approx.heavy_hitter_sectors(hourly(spark, source_dir))


# -- three-hourly feed ---------------------------------------------------------------

def three_hourly_daily_summary(spark, source_dir):
    """Daily summary per sector of the newest three-hourly steps."""
    return th.three_hourly_daily_summary(three_hourly(spark, source_dir))


def three_hourly_wind_profile(spark, source_dir):
    """Newest three-hourly steps per sector and day by compass sector and speed band."""
    return th.three_hourly_wind_profile(three_hourly(spark, source_dir))


def three_hourly_hourly_agreement(spark, source_dir):
    """Per sector, the temperature gap between the three-hourly and hourly feeds."""
    return th.three_hourly_hourly_agreement(three_hourly(spark, source_dir), hourly(spark, source_dir))


# -- clusters, dashboard, incremental loads --------------------------------------------

def sector_weather_clusters(spark, source_dir):
    """k-means clusters of postcodes by their forecast climate."""
    return clusters.sector_weather_clusters(current_star(spark, source_dir))


def dashboard_refresh(spark, source_dir):
    """Publish the ten dashboard reports over the current star; lists what was published."""
    store = TableStore(spark, scratch_path(spark, "dashboard"))
    return publish_dashboard(current_star(spark, source_dir), store)


def incremental_star_refresh(spark, source_dir):
    """Replay the feeds in batches by issue year through the incremental merge."""
    target = IncrementalStar(spark, _kept(spark, "incremental-star", source_dir, "daily", "hourly"))
    for batch_id, d, h in issue_month_batches(daily(spark, source_dir), hourly(spark, source_dir)):
        target.apply(batch_id, d, h)
    return flatten_star(target.star())


def incremental_report_refresh(spark, source_dir):
    """Volatility and day-night reports kept current while the feeds arrive in batches by issue year."""
    current = CurrentReports(spark, _kept(spark, "current-reports", source_dir, "daily", "hourly"))
    for batch_id, d, h in issue_month_batches(daily(spark, source_dir), hourly(spark, source_dir)):
        current.apply(batch_id, d, h)
    return current.reports()


def late_delivery_merge(spark, source_dir, start=dt.datetime(2026, 6, 24), end=dt.datetime(2026, 7, 1)):
    """Merge the rows issued from ``start`` to before ``end`` into the star of all other rows; lists what changed.

    The fact is stored by month, and only months with a changed forecast, mean or change are written again.
    """
    late = F.coalesce((F.col("issued_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("issued_at") < F.lit(end).cast("timestamp_ntz")), F.lit(False))
    d, h = daily(spark, source_dir), hourly(spark, source_dir)
    target = IncrementalStar(spark, scratch_path(spark, "late-delivery"), keep_stored_ties=True)
    target.apply("stored", d.where(~late), h.where(~late))
    target.apply("late", d.where(late), h.where(late))
    return target.changes()


# -- streaming -------------------------------------------------------------------------

def streaming_latest_daily(spark, source_dir):
    """Newest daily forecasts kept current by a stream over the daily feed."""
    log = streaming.maintain_latest_daily(spark, feed_path(source_dir, "daily"),
                                          _kept(spark, "stream-latest-daily", source_dir, "daily"))
    return log.current()


def streaming_latest_hourly(spark, source_dir):
    """Newest hourly forecasts kept current by a stream over the hourly feed."""
    log = streaming.maintain_latest_hourly(spark, feed_path(source_dir, "hourly"),
                                           _kept(spark, "stream-latest-hourly", source_dir, "hourly"))
    return log.current()


def streaming_daily_avg_temperature(spark, source_dir):
    """Daily means of the newest hours kept current by a stream."""
    log = streaming.maintain_daily_avg_temperature(spark, feed_path(source_dir, "hourly"),
                                                   _kept(spark, "stream-daily-avg", source_dir, "hourly"))
    return log.current()


def streaming_fog_alerts(spark, source_dir):
    """Fog alerts kept current as daily issues stream in."""
    log = streaming.maintain_fog_alerts(spark, feed_path(source_dir, "daily"),
                                        _kept(spark, "stream-fog", source_dir, "daily"))
    return streaming.current_fog_alerts(log)


def feed_arrival_counts(spark, source_dir):
    """Rows and sectors per issue hour of the hourly feed, counted as it streams in."""
    log = streaming.maintain_arrival_counts(spark, feed_path(source_dir, "hourly"),
                                            _kept(spark, "stream-arrivals", source_dir, "hourly"))
    return streaming.arrival_counts(log)


def streaming_lead_time_monitor(spark, source_dir):
    """Lead-time statistics per issue day of the daily feed, as it streams in."""
    log = streaming.maintain_lead_time_monitor(spark, feed_path(source_dir, "daily"),
                                               _kept(spark, "stream-lead", source_dir, "daily"))
    return log.current()


def streaming_star_refresh(spark, source_dir):
    """The star kept current by merging micro-batches of both feeds."""
    target = streaming.maintain_star(spark, feed_path(source_dir, "daily"),
                                     feed_path(source_dir, "hourly"),
                                     _kept(spark, "stream-star", source_dir, "daily", "hourly"))
    return flatten_star(target.star())
