"""Data-quality checks on the feeds and on a written star.

These answer the questions a warehouse team asks before trusting a load:
which rows cannot enter the star cleanly, which feeds are fresh, where the
newest issue is ambiguous, where hourly data is missing, how much forecasts
moved between issues, and whether a written star is internally consistent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import wall_clock_micros
from isobar.functions.geo import sector_code, valid_point
from isobar.operators.latest import newest_rows_tied
from isobar.plans.forecasts import latest_daily, latest_hourly
from isobar.plans.star import Star
from isobar.sources.store import TableStore

D72 = T.DecimalType(7, 2)


def _issue_order(col: str = "issued_at") -> Column:
    """Issue time for ordering, a NULL issue counting as newer than any time."""
    newest = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    return F.coalesce(F.col(col), newest)


# -- quarantine ------------------------------------------------------------------

def _bearing_out_of_range(c: str) -> Column:
    return (F.col(c) < 0) | (F.col(c) > 360)


def quarantine_checks() -> list[tuple[str, Column]]:
    """(reason, condition) of every check a daily row must pass to enter the star."""
    return [
        ("null_sector", F.col("pc_sect").isNull()),
        ("null_issue", F.col("issued_at").isNull()),
        ("bad_point", F.col("point").isNull() | ~valid_point("point")),
        ("bearing_out_of_range",
         F.coalesce(_bearing_out_of_range("wind_direction_approx_local_midday"), F.lit(False))
         | F.coalesce(_bearing_out_of_range("wind_direction_approx_local_midnight"), F.lit(False))),
        ("code_without_label",
         (F.col("significant_weather_day").isNotNull() & F.col("significant_weather_type_day").isNull())
         | (F.col("significant_weather_night").isNotNull()
            & F.col("significant_weather_type_night").isNull())),
    ]


def _reasons(daily: DataFrame) -> DataFrame:
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quarantine_checks()]),
        lambda r: r.isNotNull())
    return daily.withColumn("_reasons", failed)


def quarantine_bad_rows(daily: DataFrame) -> DataFrame:
    """One row per (daily row, failed check) with the row's key and the reason."""
    return (_reasons(daily)
            .select("pc_sect", "validity_date", "issued_at", F.explode("_reasons").alias("reason")))


def clean_daily_rows(daily: DataFrame) -> DataFrame:
    """The daily rows that fail no quarantine check, unchanged."""
    return _reasons(daily).filter(F.size("_reasons") == 0).drop("_reasons")


def split_quarantine(daily: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write quarantined rows (with reasons) and clean rows to two new Parquet tables.

    Both paths must not exist yet; nothing already stored is replaced.
    """
    tagged = _reasons(daily)
    tagged.select("pc_sect", "validity_date", "issued_at", F.explode("_reasons").alias("reason")) \
          .write.mode("errorifexists").parquet(quarantine_path)
    tagged.filter(F.size("_reasons") == 0).drop("_reasons").write.mode("errorifexists") \
          .parquet(clean_path)


# -- freshness, revisions, ties --------------------------------------------------

def _freshness(df: DataFrame, feed: str, validity_day: Column) -> DataFrame:
    return df.groupBy("pc_sect").agg(
        F.max("issued_at").alias("newest_issue"),
        F.count_distinct("issued_at").alias("issues"),
        F.min(validity_day).alias("first_validity"),
        F.max(validity_day).alias("last_validity"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(feed).alias("feed"), "*")


def feed_freshness(daily: DataFrame, hourly: DataFrame, three_hourly: DataFrame) -> DataFrame:
    """Per feed and sector: newest issue, distinct issues, validity range and rows."""
    return (_freshness(daily, "daily", F.col("validity_date"))
            .unionByName(_freshness(hourly.select("pc_sect", "issued_at", "validity_date_and_time"),
                                    "hourly", F.to_date("validity_date_and_time")))
            .unionByName(_freshness(three_hourly.select("pc_sect", "issued_at",
                                                        "validity_date_and_time"),
                                    "three_hourly", F.to_date("validity_date_and_time"))))


def forecast_revision_spread(daily: DataFrame) -> DataFrame:
    """How far the day-maximum forecast of each (sector, date) moved across its issues.

    last_value is the day maximum of the newest issue (NULL issue newest);
    among rows tied on that issue the largest value is reported.
    """
    newest = F.max(F.struct(_issue_order().alias("o"),
                            F.col("max_temperature_day").alias("v")))
    return daily.groupBy("pc_sect", "validity_date").agg(
        F.count_distinct("issued_at").alias("issues"),
        F.min("issued_at").alias("first_issue"),
        F.max("issued_at").alias("last_issue"),
        (F.max("max_temperature_day") - F.min("max_temperature_day")).cast(D72).alias("spread"),
        newest["v"].alias("last_value"),
    )


def forecast_revision_history(daily: DataFrame) -> DataFrame:
    """Validity intervals of each issued daily forecast per (sector, date).

    One row per distinct issue time: valid from that issue until the next
    one (NULL for the newest, which is current). When several rows share an
    issue time, the smallest day maximum among them is reported.
    """
    issues = (daily.filter(F.col("pc_sect").isNotNull() & F.col("issued_at").isNotNull())
                   .groupBy("pc_sect", "validity_date", F.col("issued_at").alias("valid_from"))
                   .agg(F.min("max_temperature_day").alias("max_temperature_day")))
    return _close_intervals(issues)


def _close_intervals(issues: DataFrame) -> DataFrame:
    """Each issue is valid until the next issue of its (sector, date)."""
    following = Window.partitionBy("pc_sect", "validity_date").orderBy("valid_from")
    closed = issues.withColumn("valid_to", F.lead("valid_from").over(following))
    return closed.select("pc_sect", "validity_date", "valid_from", "valid_to",
                         F.col("valid_to").isNull().alias("is_current"),
                         "max_temperature_day")


def merge_revision_history(history: DataFrame, new_daily: DataFrame) -> DataFrame:
    """Merge newly arrived daily rows into a stored history.

    Only keys with new rows are recomputed: their stored intervals and the new
    issues are re-sorted, which closes the previously current interval at the
    next issue. Keys without new rows are carried over unchanged.
    """
    keys = ["pc_sect", "validity_date"]
    new_issues = (new_daily.filter(F.col("pc_sect").isNotNull() & F.col("issued_at").isNotNull())
                           .groupBy("pc_sect", "validity_date", F.col("issued_at").alias("valid_from"))
                           .agg(F.min("max_temperature_day").alias("max_temperature_day")))
    touched = new_issues.select(*keys).distinct()
    kept = history.join(touched, keys, "left_anti")
    old = history.join(touched, keys, "left_semi").select(*keys, "valid_from", "max_temperature_day")
    merged = (old.unionByName(new_issues)
                 .groupBy(*keys, "valid_from")
                 .agg(F.min("max_temperature_day").alias("max_temperature_day")))
    return kept.unionByName(_close_intervals(merged))


HISTORY_TABLE = "forecast_revision_history"


def publish_revision_history(store: TableStore, files: dict[str, str], read: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Bring the stored history up to date with the feed's ``files`` and return it.

    ``files`` maps each path to a text that changes with the file; ``read`` stages the rows of some of them. Only files
    that are new since the last call are read and merged (see :func:`merge_revision_history`). If a file merged before
    has changed or gone, the whole history is written again. Readers see the previous version until the new one is complete.
    """
    previous = store.latest_version()
    merged = store.meta(previous)["files"] if previous else {}
    if previous and merged.items() <= files.items():
        fresh = sorted(files.keys() - merged.keys())
        if not fresh:
            return store.read(HISTORY_TABLE, previous)
        history = merge_revision_history(store.read(HISTORY_TABLE, previous), read(fresh))
    else:
        history = forecast_revision_history(read(sorted(files)))
    version = store.new_version()
    written = store.write(version, HISTORY_TABLE, history)
    store.commit(version, {"previous": previous, "files": files})
    return written


def issue_time_ties(daily: DataFrame) -> DataFrame:
    """Sector-dates whose newest issue time is shared by rows that differ."""
    keys = ["pc_sect", "validity_date"]
    tied = newest_rows_tied(daily, keys, "issued_at").distinct()
    return tied.groupBy(*keys).agg(
        F.max("issued_at").alias("issued_at"),
        F.count(F.lit(1)).alias("variants"),
    ).filter(F.col("variants") >= 2)


# -- coverage and agreement ------------------------------------------------------

def _sector_text_key(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def hourly_coverage_gaps(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Newest daily forecasts with no hourly row for their exact sector text and date.

    hourly_rows_any_sector counts hourly rows on that date whose sector text
    matches after trimming white space and ignoring case, which shows gaps
    caused only by spelling.
    """
    per_text = hourly.groupBy(F.col("pc_sect").alias("_h_sect"),
                              F.to_date("validity_date_and_time").alias("_h_date")) \
                     .agg(F.count(F.lit(1)).alias("_h_rows"))
    per_key = per_text.groupBy(_sector_text_key("_h_sect").alias("_h_norm"), "_h_date") \
                      .agg(F.sum("_h_rows").alias("_h_norm_rows"))
    newest = daily.filter(F.col("pc_sect").isNotNull()).select("pc_sect", "validity_date").distinct()
    missing = newest.join(per_text, (F.col("pc_sect") == F.col("_h_sect"))
                          & (F.col("validity_date") == F.col("_h_date")), "left_anti")
    return (missing.join(per_key, (_sector_text_key("pc_sect") == F.col("_h_norm"))
                         & (F.col("validity_date") == F.col("_h_date")), "left")
                   .select("pc_sect", "validity_date",
                           F.coalesce(F.col("_h_norm_rows"), F.lit(0)).cast("bigint")
                           .alias("hourly_rows_any_sector")))


def feed_temperature_agreement(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Newest day maximum against the largest newest hourly temperature of the same day."""
    hours = (latest_hourly(hourly.select("pc_sect", "validity_date_and_time", "issued_at",
                                         "screen_temperature"))
             .filter(F.col("screen_temperature").isNotNull())
             .groupBy(F.col("pc_sect").alias("_h_sect"),
                      F.to_date("validity_date_and_time").alias("_h_date"))
             .agg(F.max("screen_temperature").alias("hourly_max"),
                  F.count(F.lit(1)).alias("hours")))
    newest = latest_daily(daily.select("pc_sect", "validity_date", "issued_at", "max_temperature_day"))
    return (newest.join(hours, (F.col("pc_sect") == F.col("_h_sect"))
                        & (F.col("validity_date") == F.col("_h_date")), "inner")
                  .select("pc_sect", "validity_date", "max_temperature_day", "hourly_max", "hours",
                          (F.col("max_temperature_day") - F.col("hourly_max")).cast(D72)
                          .alias("difference")))


# -- integrity of a written star -------------------------------------------------

def star_integrity_check(star: Star) -> DataFrame:
    """One row per consistency check with its number of offending rows (all 0 when sound)."""
    fact = star.fact

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                  .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")))

    def unresolved(fact_keys: list[str], dim: str, key: str) -> DataFrame:
        members = star.dim(dim).select(F.col(key).alias("_member"))
        total = None
        for fk in fact_keys:
            missing = (fact.select(fk).filter(F.col(fk).isNotNull())
                           .join(members, F.col(fk) == F.col("_member"), "left_anti")
                           .agg(F.count(F.lit(1)).alias("n")))
            total = missing if total is None else total.unionByName(missing)
        return total.agg(F.sum("n").cast("bigint").alias("violations"))

    dim_keys = None
    for name, key in [("dim_location", "location_key"), ("dim_weather_type", "weather_type_key"),
                      ("dim_date", "date_key"), ("dim_wind_type", "wind_type_key")]:
        part = repeated(star.table(name), key)
        dim_keys = part if dim_keys is None else dim_keys.unionByName(part)

    checks = [
        ("fact_id_repeated", repeated(fact, "id")),
        ("dim_key_repeated", dim_keys.agg(F.sum("violations").cast("bigint").alias("violations"))),
        ("location_unresolved", unresolved(["dim_location_key"], "dim_location", "location_key")),
        ("date_unresolved", unresolved(["dim_date_key"], "dim_date", "date_key")),
        ("weather_unresolved", unresolved(["dim_weather_type_key_midday",
                                           "dim_weather_type_key_midnight"],
                                          "dim_weather_type", "weather_type_key")),
        ("wind_unresolved", unresolved(["dim_wind_type_key_midday", "dim_wind_type_key_midnight"],
                                       "dim_wind_type", "wind_type_key")),
        ("negative_delta", fact.agg(F.count_if(F.col("past_day_temperature_delta") < 0)
                                    .cast("bigint").alias("violations"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def assert_star_integrity(star: Star) -> None:
    """Raise when any integrity check finds offending rows."""
    bad = [(r.check_name, r.violations) for r in star_integrity_check(star).collect()
           if r.violations]
    if bad:
        raise AssertionError(f"star integrity checks failed: {bad}")


# -- broken deliveries -------------------------------------------------------------

STALE_HOURS = 48


def stale_forecast_periods(feeds: dict[str, DataFrame], hours: int = STALE_HOURS) -> DataFrame:
    """Periods of at least ``hours`` in which a sector got no new issue from a feed.

    ``feeds`` maps a feed's name to its rows. A sector whose newest issue lies that far before the newest of the whole
    feed is still waiting: its period has no ``next_issue`` and runs to the feed's newest.

    With ``hours`` of two days or more, a day without any issue lies in every such period. So only the first and last
    issue of a sector's day matter: they combine before the shuffle, and a sector that issues many times an hour
    has no more rows to put in order than the calendar has days.
    """
    if hours < 48:
        raise ValueError("periods shorter than 48 hours may hold no whole day without an issue")
    issues = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("feed"), sector_code("pc_sect").alias("sector"), "issued_at") for name, df in feeds.items()])
    issues = issues.where("sector IS NOT NULL AND issued_at IS NOT NULL")
    newest = issues.groupBy(F.col("feed").alias("of")).agg(F.max("issued_at").alias("feed_newest"))
    days = issues.groupBy("feed", "sector", F.to_date("issued_at").alias("day")).agg(F.min("issued_at").alias("first"), F.max("issued_at").alias("last_issue"))
    following = F.lead("first").over(Window.partitionBy("feed", "sector").orderBy("day"))
    until = wall_clock_micros(F.coalesce("next_issue", "feed_newest"))
    return (days.withColumn("next_issue", following).join(F.broadcast(newest), F.col("feed") == F.col("of"))  # a row per feed
            .withColumn("gap_hours", (until - wall_clock_micros("last_issue")) / 3_600_000_000)
            .where(F.col("gap_hours") >= hours).select("feed", "sector", "last_issue", "next_issue", "gap_hours"))
