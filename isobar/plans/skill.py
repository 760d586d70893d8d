"""How forecasts converge: the gap between each issue and the final forecast.

``forecast_convergence`` does this for the daily feed's day maximum,
``hourly_forecast_convergence`` for the hourly feed's temperatures.

Every daily issue of a (sector, date) is compared with the newest issue of the
same key (the one the star keeps). Grouped by lead time in whole days, the
mean and largest absolute gap of the day maximum show how far ahead the feed
becomes trustworthy, a question the lead-time report alone cannot answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import lead_hours, wall_clock_micros
from isobar.plans.forecasts import latest_daily, latest_hourly

D72 = T.DecimalType(7, 2)


def forecast_convergence(daily: DataFrame) -> DataFrame:
    """Per lead day: issues compared, mean and largest |day maximum - final day maximum|.

    Issues with no issue time, no sector or no day maximum on either side are
    left out; the final issue itself counts with a gap of 0.
    """
    final = (latest_daily(daily)
             .filter(F.col("pc_sect").isNotNull() & F.col("max_temperature_day").isNotNull())
             .select(F.col("pc_sect").alias("_f_sect"), F.col("validity_date").alias("_f_date"),
                     F.col("max_temperature_day").alias("_final")))
    lead_days = F.floor(lead_hours("issued_at", "validity_date") / 24).cast("bigint")
    # Repeats and issues of one day collapse before the join, so a sector that
    # re-issues constantly ships one row per (date, lead day, value).
    issues = (daily.filter(F.col("pc_sect").isNotNull() & F.col("issued_at").isNotNull()
                           & F.col("max_temperature_day").isNotNull())
                   .groupBy("pc_sect", "validity_date", lead_days.alias("lead_days"),
                            "max_temperature_day")
                   .agg(F.count(F.lit(1)).alias("_n")))
    paired = issues.join(final, (F.col("pc_sect") == F.col("_f_sect"))
                         & (F.col("validity_date") == F.col("_f_date")), "inner")
    gap = F.abs(F.col("max_temperature_day") - F.col("_final"))
    return paired.groupBy("lead_days").agg(
        F.sum("_n").alias("issues"),
        (F.sum(gap.cast("double") * F.col("_n")) / F.sum("_n")).alias("mean_abs_change"),
        F.max(gap).cast(D72).alias("max_abs_change"),
    )


def hourly_forecast_convergence(hourly: DataFrame) -> DataFrame:
    """Per lead day, how far each hourly issue's temperature lies from the newest issue of that hour.

    Lead is the wall-clock span from issue to validity hour, in whole days
    rounded down (negative when issued after the hour began). Issues with no
    issue time, sector or temperature are left out; the final issue itself
    counts with a gap of 0.
    """
    final = (latest_hourly(hourly.select("pc_sect", "validity_date_and_time", "issued_at",
                                         "screen_temperature"))
             .filter(F.col("pc_sect").isNotNull() & F.col("screen_temperature").isNotNull())
             .select(F.col("pc_sect").alias("_f_sect"), F.col("validity_date_and_time").alias("_f_time"),
                     F.col("screen_temperature").alias("_final")))
    span = wall_clock_micros("validity_date_and_time") - wall_clock_micros("issued_at")
    lead_days = F.floor(span / 86_400_000_000).cast("bigint")
    issues = (hourly.filter(F.col("pc_sect").isNotNull() & F.col("issued_at").isNotNull()
                            & F.col("screen_temperature").isNotNull())
                    .groupBy("pc_sect", "validity_date_and_time", lead_days.alias("lead_days"),
                             "screen_temperature")
                    .agg(F.count(F.lit(1)).alias("_n")))
    paired = issues.join(final, (F.col("pc_sect") == F.col("_f_sect"))
                         & (F.col("validity_date_and_time") == F.col("_f_time")), "inner")
    gap = F.abs(F.col("screen_temperature") - F.col("_final"))
    return paired.groupBy("lead_days").agg(
        F.sum("_n").alias("issues"),
        (F.sum(gap.cast("double") * F.col("_n")) / F.sum("_n")).alias("mean_abs_change"),
        F.max(gap).cast(D72).alias("max_abs_change"),
    )
