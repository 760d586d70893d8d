"""Summaries of the three-hourly feed from its newest forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.wind import wind_direction, wind_speed_category
from isobar.plans.forecasts import latest_hourly, latest_three_hourly, round_mean

D72 = T.DecimalType(7, 2)


def three_hourly_daily_summary(three_hourly: DataFrame) -> DataFrame:
    """Per sector and day: steps, mean temperature, strongest gust, top rain chance, lowest visibility."""
    newest = latest_three_hourly(three_hourly)
    return newest.groupBy("pc_sect", F.to_date("validity_date_and_time").alias("v_date")).agg(
        F.count(F.lit(1)).alias("steps"),
        round_mean("screen_temperature", 2).alias("mean_temperature"),
        F.max("wind_gust").alias("max_gust"),
        F.max("precipitation_probability").alias("max_precipitation_probability"),
        F.min("visibility").alias("min_visibility"),
    )


def three_hourly_wind_profile(three_hourly: DataFrame) -> DataFrame:
    """Per sector and day, the newest steps counted by compass sector and speed band."""
    newest = latest_three_hourly(three_hourly)
    return newest.groupBy(
        "pc_sect",
        F.to_date("validity_date_and_time").alias("v_date"),
        wind_direction("wind_direction").alias("wind_direction"),
        wind_speed_category("wind_speed").alias("wind_speed_category"),
    ).agg(F.count(F.lit(1)).alias("steps"))


def three_hourly_hourly_agreement(three_hourly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per sector, how far the newest three-hourly and hourly temperatures of the same hour differ.

    Both feeds forecast the screen temperature at every third hour. Steps are
    matched on the exact sector text and validity time; only steps with a
    temperature in both feeds count. A large gap points at a feed problem.
    """
    cols = ["pc_sect", "validity_date_and_time", "issued_at", "screen_temperature"]
    steps = (latest_three_hourly(three_hourly.select(*cols))
             .filter(F.col("screen_temperature").isNotNull())
             .select("pc_sect", "validity_date_and_time", F.col("screen_temperature").alias("_t3")))
    hours = (latest_hourly(hourly.select(*cols))
             .filter(F.col("screen_temperature").isNotNull())
             .select(F.col("pc_sect").alias("_h_sect"), F.col("validity_date_and_time").alias("_h_time"),
                     F.col("screen_temperature").alias("_t1")))
    matched = steps.join(hours, (F.col("pc_sect") == F.col("_h_sect"))
                         & (F.col("validity_date_and_time") == F.col("_h_time")), "inner")
    gap = F.abs(F.col("_t3") - F.col("_t1"))
    return matched.groupBy("pc_sect").agg(
        F.count(F.lit(1)).alias("matched_steps"),
        F.avg(gap.cast("double")).alias("mean_abs_difference"),
        F.max(gap).cast(D72).alias("max_abs_difference"),
    )
