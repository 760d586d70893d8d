"""Newest forecasts and the measures the fact table is built from.

Each function takes staged feed DataFrames and returns a lazy DataFrame; the
shuffles are keyed on (sector, validity), so a busy sector spreads over its
validity dates instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.geo import point_latitude, point_longitude
from isobar.functions.wind import wind_direction, wind_speed_category
from isobar.operators.latest import latest_per_key
from isobar.operators.sequence import previous_value
from isobar.schemas import D62, strict_cast

# Rows that one task sorts in a few hundred megabytes; daily rows are wide.
DAILY_ROWS_A_TASK = 250_000
HOURLY_ROWS_A_TASK = 1_000_000


def partitions_for(daily: DataFrame, hourly: DataFrame) -> int:
    """Partitions that keep a task's memory level while the feeds grow.

    Left to itself, Spark joins shuffle partitions by their compressed size. Forecasts repeat so much that a partition
    of the usual 64 MB can hold gigabytes of rows.
    """
    wanted = daily.count() / DAILY_ROWS_A_TASK + hourly.count() / HOURLY_ROWS_A_TASK
    return max(math.ceil(wanted), daily.sparkSession.sparkContext.defaultParallelism)


def _deal(rows: DataFrame, keys: list[str], parts: int | None) -> DataFrame:
    return rows.repartition(*keys) if parts is None else rows.repartition(parts, *keys)


def latest_daily(daily: DataFrame, parts: int | None = None) -> DataFrame:
    """Newest issue per (pc_sect, validity_date); NULL issued_at counts as newest.

    A date has few issues, so the rows are dealt out by date before they are sorted: no task sorts a whole file split.
    """
    keys = ["pc_sect", "validity_date"]
    return latest_per_key(_deal(daily, keys, parts), keys, "issued_at")


def latest_hourly(hourly: DataFrame) -> DataFrame:
    """Newest issue per (pc_sect, validity hour); each hour picks its own issue.

    An hour has few issues, so the rows are dealt out by hour before they are sorted. Hourly files take two or three
    bytes a row: sorting a whole file split at once would need gigabytes in one task.
    """
    keys = ["pc_sect", "validity_date_and_time"]
    return latest_per_key(hourly.repartition(*keys), keys, "issued_at")


def latest_three_hourly(three_hourly: DataFrame) -> DataFrame:
    """Newest issue per (pc_sect, 3-hour step)."""
    keys = ["pc_sect", "validity_date_and_time"]
    return latest_per_key(three_hourly.repartition(*keys), keys, "issued_at")


def round_mean(value: str, scale: int, dtype=D62):
    """Mean of a decimal column rounded half away from zero, kept decimal."""
    return F.round(F.avg(F.col(value)), scale).cast(dtype)


def daily_avg_temperature(hourly: DataFrame, parts: int | None = None) -> DataFrame:
    """Mean of the newest hourly temperatures per (pc_sect, day), rounded to 2 places.

    Rows are dealt out by (sector, day) once; both the newest issue of each hour
    and the mean of the day are found where they arrive.
    """
    rows = hourly.select("pc_sect", F.to_date("validity_date_and_time").alias("v_date"),
                         "validity_date_and_time", "issued_at", "screen_temperature")
    newest = latest_per_key(_deal(rows, ["pc_sect", "v_date"], parts), ["pc_sect", "v_date", "validity_date_and_time"], "issued_at")
    return newest.groupBy("pc_sect", "v_date").agg(round_mean("screen_temperature", 2).alias("daily_avg"))


def daily_with_previous_avg(daily: DataFrame, hourly: DataFrame, parts: int | None = None) -> DataFrame:
    """Each newest daily forecast with its hourly mean, the previous row's mean and the change.

    prev_avg is the mean on the sector's previous newest-daily row, however
    many days back; delta = |daily_avg - coalesce(prev_avg, daily_avg)|, so
    0 on a sector's first row and NULL when the day has no mean. Sector texts
    join exactly; a NULL sector never matches an hourly mean. ``parts`` is the
    number of partitions of every step (see :func:`partitions_for`).
    """
    return with_change(latest_daily(daily, parts), daily_avg_temperature(hourly, parts), parts=parts)


def with_change(newest: DataFrame, means: DataFrame, previous: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Newest daily forecasts with ``daily_avg`` from ``means``, ``prev_avg`` and ``delta``.

    The previous mean is that of the sector's row before, or comes from ``previous`` (pc_sect, previous_date,
    prev_avg) when ``newest`` does not hold all rows of its sectors.
    """
    avgs = means.withColumnRenamed("pc_sect", "_avg_sect")
    joined = newest.join(
        avgs,
        (F.col("pc_sect") == F.col("_avg_sect")) & (F.col("validity_date") == F.col("v_date")),
        "left",
    ).drop("_avg_sect", "v_date")
    if parts is not None:
        joined = _deal(joined, ["pc_sect"], parts)
    with_prev = (previous_value(joined, "daily_avg", ["pc_sect"], [F.col("validity_date").asc()], "prev_avg") if previous is None
                 else joined.join(previous, ["pc_sect", "previous_date"], "left"))
    delta = F.abs(F.col("daily_avg") - F.coalesce(F.col("prev_avg"), F.col("daily_avg")))
    return with_prev.withColumn("delta", strict_cast(delta, D62, "delta"))


def wind_classification(daily: DataFrame) -> DataFrame:
    """Compass sector and speed band of midday and midnight wind, per newest daily forecast."""
    return latest_daily(daily).select(
        "pc_sect",
        "validity_date",
        wind_direction("wind_direction_approx_local_midday").alias("direction_midday"),
        wind_speed_category("wind_speed_approx_local_midday").alias("category_midday"),
        wind_direction("wind_direction_approx_local_midnight").alias("direction_midnight"),
        wind_speed_category("wind_speed_approx_local_midnight").alias("category_midnight"),
    )


def sector_coordinates(daily: DataFrame) -> DataFrame:
    """Coordinates of each distinct (pc_sect, point) text, with its row count."""
    return (daily.groupBy("pc_sect", "point").agg(F.count(F.lit(1)).alias("rows"))
                 .select("pc_sect", "point",
                         point_longitude("point").alias("longitude"),
                         point_latitude("point").alias("latitude"),
                         "rows"))

