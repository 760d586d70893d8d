"""Approximate statistics over the raw feeds, sized for feeds too large to sort.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial results per task, so no group
is ever gathered in one place. Heavy hitters are found with an exact
per-sector count, which combines partially before its shuffle and is cheaper
than any sketch at this cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import wall_clock_micros
from isobar.plans.forecasts import latest_hourly

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
LEAD_LEVELS = (0.5, 0.9, 0.99)
TEMPERATURE_LEVELS = (0.1, 0.5, 0.9)
HEAVY_HITTER_SHARE = 0.01


def approx_sectors_per_day(daily: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct sector texts per validity date (all issues and repeats)."""
    return daily.groupBy("validity_date").agg(
        F.approx_count_distinct("pc_sect", rsd).cast("double").alias("approx_sectors"))


def hourly_lead_hours(hourly: DataFrame) -> DataFrame:
    """Lead of every hourly row in fractional hours (validity minus issue)."""
    micros = wall_clock_micros("validity_date_and_time") - wall_clock_micros("issued_at")
    return hourly.filter(F.col("issued_at").isNotNull()) \
                 .select((micros.cast("double") / 3_600_000_000.0).alias("lead_hours"))


def approx_lead_time_quantiles(hourly: DataFrame, levels: Sequence[float] = LEAD_LEVELS,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of hourly lead times, one row per level."""
    q = hourly_lead_hours(hourly).agg(
        F.percentile_approx("lead_hours", list(levels), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("level"),
                         F.col("q").alias("lead_hours"))
    return q.select(F.inline(pairs)).select(F.col("level").cast("double"),
                                            F.col("lead_hours").cast("double"))


def approx_temperature_quantiles_by_sector(hourly: DataFrame,
                                           levels: Sequence[float] = TEMPERATURE_LEVELS,
                                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of newest hourly temperatures per sector."""
    newest = latest_hourly(hourly.select("pc_sect", "validity_date_and_time", "issued_at",
                                         "screen_temperature"))
    vals = newest.filter(F.col("pc_sect").isNotNull() & F.col("screen_temperature").isNotNull())
    q = vals.groupBy("pc_sect").agg(F.percentile_approx(
        F.col("screen_temperature").cast("double"), list(levels), accuracy).alias("q"))
    names = [f"p{int(round(x * 100))}" for x in levels]
    return q.select("pc_sect", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitter_sectors(hourly: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Sectors carrying at least ``min_share`` of all hourly rows, with their counts."""
    counts = hourly.groupBy("pc_sect").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_all")).scalar()
    return (counts.filter(F.col("pc_sect").isNotNull())
                  .select("pc_sect", F.col("_rows").cast("double").alias("approx_rows"),
                          (F.col("_rows") / total.cast("double")).alias("share"))
                  .filter(F.col("share") >= min_share))
