"""The volatility and day-night reports, kept current while batches are merged into the star.

Neither report can be corrected from its own rows: a peak or a weather type may
rest on one forecast that a later issue replaces. So each month of the fact has
its own partial figures: per postcode the number of rows and changes, their sum
and peak and the weather types seen; per date the finished day-night row, as a
date lies in one month. A batch writes few months of the fact. Only their partial
figures are computed again, and they replace the old ones whole, which takes
replaced forecasts out. The reports are put together from partial figures alone.

The star and the figures are published one after the other. Published figures
name the state of every month that they cover, so a run that stops in between is
made good by the next call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.plans.incremental import IncrementalStar
from isobar.plans.reports import D62, VOLATILITY_MIN_DAYS, day_night_instability, rounded_mean, with_location
from isobar.plans.star import Star
from isobar.sources.store import TableStore

PARTS = "report_parts"
PARTS_SCHEMA = ("report string, item string, n_rows bigint, n_changes bigint, hundredths bigint, peak decimal(6,2), "
                "weather_types array<bigint>, instability double, main_weather string")
VOLATILITY, DAY_NIGHT = "weather_volatility", "day_night_instability"


def partial_figures(star: Star) -> DataFrame:
    """Figures of both reports per month of the star's fact, in the columns of ``PARTS_SCHEMA`` and ``_month``."""
    change = F.col("past_day_temperature_delta")
    rows = with_location(star.fact.select("dim_location_key", "dim_date_key", change, "dim_weather_type_key_midday"), star)
    volatility = (rows.groupBy(F.col("postcode").alias("item"), F.floor(F.col("dim_date_key") / 100).cast("int").alias("_month"))
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.count(change).alias("n_changes"),
                       F.sum((change * 100).cast("bigint")).alias("hundredths"), F.max(change).alias("peak"),
                       F.collect_set(F.col("dim_weather_type_key_midday").cast("bigint")).alias("weather_types"))
                  .withColumn("report", F.lit(VOLATILITY)))
    days = day_night_instability(star).select(
        F.lit(DAY_NIGHT).alias("report"), F.date_format("date", "yyyy-MM-dd").alias("item"),
        F.date_format("date", "yyyyMM").cast("int").alias("_month"),
        F.col("daily_instability_index").alias("instability"), F.col("main_day_weather").alias("main_weather"))
    return volatility.unionByName(days, allowMissingColumns=True)


def reports_from_parts(parts: DataFrame, min_days: int = VOLATILITY_MIN_DAYS) -> DataFrame:
    """(report, item, instability_index, weather_types, peak_swing, main_weather) from the partial figures of all months."""
    volatility = (parts.where(F.col("report") == VOLATILITY).groupBy("report", "item")
                  .agg(F.sum("n_rows").alias("n_rows"),
                       rounded_mean(F.sum("hundredths"), F.sum("n_changes"), 2, D62).cast("double").alias("instability_index"),
                       F.size(F.array_distinct(F.flatten(F.collect_list("weather_types")))).cast("bigint").alias("weather_types"),
                       F.max("peak").alias("peak_swing"))
                  .where(F.col("n_rows") >= min_days)
                  .select("report", "item", "instability_index", "weather_types", "peak_swing", F.lit(None).cast("string").alias("main_weather")))
    days = parts.where(F.col("report") == DAY_NIGHT).select(
        "report", "item", F.col("instability").alias("instability_index"), F.lit(None).cast("bigint").alias("weather_types"),
        F.lit(None).cast(D62).alias("peak_swing"), "main_weather")
    return volatility.unionByName(days)


class CurrentReports:
    """A star kept under ``root`` by merging batches, and both reports over it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.target = IncrementalStar(spark, f"{root}/star")
        self.store = TableStore(spark, f"{root}/reports")

    def apply(self, batch_id: str, daily: DataFrame, hourly: DataFrame) -> None:
        """Merge one batch of staged rows, unless it was merged before, and bring the reports up to date."""
        self.target.apply(batch_id, daily, hourly)
        self.catch_up()

    def _covered(self) -> dict[int, list[str]]:
        """Month -> [version of the fact it was computed from, version of the figures that holds it]."""
        version = self.store.latest_version()
        return {int(m): state for m, state in self.store.meta(version)["months"].items()} if version else {}

    def catch_up(self) -> set[int]:
        """Compute the figures of those months again that the fact has newer rows of; returns these months."""
        fact, covered = self.target.fact_months(), self._covered()
        changed = {m for m, written in fact.items() if m not in covered or covered[m][0] != written}
        if changed:
            version = self.store.new_version()
            (partial_figures(self.target.star_of_months(changed)).repartition("_month").write.partitionBy("_month")
             .mode("errorifexists").parquet(self.store.table_path(version, PARTS)))
            self.store.commit(version, {"months": {**covered, **{m: [fact[m], version] for m in changed}}})
        return changed

    def reports(self) -> DataFrame:
        """Both reports over all rows merged so far, one row per report and item."""
        paths = [f"{self.store.table_path(version, PARTS)}/_month={month}" for month, (_, version) in sorted(self._covered().items())]
        return reports_from_parts(self.spark.read.schema(PARTS_SCHEMA).parquet(*paths) if paths
                                  else self.spark.createDataFrame([], PARTS_SCHEMA))
