"""Reports over the stored star.

Each report takes a :class:`~isobar.plans.star.Star` and returns a lazy
DataFrame. Filters on fact measures are applied before the joins so they reach
the Parquet scan; dimensions are broadcast only after a size check
(:meth:`Star.dim`); aggregates combine partially before they shuffle. Sorted
reports state their NULL order explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import key_to_date, lead_hours, midnight
from isobar.operators.sequence import consecutive_date_runs
from isobar.plans.star import Star

D61 = T.DecimalType(6, 1)
D62 = T.DecimalType(6, 2)
D60 = T.DecimalType(6, 0)
D72 = T.DecimalType(7, 2)
D172 = T.DecimalType(17, 2)

HDD_BASE = 18
FOG_LIMIT = 1000
DENSE_FOG_LIMIT = 500
SHOCK_THRESHOLD = 3.5
OUTDOOR_PATTERNS = ("Clear", "Partly Cloudy")
OUTDOOR_WIND = "Light"
OUTDOOR_MIN_VISIBILITY = 10000
VOLATILITY_MIN_DAYS = 4
WINDY_BANDS = ("Strong", "Gale")


# -- joins shared by the reports ----------------------------------------------

def with_location(fact: DataFrame, star: Star) -> DataFrame:
    loc = star.dim("dim_location").select(F.col("location_key").alias("_lk"), "postcode")
    return fact.join(loc, F.col("dim_location_key") == F.col("_lk"), "inner").drop("_lk")


def with_date(fact: DataFrame, star: Star, cols: Sequence[str] = ("date",)) -> DataFrame:
    d = star.dim("dim_date").select(F.col("date_key").alias("_dk"), *cols)
    return fact.join(d, F.col("dim_date_key") == F.col("_dk"), "inner").drop("_dk")


def with_weather(fact: DataFrame, star: Star, role: str, cols: dict[str, str]) -> DataFrame:
    wt = star.dim("dim_weather_type").select(
        F.col("weather_type_key").alias("_wk_" + role),
        *[F.col(src).alias(dst) for src, dst in cols.items()])
    return fact.join(wt, F.col(f"dim_weather_type_key_{role}") == F.col("_wk_" + role),
                     "inner").drop("_wk_" + role)


def with_wind(fact: DataFrame, star: Star, role: str, cols: dict[str, str]) -> DataFrame:
    wd = star.dim("dim_wind_type").select(
        F.col("wind_type_key").alias("_wd_" + role),
        *[F.col(src).alias(dst) for src, dst in cols.items()])
    return fact.join(wd, F.col(f"dim_wind_type_key_{role}") == F.col("_wd_" + role),
                     "inner").drop("_wd_" + role)


def heating_degrees(max_day: Column, base: int = HDD_BASE) -> Column:
    """base - day maximum when below base, else 0; a NULL maximum gives 0."""
    return F.when(max_day < base, F.lit(base) - max_day).otherwise(F.lit(0)).cast(D72)


def mean_of_hundredths(value: Column, places: int, dtype: T.DecimalType) -> Column:
    """Mean of a column with two decimals, rounded once, half away from zero.

    Works on the sum in hundredths and the count: a decimal average is rounded
    to a few places by itself, and rounding it again can go the wrong way.
    """
    return rounded_mean(F.sum((value * 100).cast("bigint")), F.count(value), places, dtype)


def rounded_mean(total: Column, n: Column, places: int, dtype: T.DecimalType) -> Column:
    """The mean of ``n`` values from their sum in hundredths; NULL for none."""
    unit = n * 10 ** (2 - places)
    rounded = F.call_function("div", 2 * F.abs(total) + unit, 2 * unit) * F.signum(total.cast("double")).cast("bigint")
    return F.when(n > 0, (rounded.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places))).cast(dtype))


# -- the ten dashboard reports -------------------------------------------------

def forecast_lead_time(star: Star) -> DataFrame:
    """Hours from issue to the start of the forecast day, longest first (NULLs first)."""
    f = with_date(with_location(star.fact.select(
        "dim_location_key", "dim_date_key", "forecast_issued_at"), star), star)
    return (f.select("postcode", "forecast_issued_at", "date",
                     lead_hours("forecast_issued_at", "date").alias("forecast_lead_time_hours"))
             .orderBy(F.col("forecast_lead_time_hours").desc_nulls_first(), "postcode", "date"))


def outdoor_work_days(star: Star, patterns: Sequence[str] = OUTDOOR_PATTERNS,
                      wind: str = OUTDOOR_WIND,
                      min_visibility: int = OUTDOOR_MIN_VISIBILITY) -> DataFrame:
    """Days clear or partly cloudy at midday, with light wind and long visibility."""
    f = star.fact.filter(F.col("visibility_midday") > min_visibility).select(
        "dim_location_key", "dim_date_key", "dim_weather_type_key_midday",
        "dim_wind_type_key_midday", "avg_temperature_day")
    f = with_location(f, star)
    f = with_date(f, star)
    f = with_weather(f, star, "midday", {"weather_description": "weather_description"})
    f = with_wind(f, star, "midday", {"wind_speed_category": "wind_speed_category"})
    matches = None
    for p in patterns:
        cond = F.col("weather_description").contains(p)
        matches = cond if matches is None else (matches | cond)
    return (f.filter(matches & (F.col("wind_speed_category") == wind))
             .select("postcode", "date", "avg_temperature_day", "wind_speed_category",
                     "weather_description")
             .orderBy(F.col("date").asc_nulls_last(), F.col("postcode").asc_nulls_last()))


def weather_volatility(star: Star, min_days: int = VOLATILITY_MIN_DAYS) -> DataFrame:
    """Per postcode with at least ``min_days`` rows: mean and peak change, weather types seen."""
    f = with_location(star.fact.select("dim_location_key", "past_day_temperature_delta",
                                       "dim_weather_type_key_midday"), star)
    agg = f.groupBy("postcode").agg(
        mean_of_hundredths(F.col("past_day_temperature_delta"), 2, D62).alias("avg_instability_index"),
        F.count_distinct("dim_weather_type_key_midday").alias("unique_weather_types_seen"),
        F.max("past_day_temperature_delta").alias("peak_temperature_swing"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (agg.filter(F.col("_rows") >= min_days).drop("_rows")
               .orderBy(F.col("avg_instability_index").desc_nulls_first()))


def fog_risk(star: Star, dense: int = DENSE_FOG_LIMIT, limit: int = FOG_LIMIT) -> DataFrame:
    """Nights below ``limit`` m midnight visibility: 2 when below ``dense`` m with light wind, else 1."""
    f = star.fact.filter(F.col("visibility_midnight") < limit).select(
        "dim_location_key", "dim_date_key", "dim_wind_type_key_midnight",
        "visibility_midnight", "wind_speed_midnight")
    f = with_wind(with_date(with_location(f, star), star), star, "midnight",
                  {"wind_speed_category": "_band"})
    score = F.when((F.col("visibility_midnight") < dense) & (F.col("_band") == "Light"), 2) \
             .otherwise(1)
    return f.select("postcode", "date", "visibility_midnight", "wind_speed_midnight",
                    score.cast("int").alias("fog_probability_pct"))


def temperature_amplitude(star: Star) -> DataFrame:
    """Day maximum minus night minimum, signed, for every stored forecast."""
    f = with_date(with_location(star.fact.select(
        "dim_location_key", "dim_date_key", "max_temperature_day", "min_temperature_night"),
        star), star)
    return f.select("postcode", "date", "max_temperature_day", "min_temperature_night",
                    (F.col("max_temperature_day") - F.col("min_temperature_night"))
                    .cast(D72).alias("temp_amplitude"))


def visibility_by_region(star: Star) -> DataFrame:
    """Mean midday visibility per (date, postcode), whole metres; newest date first."""
    f = with_date(with_location(star.fact.select(
        "dim_location_key", "dim_date_key", "visibility_midday"), star), star)
    return (f.groupBy("date", "postcode")
             .agg(F.round(F.avg("visibility_midday"), 0).cast(D60).alias("avg_visibility_meters"))
             .orderBy(F.col("date").desc_nulls_last(),
                      F.col("avg_visibility_meters").asc_nulls_last()))


def chill_factor(star: Star) -> DataFrame:
    """Per date, mean of day maximum minus feels-like maximum, one decimal."""
    f = with_date(star.fact.select("dim_date_key", "max_temperature_day",
                                   "max_feels_like_temperature_day"), star)
    gap = F.col("max_temperature_day") - F.col("max_feels_like_temperature_day")
    return (f.groupBy("date").agg(mean_of_hundredths(gap, 1, D61).alias("daily_chill_factor"))
             .orderBy(F.col("date").asc_nulls_last()))


def temperature_shocks(star: Star, threshold: float = SHOCK_THRESHOLD) -> DataFrame:
    """Sector-days whose mean moved by more than ``threshold`` from the previous row."""
    f = star.fact.filter(F.col("past_day_temperature_delta") > F.lit(threshold).cast(D62)).select(
        "dim_location_key", "dim_date_key", "avg_temperature_day", "past_day_temperature_delta")
    f = with_date(with_location(f, star), star)
    return (f.orderBy(F.col("date").asc_nulls_last(), F.col("postcode").asc_nulls_last())
             .select(midnight("date").alias("date_x"), "postcode", "avg_temperature_day",
                     "past_day_temperature_delta"))


def day_night_instability(star: Star) -> DataFrame:
    """Per date: mean of 1 (same day and night weather) or 2 (different), and the commonest day weather."""
    f = star.fact.select("dim_date_key", "dim_weather_type_key_midday",
                         "dim_weather_type_key_midnight")
    f = with_date(f, star)
    f = with_weather(f, star, "midday", {"weather_description": "_day"})
    f = with_weather(f, star, "midnight", {"weather_description": "_night"})
    same = F.when(F.col("_day") == F.col("_night"), 1).otherwise(2)
    return (f.groupBy("date").agg(
                F.avg(same).cast("double").alias("daily_instability_index"),
                F.mode("_day", deterministic=True).alias("main_day_weather"))
             .orderBy(F.col("date").asc_nulls_last()))


def heating_degree_days(star: Star, base: int = HDD_BASE) -> DataFrame:
    """Heating degree days from the day maximum against ``base``; largest first."""
    f = with_location(with_date(star.fact.select(
        "dim_location_key", "dim_date_key", "max_temperature_day",
        "past_day_temperature_delta"), star), star)
    return (f.select("postcode", "date",
                     heating_degrees(F.col("max_temperature_day"), base).alias("heating_degree_days"),
                     "past_day_temperature_delta")
             .orderBy(F.col("heating_degree_days").desc_nulls_first(), "postcode", "date"))


def mean_heating_deficit(star: Star, base: int = HDD_BASE) -> DataFrame:
    """Overall mean of base minus day maximum, negative values kept; one row."""
    return star.fact.agg(
        F.avg((F.lit(base) - F.col("max_temperature_day")).cast("double")).alias("avg_hdd"))


def load_audit(star: Star) -> DataFrame:
    """Fact rows, and fact rows whose mean changed from the previous row; one row."""
    return star.fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("past_day_temperature_delta") > 0).cast("bigint").alias("rows_with_change"))


def delta_series(star: Star) -> DataFrame:
    """Each postcode's daily changes, by postcode then date."""
    f = with_location(with_date(star.fact.select(
        "dim_location_key", "dim_date_key", "past_day_temperature_delta"), star), star)
    return (f.select("date", "postcode", "past_day_temperature_delta")
             .orderBy(F.col("postcode").asc_nulls_last(), F.col("date").asc_nulls_last()))


def fact_preview(star: Star, n: int = 10) -> DataFrame:
    """Any ten whole fact rows, for a visual check."""
    return star.fact.limit(n)


# -- further reports on the same star -------------------------------------------

def wind_risk(star: Star, bands: Sequence[str] = WINDY_BANDS) -> DataFrame:
    """Sector-days with a strong or gale band at midday or midnight."""
    f = star.fact.select("dim_location_key", "dim_date_key", "dim_wind_type_key_midday",
                         "dim_wind_type_key_midnight", "wind_speed_midday", "wind_speed_midnight")
    f = with_date(with_location(f, star), star)
    f = with_wind(f, star, "midday", {"wind_speed_category": "category_midday"})
    f = with_wind(f, star, "midnight", {"wind_speed_category": "category_midnight"})
    return (f.filter(F.col("category_midday").isin(*bands) | F.col("category_midnight").isin(*bands))
             .select("postcode", "date", "category_midday", "category_midnight",
                     "wind_speed_midday", "wind_speed_midnight"))


def night_visibility_zones(star: Star, limit: int = FOG_LIMIT) -> DataFrame:
    """Postcodes with nights below ``limit`` m: how many, the lowest value and the latest date."""
    f = with_location(star.fact.filter(F.col("visibility_midnight") < limit).select(
        "dim_location_key", "dim_date_key", "visibility_midnight"), star)
    return f.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("low_nights"),
        F.min("visibility_midnight").alias("min_visibility"),
        key_to_date(F.max("dim_date_key")).alias("last_date"),
    )


def lead_time_alerts(star: Star, expected_hours: int) -> DataFrame:
    """Forecasts issued more than ``expected_hours`` before their day; longest first."""
    return (forecast_lead_time(star)
            .filter(F.col("forecast_lead_time_hours") > expected_hours)
            .orderBy(F.col("forecast_lead_time_hours").desc_nulls_first(), "postcode", "date"))


def freeze_thaw_days(star: Star) -> DataFrame:
    """Sector-days above zero by day and below zero by night."""
    return temperature_amplitude(star).filter(
        (F.col("max_temperature_day") > 0) & (F.col("min_temperature_night") < 0))


def heating_budget_shares(star: Star, budget: float, base: int = HDD_BASE) -> DataFrame:
    """Split ``budget`` across postcodes in proportion to their heating degree days."""
    f = with_location(star.fact.select("dim_location_key", "max_temperature_day"), star)
    per_postcode = f.groupBy("postcode").agg(
        F.sum(heating_degrees(F.col("max_temperature_day"), base)).cast(D172).alias("total_hdd"))
    overall = per_postcode.agg(F.sum("total_hdd").alias("_all")).scalar()
    share = F.when(overall > 0, F.lit(float(budget)) * F.col("total_hdd").cast("double")
                   / overall.cast("double")).otherwise(F.lit(0.0))
    return per_postcode.select("postcode", "total_hdd", share.alias("share"))


def monthly_climate_summary(star: Star, base: int = HDD_BASE, fog_limit: int = FOG_LIMIT) -> DataFrame:
    """Per postcode and month: days, mean extremes, heating degree days and fog nights."""
    f = star.fact.select("dim_location_key", "dim_date_key", "max_temperature_day",
                         "min_temperature_night", "visibility_midnight")
    f = with_date(with_location(f, star), star, cols=("year", "month"))
    return f.groupBy("postcode", "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("max_temperature_day").cast("double")).alias("mean_max_day"),
        F.avg(F.col("min_temperature_night").cast("double")).alias("mean_min_night"),
        F.sum(heating_degrees(F.col("max_temperature_day"), base)).cast(D172).alias("total_hdd"),
        F.count_if(F.col("visibility_midnight") < fog_limit).cast("bigint").alias("fog_nights"),
    )


def wind_rose(star: Star) -> DataFrame:
    """Stored forecasts per compass sector and speed band, for midday and midnight."""
    roles = star.fact.select(F.inline(F.array(
        F.struct(F.lit("midday").alias("time_of_day"),
                 F.col("dim_wind_type_key_midday").alias("_key")),
        F.struct(F.lit("midnight").alias("time_of_day"),
                 F.col("dim_wind_type_key_midnight").alias("_key")))))
    counts = roles.filter(F.col("_key").isNotNull()).groupBy("time_of_day", "_key") \
                  .agg(F.count(F.lit(1)).alias("forecasts"))
    wd = star.dim("dim_wind_type")
    joined = counts.join(wd, F.col("_key") == F.col("wind_type_key"), "inner")
    return joined.groupBy("time_of_day", "wind_direction", "wind_speed_category") \
                 .agg(F.sum("forecasts").cast("bigint").alias("forecasts"))


def weather_type_frequency(star: Star) -> DataFrame:
    """Occurrences of each midday description per date, and its share of the date."""
    f = with_weather(with_date(star.fact.select("dim_date_key", "dim_weather_type_key_midday"),
                               star), star, "midday", {"weather_description": "weather_description"})
    counts = f.groupBy("date", "weather_description").agg(F.count(F.lit(1)).alias("occurrences"))
    per_date = Window.partitionBy("date")
    return counts.withColumn(
        "share", F.col("occurrences") / F.sum("occurrences").over(per_date).cast("double"))


def daily_extremes(star: Star) -> DataFrame:
    """Per date, the postcodes with the warmest day maximum and the coldest night minimum."""
    f = with_date(with_location(star.fact.select(
        "dim_location_key", "dim_date_key", "max_temperature_day", "min_temperature_night"),
        star), star)
    per_postcode = f.groupBy("date", "postcode").agg(
        F.max("max_temperature_day").alias("_hi"), F.min("min_temperature_night").alias("_lo"))
    # Aggregated and joined back: a date's postcodes grow with the feed and stay spread over tasks.
    per_date = per_postcode.groupBy(F.col("date").alias("_date")).agg(
        F.max("_hi").alias("_date_hi"), F.min("_lo").alias("_date_lo"))
    ranked = per_postcode.join(per_date, F.col("date").eqNullSafe(F.col("_date")))
    rows = ranked.select("date", "postcode", F.inline(F.array(
        F.struct(F.lit("warmest").alias("extreme"), F.col("_hi").alias("temperature"),
                 (F.col("_hi") == F.col("_date_hi")).alias("_hit")),
        F.struct(F.lit("coldest").alias("extreme"), F.col("_lo").alias("temperature"),
                 (F.col("_lo") == F.col("_date_lo")).alias("_hit")))))
    return rows.filter(F.col("_hit")).select("date", "extreme", "postcode", "temperature")


def top_shock_sectors(star: Star, n: int = 10, threshold: float = SHOCK_THRESHOLD) -> DataFrame:
    """The ``n`` postcodes with the most temperature shocks (ties: larger peak, then postcode)."""
    per_postcode = temperature_shocks(star, threshold).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("shocks"),
        F.max("past_day_temperature_delta").alias("peak_delta"))
    order = [F.col("shocks").desc(), F.col("peak_delta").desc_nulls_last(),
             F.col("postcode").asc_nulls_last()]
    top = per_postcode.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "postcode", "shocks", "peak_delta")


def outdoor_work_calendar(star: Star) -> DataFrame:
    """Outdoor-work days per postcode and month (distinct dates, and rows)."""
    days = outdoor_work_days(star)
    return days.groupBy("postcode", F.year("date").alias("year"), F.month("date").alias("month")) \
               .agg(F.count_distinct("date").alias("good_days"), F.count(F.lit(1)).alias("rows"))


def fog_nights_by_sector_month(star: Star) -> DataFrame:
    """High- and moderate-risk fog nights per postcode and month."""
    fog = fog_risk(star)
    return fog.groupBy("postcode", F.year("date").alias("year"), F.month("date").alias("month")) \
              .agg(F.count_if(F.col("fog_probability_pct") == 2).cast("bigint").alias("high_risk"),
                   F.count_if(F.col("fog_probability_pct") == 1).cast("bigint").alias("moderate_risk"),
                   F.min("visibility_midnight").alias("min_visibility"))


def season_summary(star: Star) -> DataFrame:
    """Per postcode and season: days, mean temperature range and mean daily temperature."""
    f = star.fact.select("dim_location_key", "dim_date_key", "max_temperature_day",
                         "min_temperature_night", "avg_temperature_day")
    f = with_date(with_location(f, star), star, cols=("season",))
    amplitude = F.col("max_temperature_day") - F.col("min_temperature_night")
    return f.groupBy("postcode", "season").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(amplitude.cast("double")).alias("mean_amplitude"),
        F.avg(F.col("avg_temperature_day").cast("double")).alias("mean_daily_avg"))


def lead_time_histogram(star: Star) -> DataFrame:
    """Stored forecasts by lead time in whole days (rounded down), with shares."""
    lead = forecast_lead_time(star).select(
        F.floor(F.col("forecast_lead_time_hours") / 24).cast("bigint").alias("lead_days"))
    buckets = lead.groupBy("lead_days").agg(F.count(F.lit(1)).alias("forecasts"))
    total = buckets.agg(F.sum("forecasts").alias("_all")).scalar()
    return buckets.select("lead_days", "forecasts",
                          (F.col("forecasts") / total.cast("double")).alias("share"))


def frost_spells(star: Star) -> DataFrame:
    """Runs of consecutive dates with a night minimum below zero, per postcode."""
    frost = (temperature_amplitude(star).filter(F.col("min_temperature_night") < 0)
             .groupBy("postcode", "date").agg(F.min("min_temperature_night").alias("_coldest")))
    runs = consecutive_date_runs(frost, ["postcode"], "date")
    return runs.groupBy("postcode", F.col("run_start").alias("start_date")).agg(
        F.max("date").alias("end_date"),
        F.min("_coldest").alias("coldest"),
    ).select("postcode", "start_date", "end_date",
             (F.datediff("end_date", "start_date") + 1).cast("int").alias("nights"), "coldest")


def dimension_conflicts(star: Star) -> DataFrame:
    """Natural keys with more than one dimension member (they multiply fact rows)."""
    loc = (star.dim_location.filter(F.col("postcode").isNotNull())
           .groupBy("postcode").agg(F.count(F.lit(1)).alias("members"))
           .select(F.lit("location").alias("kind"), F.col("postcode").alias("natural_key"), "members"))
    wt = (star.dim_weather_type.filter(F.col("weather_type_code").isNotNull())
          .groupBy("weather_type_code").agg(F.count(F.lit(1)).alias("members"))
          .select(F.lit("weather_type").alias("kind"),
                  F.col("weather_type_code").cast("string").alias("natural_key"), "members"))
    return loc.unionByName(wt).filter(F.col("members") >= 2)
