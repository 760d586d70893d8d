"""The forecast star: four dimensions, one fact table, and the full refresh.

Load order follows the data: dimensions are built from every staged daily
row (superseded issues included) and written first; the fact table is then
built from the newest forecasts and joined to the dimensions *as written*, so
every key it stores resolves in the same refresh. The whole refresh is
published as one version of a :class:`~isobar.sources.store.TableStore`.

Scale notes:

* Newest-per-key steps shuffle on (sector, validity) before they sort, so a
  sector that re-issues constantly spreads over its validity dates and no
  task sorts a whole file split.
* Hours become daily means before any join (the aggregate combines partially
  before its shuffle); the day-to-day change is a per-sector window over at
  most one row per validity date.
* Dimensions are distinct members (partial aggregation), keyed by
  :func:`~isobar.operators.keys.dense_keys` without a single-task window.
* Fact-to-dimension joins broadcast a dimension only after checking its row
  count; fact ids are (location key, date, position), so no global numbering
  pass over the fact is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import date_key, key_to_date, season
from isobar.functions.geo import point_latitude, point_longitude
from isobar.functions.wind import SQL_FUNCTIONS, register_sql_functions, wind_direction, wind_speed_category
from isobar.operators.keys import composite_id, dense_keys
from isobar.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from isobar.plans.forecasts import daily_with_previous_avg, partitions_for
from isobar.schemas import D30, D60, D62, strict_cast
from isobar.sources.store import TableStore

DIMENSIONS = ("dim_location", "dim_weather_type", "dim_date", "dim_wind_type")
FACT = "fact_weather_forecast"
TABLES = DIMENSIONS + (FACT,)
# Fact rows that one location can have on one date (one for each pair of its weather codes' labels).
MAX_ROWS_A_DAY = 1024


# -- dimensions ----------------------------------------------------------------

def dim_location(daily: DataFrame) -> DataFrame:
    """Distinct (postcode, longitude, latitude) over every daily row, with a generated key.

    Coordinates are read from the point text as doubles, so the same centre
    written with more digits is one member; a moved centre is another member
    of the same postcode.
    """
    # Distinct texts first (a cheap partial aggregate), so points are parsed
    # once per distinct text rather than once per feed row.
    texts = daily.select(F.col("pc_sect").alias("postcode"), "point").distinct()
    members = texts.select(
        "postcode",
        point_longitude("point").alias("longitude"),
        point_latitude("point").alias("latitude"),
    ).distinct()
    keyed = dense_keys(members, "location_key", [
        F.col("postcode").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
    ])
    return keyed.select("location_key", "postcode", "latitude", "longitude")


def dim_date(daily: DataFrame, fill_week_day: bool = False) -> DataFrame:
    """One row per validity date seen, with its key, calendar parts and season.

    Dates with no forecast are not filled in. week_day is declared but left
    NULL unless ``fill_week_day``, which stores the ISO day of the week
    (Monday 1 to Sunday 7). A NULL validity date fails the load (it would be
    a NULL key).
    """
    day = F.col("validity_date")
    checked = F.when(day.isNull(), F.raise_error(F.lit("NULL validity_date in daily feed"))) \
               .otherwise(day)
    dates = daily.select(checked.alias("date")).distinct()
    return dates.select(
        date_key("date").alias("date_key"),
        F.col("date"),
        F.dayofmonth("date").alias("day"),
        (((F.dayofweek("date") + 5) % 7) + 1 if fill_week_day else F.lit(None))
        .cast("int").alias("week_day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        season("date").alias("season"),
    )


def _day_and_night(daily: DataFrame, day_cols: dict[str, str], night_cols: dict[str, str]) -> DataFrame:
    """Stack the day and night column pairs of each row in one scan."""
    def pair(cols):
        return F.struct(*[F.col(src).alias(dst) for dst, src in cols.items()])
    return daily.select(F.inline(F.array(pair(day_cols), pair(night_cols))))


def dim_weather_type(daily: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs seen by day or by night, with a generated key.

    Labels are compared exactly, so two spellings of one code are two
    members; (code, NULL) and (NULL, NULL) are members when they occur.
    """
    members = _day_and_night(
        daily,
        {"weather_type_code": "significant_weather_day",
         "weather_description": "significant_weather_type_day"},
        {"weather_type_code": "significant_weather_night",
         "weather_description": "significant_weather_type_night"},
    ).distinct()
    keyed = dense_keys(members, "weather_type_key", [
        F.col("weather_type_code").asc_nulls_last(),
        F.col("weather_description").asc_nulls_last(),
    ])
    return keyed.select("weather_type_key", "weather_type_code", "weather_description")


def dim_wind_type(daily: DataFrame) -> DataFrame:
    """Distinct (compass sector, speed band) of the raw midday and midnight winds."""
    winds = _day_and_night(
        daily,
        {"deg": "wind_direction_approx_local_midday", "speed": "wind_speed_approx_local_midday"},
        {"deg": "wind_direction_approx_local_midnight", "speed": "wind_speed_approx_local_midnight"},
    )
    members = winds.select(
        wind_direction("deg").alias("wind_direction"),
        wind_speed_category("speed").alias("wind_speed_category"),
    ).distinct()
    keyed = dense_keys(members, "wind_type_key", [
        F.col("wind_direction").asc_nulls_last(),
        F.col("wind_speed_category").asc_nulls_last(),
    ])
    return keyed.select("wind_type_key", "wind_direction", "wind_speed_category")


DIMENSION_BUILDERS = {
    "dim_location": dim_location,
    "dim_weather_type": dim_weather_type,
    "dim_date": dim_date,
    "dim_wind_type": dim_wind_type,
}


# -- the star ------------------------------------------------------------------

@dataclass
class Star:
    """The five star tables as DataFrames, with cached dimension sizes."""

    dim_location: DataFrame
    dim_weather_type: DataFrame
    dim_date: DataFrame
    dim_wind_type: DataFrame
    fact_weather_forecast: DataFrame
    version: str | None = None
    _rows: dict[str, int] = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        return self.fact_weather_forecast

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def rows(self, name: str) -> int:
        """Row count of a table, computed once (Parquet footers make it cheap)."""
        if name not in self._rows:
            self._rows[name] = self.table(name).count()
        return self._rows[name]

    def dim(self, name: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
        """A dimension, hinted for broadcast only when its size is under ``max_rows``."""
        return broadcast_if_small(self.table(name), self.rows(name), max_rows)

    def create_views(self, spark: SparkSession) -> None:
        """Make the tables readable from SQL by their names, and register the wind functions."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)
        register_sql_functions(spark)

    @classmethod
    def from_store(cls, store: TableStore, version: str | None = None) -> "Star":
        version = version or store.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed star under {store.root}")
        return cls(*[store.read(t, version) for t in TABLES], version=version)


# -- the fact ------------------------------------------------------------------

def fact_weather_forecast(daily: DataFrame, hourly: DataFrame, dims: Star) -> DataFrame:
    """Newest daily forecasts with hourly mean, change and keys into ``dims``."""
    return fact_rows(daily_with_previous_avg(daily, hourly, partitions_for(daily, hourly)), dims)


def fact_rows(forecasts: DataFrame, dims: Star) -> DataFrame:
    """The fact rows of newest daily forecasts that carry their hourly mean and its change.

    Location is joined on the exact postcode (rows with a NULL sector drop
    out; a postcode with k members yields k rows). Weather keys are left
    lookups by code (k labels give k rows; no member gives NULL). Wind keys
    come from classifying the raw bearing and speed. Bearings are stored
    rounded half away from zero; a value that overflows its column fails.
    An id depends on the location, the date and the row's place among those
    of that date alone, so any part of the fact can be built again.
    """
    base = forecasts.select(
        "*",
        wind_direction("wind_direction_approx_local_midday").alias("_dir_mid"),
        wind_speed_category("wind_speed_approx_local_midday").alias("_cat_mid"),
        wind_direction("wind_direction_approx_local_midnight").alias("_dir_night"),
        wind_speed_category("wind_speed_approx_local_midnight").alias("_cat_night"),
    )
    loc = dims.dim("dim_location").select(F.col("location_key").alias("_loc_key"),
                                          F.col("postcode").alias("_loc_postcode"))
    wt = dims.dim("dim_weather_type")
    wt_mid = wt.select(F.col("weather_type_key").alias("_wt_mid"),
                       F.col("weather_type_code").alias("_wt_mid_code"))
    wt_night = wt.select(F.col("weather_type_key").alias("_wt_night"),
                         F.col("weather_type_code").alias("_wt_night_code"))
    wind = dims.dim("dim_wind_type")
    wind_mid = wind.select(F.col("wind_type_key").alias("_wind_mid"),
                           F.col("wind_direction").alias("_wm_dir"),
                           F.col("wind_speed_category").alias("_wm_cat"))
    wind_night = wind.select(F.col("wind_type_key").alias("_wind_night"),
                             F.col("wind_direction").alias("_wn_dir"),
                             F.col("wind_speed_category").alias("_wn_cat"))

    joined = (
        base.join(loc, F.col("pc_sect") == F.col("_loc_postcode"), "inner")
            .join(wt_mid, F.col("significant_weather_day") == F.col("_wt_mid_code"), "left")
            .join(wt_night, F.col("significant_weather_night") == F.col("_wt_night_code"), "left")
            .join(wind_mid, (F.col("_dir_mid") == F.col("_wm_dir"))
                  & (F.col("_cat_mid") == F.col("_wm_cat")), "left")
            .join(wind_night, (F.col("_dir_night") == F.col("_wn_dir"))
                  & (F.col("_cat_night") == F.col("_wn_cat")), "left")
    )
    # The sector comes first in the window, so it reuses the sector partitioning of the change step.
    w = Window.partitionBy("pc_sect", "_loc_key", "validity_date").orderBy(
        F.col("_wt_mid").asc_nulls_last(), F.col("_wt_night").asc_nulls_last())
    days = F.datediff("validity_date", F.lit("0001-01-01").cast("date"))
    positioned = joined.withColumn("_pos", days.cast("bigint") * MAX_ROWS_A_DAY + F.row_number().over(w))

    def bearing(name: str):
        return strict_cast(F.round(F.col(name), 0), D30, name)

    return positioned.select(
        composite_id(F.col("_loc_key"), F.col("_pos")).alias("id"),
        F.col("max_temperature_day").cast(D62),
        F.col("min_temperature_night").cast(D62),
        F.col("daily_avg").cast(D62).alias("avg_temperature_day"),
        F.col("delta").cast(D62).alias("past_day_temperature_delta"),
        F.col("max_feels_like_temperature_day").cast(D62),
        F.col("min_feels_like_temperature_night").cast(D62),
        strict_cast(F.col("visibility_approx_local_midday"), D60, "visibility_midday")
        .alias("visibility_midday"),
        strict_cast(F.col("visibility_approx_local_midnight"), D60, "visibility_midnight")
        .alias("visibility_midnight"),
        bearing("wind_direction_approx_local_midday").alias("wind_direction_midday"),
        bearing("wind_direction_approx_local_midnight").alias("wind_direction_midnight"),
        F.col("wind_speed_approx_local_midday").cast(D62).alias("wind_speed_midday"),
        F.col("wind_speed_approx_local_midnight").cast(D62).alias("wind_speed_midnight"),
        date_key("validity_date").alias("dim_date_key"),
        F.col("_loc_key").alias("dim_location_key"),
        F.col("_wt_mid").alias("dim_weather_type_key_midday"),
        F.col("_wt_night").alias("dim_weather_type_key_midnight"),
        F.col("_wind_mid").alias("dim_wind_type_key_midday"),
        F.col("_wind_night").alias("dim_wind_type_key_midnight"),
        F.col("issued_at").alias("forecast_issued_at"),
    )


# -- full refresh --------------------------------------------------------------

STAGING_VIEWS = {"daily": "staging_daily_weather", "hourly": "staging_hourly_weather"}


def build_star(spark: SparkSession, daily: DataFrame, hourly: DataFrame,
               store: TableStore, persist_staging: bool = False, feeds: str | None = None) -> Star:
    """Full refresh: stage, write the dimensions, write the fact, publish, drop staging.

    ``daily`` and ``hourly`` are staged feeds. They are exposed as the temporary
    views staging_daily_weather and staging_hourly_weather for the length of
    the load and dropped afterwards. With ``persist_staging`` the daily feed is
    cached for its five reads; by default each read scans only the columns it
    needs. Readers of ``store`` see the new tables only once all are written.
    ``feeds`` tells what state of the feeds was loaded; :func:`stored_star` finds the star by it.
    """
    daily.createOrReplaceTempView(STAGING_VIEWS["daily"])
    hourly.createOrReplaceTempView(STAGING_VIEWS["hourly"])
    if persist_staging:
        daily = daily.persist()
    version = store.new_version()
    try:
        written = {name: store.write(version, name, build(daily))
                   for name, build in DIMENSION_BUILDERS.items()}
        dims = Star(**written, fact_weather_forecast=None, version=version)
        fact = store.write(version, FACT, fact_weather_forecast(daily, hourly, dims))
        store.commit(version, {"tables": list(TABLES), "feeds": feeds})
    finally:
        for view in STAGING_VIEWS.values():
            spark.catalog.dropTempView(view)
        if persist_staging:
            daily.unpersist()
    return Star(**written, fact_weather_forecast=fact, version=version)


def stored_star(store: TableStore, feeds: str) -> Star | None:
    """The newest complete star of ``store`` if it was loaded from that state of the feeds."""
    version = store.latest_version()
    return Star.from_store(store, version) if version and store.meta(version).get("feeds") == feeds else None


def open_star(spark: SparkSession, place: str) -> Star:
    """Offer the newest complete star kept at ``place`` to this session's SQL: five tables by name, and both wind functions.

    All tables come from the same load. Nothing is loaded, and the feeds are not needed.
    """
    star = Star.from_store(TableStore(spark, place))
    star.create_views(spark)
    return star


def offered_by_star(spark: SparkSession, place: str) -> DataFrame:
    """What SQL finds in a session of its own after :func:`open_star`: (name, kind, rows), with NULL rows for functions."""
    session = spark.newSession()
    open_star(session, place)
    tables = [r.viewName.lower() for r in session.sql("SHOW VIEWS").collect()]
    functions = [r.function.lower().split(".")[-1] for r in session.sql("SHOW USER FUNCTIONS").collect()]
    rows = [(name, "table", session.table(name).count()) for name in tables if name in TABLES]
    return spark.createDataFrame(rows + [(name, "function", None) for name in functions if name in SQL_FUNCTIONS],
                                 "name string, kind string, rows bigint")


def flatten_star(star: Star) -> DataFrame:
    """Fact rows with every key replaced by the member it points to (NULL key: NULL members)."""
    loc = star.dim("dim_location").select(
        F.col("location_key").alias("_lk"), "postcode", "longitude", "latitude")
    wt = star.dim("dim_weather_type")
    wind = star.dim("dim_wind_type")
    f = star.fact
    out = (
        f.join(loc, f["dim_location_key"] == F.col("_lk"), "left")
         .join(wt.select(F.col("weather_type_key").alias("_wtm"),
                         F.col("weather_type_code").alias("weather_code_midday"),
                         F.col("weather_description").alias("weather_description_midday")),
               F.col("dim_weather_type_key_midday") == F.col("_wtm"), "left")
         .join(wt.select(F.col("weather_type_key").alias("_wtn"),
                         F.col("weather_type_code").alias("weather_code_midnight"),
                         F.col("weather_description").alias("weather_description_midnight")),
               F.col("dim_weather_type_key_midnight") == F.col("_wtn"), "left")
         .join(wind.select(F.col("wind_type_key").alias("_wdm"),
                           F.col("wind_direction").alias("wind_label_midday"),
                           F.col("wind_speed_category").alias("wind_band_midday")),
               F.col("dim_wind_type_key_midday") == F.col("_wdm"), "left")
         .join(wind.select(F.col("wind_type_key").alias("_wdn"),
                           F.col("wind_direction").alias("wind_label_midnight"),
                           F.col("wind_speed_category").alias("wind_band_midnight")),
               F.col("dim_wind_type_key_midnight") == F.col("_wdn"), "left")
    )
    return out.select(
        "postcode", "longitude", "latitude",
        key_to_date("dim_date_key").alias("date"),
        "forecast_issued_at",
        "max_temperature_day", "min_temperature_night", "avg_temperature_day",
        "past_day_temperature_delta", "max_feels_like_temperature_day",
        "min_feels_like_temperature_night", "visibility_midday", "visibility_midnight",
        "wind_direction_midday", "wind_direction_midnight", "wind_speed_midday",
        "wind_speed_midnight",
        "weather_code_midday", "weather_description_midday",
        "weather_code_midnight", "weather_description_midnight",
        "wind_label_midday", "wind_band_midday", "wind_label_midnight", "wind_band_midnight",
    )
