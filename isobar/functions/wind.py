"""Wind classification: compass sector of a bearing and band of a speed.

One table of limits drives both the Column form (used by the DataFrame jobs)
and the SQL form registered as temporary functions, so each threshold lives in
one place.

Bearings are not wrapped: anything at or above 337.5 or below 22.5 is N, so
-10, 360 and 720 are all N, and only a NULL bearing is 'Unknown'. Speed bands
are Light below 11, Moderate from 11 to 28 inclusive, Strong from 29 to 49
inclusive and Gale otherwise; speeds strictly between 28 and 29, above 49,
and NULL speeds therefore all fall to Gale.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Compass sectors as (label, lower bound inclusive, upper bound exclusive) in
# degrees; N is the wrap-around sector: bearing >= 337.5 or bearing < 22.5.
NORTH = ("N", 337.5, 22.5)
COMPASS_SECTORS = [
    ("NE", 22.5, 67.5),
    ("E", 67.5, 112.5),
    ("SE", 112.5, 157.5),
    ("S", 157.5, 202.5),
    ("SW", 202.5, 247.5),
    ("W", 247.5, 292.5),
    ("NW", 292.5, 337.5),
]
UNKNOWN_DIRECTION = "Unknown"
SQL_FUNCTIONS = ("get_wind_direction", "get_wind_category")

# Speed bands: Light below 11; then (label, low, high) inclusive at both ends;
# anything else is the fallback band.
LIGHT = ("Light", 11)
SPEED_BANDS = [
    ("Moderate", 11, 28),
    ("Strong", 29, 49),
]
FALLBACK_BAND = "Gale"


def wind_direction(bearing: Column | str) -> Column:
    """Compass sector (N, NE, ... NW) of a bearing in degrees; NULL gives 'Unknown'."""
    deg = (F.col(bearing) if isinstance(bearing, str) else bearing).cast("double")
    label, north_from, north_to = NORTH
    expr = F.when((deg >= north_from) | (deg < north_to), F.lit(label))
    for name, low, high in COMPASS_SECTORS:
        expr = expr.when((deg >= low) & (deg < high), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_DIRECTION))


def wind_speed_category(speed: Column | str, contiguous: bool = False) -> Column:
    """Speed band (Light, Moderate, Strong, Gale) of a wind speed.

    By default the bands are the inclusive ranges above, so speeds between
    28 and 29 and NULL speeds fall to Gale. With ``contiguous`` each band runs
    up to the next band's lower limit (28.5 is Moderate) and a NULL speed
    stays NULL.
    """
    value = (F.col(speed) if isinstance(speed, str) else speed).cast("double")
    light_label, light_below = LIGHT
    expr = F.when(value < light_below, F.lit(light_label))
    if contiguous:
        uppers = [band[1] for band in SPEED_BANDS[1:]]
        for (name, low, high), next_low in zip(SPEED_BANDS, uppers + [None]):
            cond = (value >= low) & ((value < next_low) if next_low is not None else (value <= high))
            expr = expr.when(cond, F.lit(name))
        return expr.when(value.isNotNull(), F.lit(FALLBACK_BAND))
    for name, low, high in SPEED_BANDS:
        expr = expr.when(value.between(low, high), F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_BAND))


def direction_sql(arg: str) -> str:
    """The SQL CASE expression equivalent to :func:`wind_direction`."""
    label, north_from, north_to = NORTH
    parts = [f"WHEN {arg} >= {north_from} OR {arg} < {north_to} THEN '{label}'"]
    parts += [f"WHEN {arg} >= {low} AND {arg} < {high} THEN '{name}'"
              for name, low, high in COMPASS_SECTORS]
    return "CASE " + " ".join(parts) + f" ELSE '{UNKNOWN_DIRECTION}' END"


def category_sql(arg: str) -> str:
    """The SQL CASE expression equivalent to :func:`wind_speed_category`."""
    light_label, light_below = LIGHT
    parts = [f"WHEN {arg} < {light_below} THEN '{light_label}'"]
    parts += [f"WHEN {arg} BETWEEN {low} AND {high} THEN '{name}'"
              for name, low, high in SPEED_BANDS]
    return "CASE " + " ".join(parts) + f" ELSE '{FALLBACK_BAND}' END"


def register_sql_functions(spark: SparkSession) -> None:
    """Make the classifiers callable from SQL as get_wind_direction and get_wind_category.

    They are SQL functions, so the optimizer inlines them; they work in select
    lists and in join conditions.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION get_wind_direction(deg DOUBLE) "
              f"RETURNS STRING RETURN {direction_sql('deg')}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION get_wind_category(speed DOUBLE) "
              f"RETURNS STRING RETURN {category_sql('speed')}")
