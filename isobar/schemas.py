"""Declared schemas of the feeds and of the star, and strict conformance.

Feeds arrive with whatever column case the provider uses; staging maps each
declared column to its source column case-insensitively and casts it to the
declared type. A value that does not fit its declared type fails the job
instead of silently becoming NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

D62 = T.DecimalType(6, 2)
D60 = T.DecimalType(6, 0)
D30 = T.DecimalType(3, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOURLY_FEED = _schema(
    ("pc_sect", T.StringType()),
    ("validity_date_and_time", T.TimestampNTZType()),
    ("issued_at", T.TimestampNTZType()),
    ("screen_temperature", D62),
    ("point", T.StringType()),
)

DAILY_FEED = _schema(
    ("pc_sect", T.StringType()),
    ("validity_date", T.DateType()),
    ("issued_at", T.TimestampNTZType()),
    ("max_temperature_day", D62),
    ("min_temperature_night", D62),
    ("max_feels_like_temperature_day", D62),
    ("min_feels_like_temperature_night", D62),
    ("visibility_approx_local_midday", T.IntegerType()),
    ("visibility_approx_local_midnight", T.IntegerType()),
    ("significant_weather_day", T.IntegerType()),
    ("significant_weather_type_day", T.StringType()),
    ("significant_weather_night", T.IntegerType()),
    ("significant_weather_type_night", T.StringType()),
    ("wind_speed_approx_local_midday", D62),
    ("wind_direction_approx_local_midday", T.DoubleType()),
    ("wind_speed_approx_local_midnight", D62),
    ("wind_direction_approx_local_midnight", T.DoubleType()),
    ("point", T.StringType()),
)

THREE_HOURLY_FEED = _schema(
    ("pc_sect", T.StringType()),
    ("validity_date_and_time", T.TimestampNTZType()),
    ("issued_at", T.TimestampNTZType()),
    ("screen_temperature", D62),
    ("feels_like_temperature", D62),
    ("wind_speed", D62),
    ("wind_gust", D62),
    ("wind_direction", T.DoubleType()),
    ("visibility", T.IntegerType()),
    ("significant_weather", T.IntegerType()),
    ("significant_weather_type", T.StringType()),
    ("precipitation_probability", T.IntegerType()),
    ("point", T.StringType()),
)

DIM_LOCATION = _schema(
    ("location_key", T.IntegerType()),
    ("postcode", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)

DIM_WEATHER_TYPE = _schema(
    ("weather_type_key", T.IntegerType()),
    ("weather_type_code", T.IntegerType()),
    ("weather_description", T.StringType()),
)

DIM_DATE = _schema(
    ("date_key", T.IntegerType()),
    ("date", T.DateType()),
    ("day", T.IntegerType()),
    ("week_day", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("season", T.StringType()),
)

DIM_WIND_TYPE = _schema(
    ("wind_type_key", T.IntegerType()),
    ("wind_direction", T.StringType()),
    ("wind_speed_category", T.StringType()),
)

FACT_WEATHER_FORECAST = _schema(
    ("id", T.LongType()),
    ("max_temperature_day", D62),
    ("min_temperature_night", D62),
    ("avg_temperature_day", D62),
    ("past_day_temperature_delta", D62),
    ("max_feels_like_temperature_day", D62),
    ("min_feels_like_temperature_night", D62),
    ("visibility_midday", D60),
    ("visibility_midnight", D60),
    ("wind_direction_midday", D30),
    ("wind_direction_midnight", D30),
    ("wind_speed_midday", D62),
    ("wind_speed_midnight", D62),
    ("dim_date_key", T.IntegerType()),
    ("dim_location_key", T.IntegerType()),
    ("dim_weather_type_key_midday", T.IntegerType()),
    ("dim_weather_type_key_midnight", T.IntegerType()),
    ("dim_wind_type_key_midday", T.IntegerType()),
    ("dim_wind_type_key_midnight", T.IntegerType()),
    ("forecast_issued_at", T.TimestampNTZType()),
)

STAR_SCHEMAS = {
    "dim_location": DIM_LOCATION,
    "dim_weather_type": DIM_WEATHER_TYPE,
    "dim_date": DIM_DATE,
    "dim_wind_type": DIM_WIND_TYPE,
    "fact_weather_forecast": FACT_WEATHER_FORECAST,
}


def strict_cast(column: Column, dtype: T.DataType, name: str, source: T.DataType | None = None) -> Column:
    """Cast ``column`` to ``dtype``, failing the task when a value does not fit.

    ``try_cast`` gives NULL for a value that cannot be represented; a NULL
    result from a non-NULL input raises instead of being stored. With the type
    of a ``source`` other than text, so does a value that the cast would change,
    such as 3.7 as an integer or a time of day as a date.
    """
    converted = column.try_cast(dtype)
    lost = converted.isNull()
    if source is not None and not isinstance(source, T.StringType) and not isinstance(dtype, T.StringType):
        lost = lost | (converted.try_cast(source) != column)
    return F.when(
        column.isNotNull() & lost,
        F.raise_error(F.concat(F.lit(f"value of {name} does not fit {dtype.simpleString()}: "),
                               column.cast("string"))),
    ).otherwise(converted).cast(dtype)


def conform(df: DataFrame, schema: T.StructType, strict: bool = True,
            require_all: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, in schema order.

    Names are matched case-insensitively. Columns absent from ``df`` become
    typed NULLs, or raise when ``require_all``. Values are cast to the
    declared types, failing on overflow when ``strict``.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing and require_all:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    out = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{source}`")
        if df.schema[source].dataType == field.dataType:
            out.append(col.alias(field.name))
        elif strict:
            out.append(strict_cast(col, field.dataType, field.name, df.schema[source].dataType).alias(field.name))
        else:
            out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)
