"""Column expressions shared by the load and the reports.

Every function here returns a plain ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and can be used in
select lists, filters and join conditions alike.
"""

from isobar.functions.calendar import date_key, date_parts, lead_hours, season
from isobar.functions.geo import point_latitude, point_longitude, valid_point
from isobar.functions.wind import (
    register_sql_functions,
    wind_direction,
    wind_speed_category,
)

__all__ = [
    "date_key",
    "date_parts",
    "lead_hours",
    "point_latitude",
    "point_longitude",
    "register_sql_functions",
    "season",
    "valid_point",
    "wind_direction",
    "wind_speed_category",
]
