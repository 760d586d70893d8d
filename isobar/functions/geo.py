"""Coordinates from well-known-text points such as ``POINT(-4.1179 50.7505)``.

The first number is the longitude and the second the latitude. A NULL point,
or text that is not of that form, gives NULL coordinates rather than an error.
The same numbers written with other digits ("50.75" and "50.7500") read as
equal doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
POINT_PATTERN = r"^\s*POINT\s*\(\s*" + _NUMBER + r"\s+" + _NUMBER + r"\s*\)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(point: Column | str) -> Column:
    """True when the text is ``POINT(x y)`` with two numbers, false otherwise (NULL for NULL)."""
    return _col(point).rlike(POINT_PATTERN)


def _part(point: Column | str, idx: int) -> Column:
    p = _col(point)
    return F.when(p.rlike(POINT_PATTERN),
                  F.regexp_extract(p, POINT_PATTERN, idx).cast("double"))


def point_longitude(point: Column | str) -> Column:
    """Longitude (first number) of a WKT point; NULL when unreadable."""
    return _part(point, 1)


def point_latitude(point: Column | str) -> Column:
    """Latitude (second number) of a WKT point; NULL when unreadable."""
    return _part(point, 2)


def sector_code(pc_sect: Column | str) -> Column:
    """A postcode sector in upper case without white space, so that its spellings are one; NULL for NULL."""
    return F.upper(F.regexp_replace(_col(pc_sect), r"(?U)\s+", ""))
