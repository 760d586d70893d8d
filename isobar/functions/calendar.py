"""Calendar expressions: date keys, date parts, seasons and lead times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month; months not listed are Autumn.
SEASON_MONTHS = [
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
]
OTHER_SEASON = "Autumn"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd (2026-02-28 gives 20260228)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def season(d: Column | str) -> Column:
    """Winter for December to February, Spring March to May, Summer June to August, else Autumn."""
    month = F.month(_col(d))
    expr = None
    for name, months in SEASON_MONTHS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEASON))


def date_parts(d: Column | str) -> list[Column]:
    """day, month, year and quarter of a date, as named integer columns."""
    d = _col(d)
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
    ]


def lead_hours(issued: Column | str, day: Column | str) -> Column:
    """Hour boundaries from ``issued`` to midnight starting ``day``.

    24 * (day - calendar date of issue) - hour of issue, minutes ignored: 10:30
    the day before gives 14, 00:30 the same day 0 and 10:30 the same day -10.
    Works on wall-clock values, so no session time zone is involved.
    """
    issued = _col(issued)
    return (F.datediff(_col(day), F.to_date(issued)).cast("bigint") * 24
            - F.hour(issued).cast("bigint"))


def midnight(day: Column | str) -> Column:
    """Midnight at the start of ``day`` as a timestamp without time zone."""
    return _col(day).cast("timestamp_ntz")


_MICROS_PER_DAY = 86_400_000_000
_EPOCH_DAY = "1970-01-01"


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, ignoring any time zone.

    ``timestamp_diff`` and ``unix_micros`` pass through the session time zone,
    which skips or repeats an hour at clock changes; this counts calendar days
    and time of day directly, so differences are exact wall-clock spans.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * _MICROS_PER_DAY + F.hour(ts).cast("bigint") * 3_600_000_000
            + F.minute(ts).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint"))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a timestamp falls in, as a timestamp without time zone."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
