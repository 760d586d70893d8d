"""A small hand-worked forecast feed and helpers to build a star from it.

Sector A sits at POINT(-2.1 57.1) and B at POINT(-0.1 51.5); dates are in
2024 (a leap year). Weather codes: 1 Clear, 3 Partly Cloudy, 6 Fog, 12 Rain,
13 Snow. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from isobar.plans.star import build_star
from isobar.schemas import DAILY_FEED, HOURLY_FEED
from isobar.sources.store import TableStore

A, B = "A", "B"
POINTS = {A: "POINT(-2.1 57.1)", B: "POINT(-0.1 51.5)"}
LABELS = {1: "Clear", 3: "Partly Cloudy", 6: "Fog", 12: "Rain", 13: "Snow", None: None}


def d(text):
    return dt.date.fromisoformat(f"2024-{text}")


def ts(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def dec(x):
    return None if x is None else Decimal(str(x))


# sector, date, issued, max, min, feels max, feels min, vis day, vis night,
# code day, code night, speed day, speed night, bearing day, bearing night
DAILY_ROWS = [
    (A, "02-28", "02-26 06:00", 1, -1, 0, -2, 100, 100, 13, 13, 40, 40, 225, 225),
    (A, "02-28", "02-27 10:30", 10, 2, 8, 0, 20000, 499, 1, 6, 5, 10.99, 0, 337.5),
    (A, "02-29", "02-27 10:30", 18, 9, 17.5, 8, 10000, 500, 3, 3, 10, 5, 22.5, 90),
    (A, "03-02", "02-27 10:30", 20, 12, 19, 11, 15000, 1000, 1, 1, 28.5, 11, 180, 180),
    (A, "03-03", "02-27 10:30", 12, -1, 9, -4, 8000, 999, 12, 6, 29, 49, 270, 270),
    (A, "03-04", "02-27 10:30", 7, 1, 7, 0, 12000, 5000, 3, 12, 3, 50, 360, 45),
    (B, "02-28", "02-28 10:30", None, 3, None, 1, 30000, 200, 12, None, None, 28, None, 135),
]

HOURLY_ROWS = [
    (A, "02-28 00:00", "02-26 06:00", 50.00),
    (A, "02-28 00:00", "02-27 10:30", 1.00),
    (A, "02-28 12:00", "02-26 06:00", 1.01),
    (A, "02-29 12:00", "02-27 10:30", 4.51),
    (A, "03-01 12:00", "02-27 10:30", 30.00),
    (A, "03-02 12:00", "02-27 10:30", -2.00),
    (A, "03-04 12:00", "02-27 10:30", 6.00),
    (B, "02-28 12:00", "02-28 10:30", 5.00),
]


def daily_dicts():
    out = []
    for (s, day, issued, mx, mn, fmx, fmn, vd, vn, cd, cn, sd, sn, bd, bn) in DAILY_ROWS:
        out.append({
            "pc_sect": s, "validity_date": d(day), "issued_at": ts(issued),
            "max_temperature_day": dec(mx), "min_temperature_night": dec(mn),
            "max_feels_like_temperature_day": dec(fmx), "min_feels_like_temperature_night": dec(fmn),
            "visibility_approx_local_midday": vd, "visibility_approx_local_midnight": vn,
            "significant_weather_day": cd, "significant_weather_type_day": LABELS[cd],
            "significant_weather_night": cn, "significant_weather_type_night": LABELS[cn],
            "wind_speed_approx_local_midday": dec(sd),
            "wind_direction_approx_local_midday": None if bd is None else float(bd),
            "wind_speed_approx_local_midnight": dec(sn),
            "wind_direction_approx_local_midnight": None if bn is None else float(bn),
            "point": POINTS[s],
        })
    return out


def hourly_dicts():
    return [{"pc_sect": s, "validity_date_and_time": ts(v), "issued_at": ts(i),
             "screen_temperature": dec(t), "point": POINTS[s]} for s, v, i, t in HOURLY_ROWS]


def frames(spark, daily=None, hourly=None):
    daily = daily_dicts() if daily is None else daily
    hourly = hourly_dicts() if hourly is None else hourly
    drows = [tuple(r[f.name] for f in DAILY_FEED.fields) for r in daily]
    hrows = [tuple(r[f.name] for f in HOURLY_FEED.fields) for r in hourly]
    return spark.createDataFrame(drows, DAILY_FEED), spark.createDataFrame(hrows, HOURLY_FEED)


def star_from(spark, root, daily=None, hourly=None):
    ddf, hdf = frames(spark, daily, hourly)
    return build_star(spark, ddf, hdf, TableStore(spark, root))
