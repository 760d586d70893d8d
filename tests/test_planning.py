"""Neighbours, warnings, frost-free seasons and broken deliveries against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans.planning import open_ground_season, warning_reliability
from isobar.plans.quality import stale_forecast_periods
from isobar.schemas import DAILY_FEED, conform

DAY0 = dt.date(2026, 1, 1)


def km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_nearest(points, count):
    return {(i, j): (rank, d) for i, a in points.items()
            for rank, (d, j) in enumerate(sorted((round(km(a, b), 6), j) for j, b in points.items() if j != i)[:count], 1)}


def made_up_points():
    rng = random.Random(2)
    points = {f"town{i:03}": (rng.gauss(-2, 0.05), rng.gauss(53, 0.05)) for i in range(150)}
    points |= {f"far{i:02}": (rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(40)}
    points |= {"pole n": (10.0, 90.0), "pole n2": (-170.0, 89.9), "pole s": (0.0, -90.0), "east": (179.99, 10.0), "west": (-179.99, 10.0)}
    points |= {f"same{i:02}": (5.0, 5.0) for i in range(30)}  # many at one position
    points |= {"mid": (20.0, 0.0), "mid e": (21.0, 0.0), "mid w": (19.0, 0.0), "mid n": (20.0, 1.0), "mid s": (20.0, -1.0)}
    return points


def made_up_daily(spark, sectors=9, n=900, seed=4):
    """A small daily feed with corrections, repeats, missing values and several spellings of a sector."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        s = rng.randrange(sectors)
        day = DAY0 + dt.timedelta(days=rng.choice([rng.randrange(12), rng.randrange(364)]))
        issued = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=rng.choice([0, 24, 48, 60, 96, 144, 170, -3]))
        rows.append((
            rng.choice([f"S{s} 1", f"s{s}1", f"S{s} 1 "]) if rng.random() > 0.02 else None, day, issued if rng.random() > 0.03 else None,
            rng.choice([None, "3.10", "-1.00", "4.25", "7.00"]), rng.choice([None, "0.00", "-0.10", "2.00", "5.00"]), rng.choice([None, 999, 1000, 40]),
            rng.choice([None, "5.00", "28.50", "30.00", "60.00"]), rng.choice(["5.00", "11.00"]),
            "POINT(x)" if s == 8 else f"POINT({s * 1.5} {50 + s % 3})" if rng.random() > 0.1 else None))
    rows += rng.sample(rows, n // 20)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "pc_sect string, validity_date date, issued_at timestamp_ntz, max_temperature_day string,"
                                  "min_temperature_night string, visibility_approx_local_midnight int, wind_speed_approx_local_midday string,"
                                  "wind_speed_approx_local_midnight string, point string")
    daily = conform(frame, DAILY_FEED).repartition(5).cache()
    return daily, daily.collect()


def code(text):
    return re.sub(r"\s+", "", text).upper()


def newest_by_day(rows, key):
    groups = defaultdict(list)
    for r in rows:
        if r.pc_sect is not None:
            groups[key(r.pc_sect), r.validity_date].append(r)
    order = lambda r: r.issued_at or dt.datetime.max
    return {k: [r for r in group if order(r) == max(map(order, group))] for k, group in groups.items()}


def plain_warnings(rows):
    strong = lambda speed: speed is None or float(speed) > 28  # in these rows
    return {"fog": any((r.visibility_approx_local_midnight if r.visibility_approx_local_midnight is not None else 9999) < 1000 for r in rows),
            "wind": any(strong(r.wind_speed_approx_local_midday) or strong(r.wind_speed_approx_local_midnight) for r in rows),
            "freeze_thaw": any(r.max_temperature_day is not None and r.min_temperature_night is not None
                               and r.max_temperature_day > 0 > r.min_temperature_night for r in rows)}


def test_warning_reliability(spark):
    daily, rows = made_up_daily(spark)
    issues = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.pc_sect is not None and r.issued_at is not None:
            issues[r.pc_sect, r.validity_date][r.issued_at].append(r)
    expected = {(w, n): [0, 0, 0, 0] for w in ("fog", "wind", "freeze_thaw") for n in range(7)}
    for (_, day), by_issue in issues.items():
        final = plain_warnings(by_issue[max(by_issue)])
        for n in range(7):
            known = [i for i in by_issue if i <= dt.datetime.combine(day - dt.timedelta(days=n), dt.time())]
            if known:
                then = plain_warnings(by_issue[max(known)])
                for w in then:
                    expected[w, n][0] += 1
                    expected[w, n][1] += then[w] and final[w]
                    expected[w, n][2] += then[w] and not final[w]
                    expected[w, n][3] += final[w] and not then[w]
    found = warning_reliability(daily)
    assert {(r.warning, r.days_ahead): [*r[2:]] for r in found.collect()} == expected
    assert [tuple(r)[2:] for r in warning_reliability(daily.limit(0)).collect()] == [(0, 0, 0, 0)] * 21


def test_open_ground_season(spark):
    daily, rows = made_up_daily(spark, sectors=3, n=1500)
    one_frost = [("only 1", dt.date(2025, 3, 3), None, "-1.00"), ("none", dt.date(2024, 7, 1), None, "0.00")]
    extra = conform(spark.createDataFrame(one_frost, "pc_sect string, validity_date date, issued_at timestamp_ntz, min_temperature_night string"), DAILY_FEED)
    days = newest_by_day(rows + extra.collect(), code)
    expected = {}
    for sector, year in {(s, d.year) for s, d in days}:
        mine = {d: [r.min_temperature_night for r in found] for (s, d), found in days.items() if (s, d.year) == (sector, year)}
        frost = [d for d, found in mine.items() if any(m is not None and m < 0 for m in found)]
        spring = max((d for d in frost if d.month <= 6), default=None)
        autumn = min((d for d in frost if d.month > 6), default=None)
        between = [spring + dt.timedelta(days=i) for i in range(1, (autumn - spring).days)] if spring and autumn else None
        unknown = between and sum(all(m is None for m in mine.get(d, [])) for d in between)
        expected[sector, year] = (spring, autumn, None if between is None else len(between), 0 if between == [] else unknown)
    found = open_ground_season(daily.unionByName(extra).repartition(7)).collect()
    assert {(r.sector, r.year): tuple(r)[2:] for r in found} == expected
    assert expected["ONLY1", 2025] == (dt.date(2025, 3, 3), None, None, None) and any(e[2] for e in expected.values())


def test_stale_periods(spark):
    t0, hour = dt.datetime(2026, 3, 1, 23, 30), dt.timedelta(hours=1)
    rng = random.Random(6)
    rows = [(rng.choice(["A 1", "a1 "]), t0 + hour * h) for h in (0, 1, 48, 97, 97 + 47.99, 300)]
    rows += [("B", t0 + hour * h) for h in (0, 252)] + [("C", t0 + hour * 252.5), (None, t0 + hour * 999), ("D", None)]
    rows += [(f"R{rng.randrange(4)}", t0 + hour * rng.uniform(0, 300)) for _ in range(60)]
    feeds = {"daily": rows + rows[:20], "hourly": [("A1", t0), ("B", t0 + 48 * hour)], "three_hourly": []}
    expected = set()
    for feed, issued in feeds.items():
        by_sector = defaultdict(set)
        for s, t in issued:
            if s is not None and t is not None:
                by_sector[code(s)].add(t)
        last = max(set().union(*by_sector.values()), default=None)
        for s, times in by_sector.items():
            times = sorted(times)
            for a, b in zip(times, times[1:] + [None]):
                gap = (b or last) - a
                if gap >= 48 * hour:
                    expected.add((feed, s, a, b, round(gap / hour, 6)))
    frames = {k: spark.createDataFrame(v, "pc_sect string, issued_at timestamp_ntz").repartition(3) for k, v in feeds.items()}
    found = [(*tuple(r)[:4], round(r.gap_hours, 6)) for r in stale_forecast_periods(frames).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("hourly", "A1", t0, None, 48.0) in expected and any(e[:2] == ("daily", "B") and e[3] is None for e in expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_planning_jobs_run_over_the_feeds(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert jobs.warning_reliability(spark, source).count() == 21
    sectors = jobs.daily(spark, source).where("pc_sect IS NOT NULL").select(F.upper(F.regexp_replace("pc_sect", r"\s", ""))).distinct().count()
    assert jobs.open_ground_season(spark, source).select("sector").distinct().count() == sectors
    pairs = jobs.neighbour_sector_correlation(spark, source)
    assert pairs.groupBy("sector").count().where("count != 5").isEmpty() and not pairs.where("correlation > 0").isEmpty()
    assert jobs.stale_forecast_periods(spark, source).where("gap_hours < 48").isEmpty()
