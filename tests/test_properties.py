"""Property tests on generated feeds, checked against brute-force Python versions.

The feeds are made up for the tests: a few sector texts (including a lower-case
and a trailing-space spelling and NULL), a few validity hours, issue times with
ties and NULLs, NULL temperatures and exact repeats.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isobar.plans import forecasts
from isobar.schemas import HOURLY_FEED

SECTORS = ["QA1 1", "qa1 1", "QA1 1 ", "QB2 2", None]
HOURS = [dt.datetime(2026, 3, 1, h) for h in (0, 6, 23)] + [dt.datetime(2026, 3, 2, 5)]
ISSUES = [None, dt.datetime(2026, 2, 27, 9), dt.datetime(2026, 2, 28, 9), dt.datetime(2026, 3, 1, 2)]
TEMPS = [None, Decimal("-1.25"), Decimal("0.00"), Decimal("1.01"), Decimal("1.00"), Decimal("7.35")]

row = st.tuples(st.sampled_from(SECTORS), st.sampled_from(HOURS), st.sampled_from(ISSUES),
                st.sampled_from(TEMPS), st.sampled_from(["POINT(1 2)", None]))
feeds = st.lists(row, min_size=0, max_size=40).flatmap(
    lambda rows: st.just(rows + rows[: len(rows) // 4]))

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _newest(rows):
    """Brute force: per key, NULL issue newest, then latest issue, then largest other values."""
    def order(r):
        _, _, issued, temp, point = r
        return (issued is None, issued or dt.datetime.min,
                temp is not None, temp if temp is not None else 0,
                point is not None, point or "")
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def _mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    return (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SETTINGS
@given(feeds)
def test_newest_hourly_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, HOURLY_FEED)
    got = {(r.pc_sect, r.validity_date_and_time): tuple(r) for r in forecasts.latest_hourly(df).collect()}
    assert got == {k: tuple(v) for k, v in _newest(rows).items()}


@SETTINGS
@given(feeds)
def test_daily_mean_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, HOURLY_FEED).repartition(3)
    got = {(r.pc_sect, r.v_date): r.daily_avg for r in forecasts.daily_avg_temperature(df).collect()}
    by_day = {}
    for (sect, hour), r in _newest(rows).items():
        by_day.setdefault((sect, hour.date()), []).append(r[3])
    assert got == {k: _mean(v) for k, v in by_day.items()}
