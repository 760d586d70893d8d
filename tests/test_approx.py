"""Approximate jobs stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans import approx


def test_sectors_per_day_within_five_percent(spark, data_dir):
    daily = jobs.daily(spark, f"{data_dir}/odd")
    est = {r.validity_date: r.approx_sectors for r in approx.approx_sectors_per_day(daily).collect()}
    exact = {r.validity_date: r.n for r in
             daily.groupBy("validity_date").agg(F.count_distinct("pc_sect").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, level, q):
    below = np.mean(values < q)
    at_or_below = np.mean(values <= q)
    return below <= level + 0.01 and at_or_below >= level - 0.01


def test_lead_quantiles_rank_error(spark, data_dir):
    hourly = jobs.hourly(spark, f"{data_dir}/sf0.01")
    leads = np.array([r[0] for r in approx.hourly_lead_hours(hourly).collect()])
    for r in approx.approx_lead_time_quantiles(hourly).collect():
        assert _rank_ok(leads, r.level, r.lead_hours)


def test_temperature_quantiles_rank_error(spark, data_dir):
    hourly = jobs.hourly(spark, f"{data_dir}/odd")
    got = approx.approx_temperature_quantiles_by_sector(hourly).collect()
    newest = jobs.latest_hourly_forecasts(spark, f"{data_dir}/odd") \
        .filter("pc_sect IS NOT NULL AND screen_temperature IS NOT NULL")
    by_sector = {}
    for r in newest.select("pc_sect", F.col("screen_temperature").cast("double")).collect():
        by_sector.setdefault(r[0], []).append(r[1])
    assert {r.pc_sect for r in got} == set(by_sector)
    for r in got:
        values = np.array(by_sector[r.pc_sect])
        for level, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, level, q)


def test_heavy_hitters_are_complete(spark, data_dir):
    hourly = jobs.hourly(spark, f"{data_dir}/odd")
    total = hourly.count()
    exact = {r.pc_sect: r["count"] for r in hourly.groupBy("pc_sect").count().collect() if r.pc_sect}
    got = {r.pc_sect: r.approx_rows for r in approx.heavy_hitter_sectors(hourly).collect()}
    assert {s for s, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[s] >= 0.009 * total and abs(got[s] - exact[s]) <= 0.01 * exact[s] for s in got)
    assert "QX1 1" in got
