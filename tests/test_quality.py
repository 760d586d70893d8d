"""Quarantine, revision history and the star integrity check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans import quality
from tests.golden import daily_dicts, frames, star_from


def test_quarantine_reasons_and_clean_rows(spark):
    rows = daily_dicts()
    # Made-up faults for the test: a missing sector, a broken point, an impossible bearing
    # and a code sent without its label.
    rows[0].update(pc_sect=None, point="POINT(1)")
    rows[1].update(wind_direction_approx_local_midnight=365.0)
    rows[2].update(significant_weather_type_night=None, issued_at=None)
    daily, _ = frames(spark, daily=rows)
    got = sorted((r.reason, r.validity_date.isoformat()) for r in quality.quarantine_bad_rows(daily).collect())
    assert got == [("bad_point", "2024-02-28"), ("bearing_out_of_range", "2024-02-28"),
                   ("code_without_label", "2024-02-29"), ("null_issue", "2024-02-29"),
                   ("null_sector", "2024-02-28")]
    assert quality.clean_daily_rows(daily).count() == len(rows) - 3


def test_revision_history_merge_equals_recompute(spark, data_dir):
    daily = jobs.daily(spark, f"{data_dir}/sf0.001")
    cut = F.lit(dt.datetime(2026, 6, 1)).cast("timestamp_ntz")
    older, newer = daily.filter(F.col("issued_at") < cut), daily.filter(~(F.col("issued_at") < cut))
    merged = quality.merge_revision_history(quality.forecast_revision_history(older), newer)
    full = quality.forecast_revision_history(daily)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    current = full.filter("is_current").groupBy("pc_sect", "validity_date").count()
    assert current.filter(F.col("count") != 1).count() == 0


def test_integrity_of_a_built_star(spark, scratch):
    star = star_from(spark, scratch)
    assert {r.check_name: r.violations for r in quality.star_integrity_check(star).collect()} == {
        "fact_id_repeated": 0, "dim_key_repeated": 0, "location_unresolved": 0, "date_unresolved": 0,
        "weather_unresolved": 0, "wind_unresolved": 0, "negative_delta": 0}
    quality.assert_star_integrity(star)


def test_stored_history_takes_in_new_files_alone(spark, data_dir, scratch):
    from isobar.sources.feeds import feed_path
    from isobar.sources.store import TableStore
    raw = spark.read.parquet(feed_path(f"{data_dir}/sf0.001", "daily"))
    late = F.coalesce(F.col("issued_at") >= F.lit(dt.datetime(2026, 6, 1)).cast("timestamp_ntz"), F.lit(False))
    source, place = f"{scratch}/feeds", f"{scratch}/history"
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for n, part in enumerate((raw.where(~late), raw.where(late)), 1):
        part.coalesce(1).write.mode("append").parquet(feed_path(source, "daily"))
        got = rows(jobs.forecast_revision_history(spark, source, place))
        assert got == rows(quality.forecast_revision_history(jobs.daily(spark, source)))
        # Nothing new: the stored table is returned.
        assert rows(jobs.forecast_revision_history(spark, source, place)) == got
        assert len(TableStore(spark, place).committed_versions()) == n
    assert spark.read.parquet(feed_path(source, "daily")).count() == raw.count()


def test_split_quarantine_writes_both_tables(spark, scratch):
    rows = daily_dicts()
    rows[0].update(pc_sect=None)
    daily, _ = frames(spark, daily=rows)
    quality.split_quarantine(daily, f"{scratch}/bad", f"{scratch}/clean")
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    assert spark.read.parquet(f"{scratch}/clean").count() == len(rows) - 1
