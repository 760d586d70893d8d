"""Streaming jobs end where the batch jobs over the whole table end.

The feed is split into several files (made up from the test tables by issue
month, newest months first, so older issues arrive late) and read one file
per micro-batch. A second run on the same checkpoint after more files arrive
continues without losing or doubling rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isobar import jobs, streaming
from isobar.plans import forecasts


def _split_by_issue_month(df, folder, parts=4):
    tagged = df.withColumn("_m", F.coalesce(F.month("issued_at"), F.lit(0)) % parts)
    for i, m in enumerate(range(parts - 1, -1, -1)):
        tagged.filter(F.col("_m") == m).drop("_m").write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _drop_in(spark, src_dir, dest):
    spark.read.parquet(src_dir).coalesce(1).write.mode("append").parquet(dest)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _same(a, b):
    assert _rows(a) == _rows(b)


@pytest.fixture(scope="module")
def feeds(spark, data_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream-src"))
    folder = f"{data_dir}/sf0.001"
    daily_parts = _split_by_issue_month(jobs.daily(spark, folder), f"{base}/daily")
    hourly_parts = _split_by_issue_month(jobs.hourly(spark, folder), f"{base}/hourly")
    return folder, daily_parts, hourly_parts


def test_latest_daily_over_many_batches_and_a_restart(spark, feeds, scratch):
    folder, daily_parts, _ = feeds
    landing = f"{scratch}/landing"
    for p in daily_parts[:2]:
        _drop_in(spark, p, landing)
    root = f"{scratch}/job"
    streaming.maintain_latest_daily(spark, landing, root, max_files_per_trigger=1)
    for p in daily_parts[2:]:
        _drop_in(spark, p, landing)
    log = streaming.maintain_latest_daily(spark, landing, root, max_files_per_trigger=1)
    assert log.entries().select("batch_id").distinct().count() >= 3
    _same(log.current(), forecasts.latest_daily(jobs.daily(spark, folder)))


def test_daily_avg_state_matches_batch(spark, feeds, scratch):
    folder, _, hourly_parts = feeds
    landing = f"{scratch}/landing"
    for p in hourly_parts:
        _drop_in(spark, p, landing)
    log = streaming.maintain_daily_avg_temperature(spark, landing, f"{scratch}/job",
                                                   max_files_per_trigger=1)
    _same(log.current(), forecasts.daily_avg_temperature(jobs.hourly(spark, folder)))


def test_daily_means_merge_with_the_hours_of_earlier_batches(spark, scratch, monkeypatch):
    def refuse(*args, **kw):
        raise AssertionError("a Python call for each sector and day")
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", refuse)
    columns = "pc_sect string, hour string, issued string, temperature string, point string"
    # Made up for the test: hour 1 is revised, then an older issue of it arrives late; one row has no sector.
    batches = [[("AB1 0", "01", "2026-01-01 05", "4.00", "p"), ("AB1 0", "02", "2026-01-01 05", "8.00", "p"), (None, "01", "2026-01-01 05", "3.00", "p")],
               [("AB1 0", "01", "2026-01-01 07", "5.00", "p"), (None, "02", "2026-01-01 05", "4.00", "p")],
               [("AB1 0", "01", "2026-01-01 06", "9.00", "p"), ("AB1 0", "03", "2026-01-01 06", None, "p")]]
    expected = [{"AB1 0": "6.00", None: "3.00"}, {"AB1 0": "6.50", None: "3.50"}, {"AB1 0": "6.50", None: "3.50"}]
    for rows, means in zip(batches, expected):
        spark.createDataFrame(rows, columns).selectExpr(
            "pc_sect", "CAST(concat('2026-01-02 ', hour, ':00:00') AS timestamp_ntz) AS validity_date_and_time",
            "CAST(concat(issued, ':00:00') AS timestamp_ntz) AS issued_at",
            "CAST(temperature AS decimal(6,2)) AS screen_temperature", "point").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        log = streaming.maintain_daily_avg_temperature(spark, f"{scratch}/landing", f"{scratch}/job")
        assert {r.pc_sect: str(r.daily_avg) for r in log.current().collect()} == means


def test_fog_alerts_and_monitors_match_batch(spark, feeds, scratch):
    folder, daily_parts, hourly_parts = feeds
    landing_d, landing_h = f"{scratch}/d", f"{scratch}/h"
    for p in daily_parts:
        _drop_in(spark, p, landing_d)
    for p in hourly_parts:
        _drop_in(spark, p, landing_h)
    alerts = streaming.current_fog_alerts(
        streaming.maintain_fog_alerts(spark, landing_d, f"{scratch}/fog", max_files_per_trigger=1))
    _same(alerts, jobs.streaming_fog_alerts(spark, folder))
    arrivals = streaming.arrival_counts(
        streaming.maintain_arrival_counts(spark, landing_h, f"{scratch}/arr", max_files_per_trigger=1))
    _same(arrivals, jobs.feed_arrival_counts(spark, folder))
    lead = streaming.maintain_lead_time_monitor(spark, landing_d, f"{scratch}/lead",
                                                max_files_per_trigger=1).current()
    _same(lead, jobs.streaming_lead_time_monitor(spark, folder))


def test_streaming_star_over_many_batches_equals_full_refresh(spark, feeds, scratch):
    from isobar.plans.star import flatten_star
    folder, daily_parts, hourly_parts = feeds
    landing_d, landing_h = f"{scratch}/d", f"{scratch}/h"
    for p in daily_parts:
        _drop_in(spark, p, landing_d)
    for p in hourly_parts:
        _drop_in(spark, p, landing_h)
    target = streaming.maintain_star(spark, landing_d, landing_h, f"{scratch}/star",
                                     max_files_per_trigger=2)
    assert len(target.applied_batches()) >= 2
    _same(flatten_star(target.star()), jobs.build_star(spark, folder))


def test_compacted_log_reads_the_same_table(spark, feeds, scratch):
    folder, daily_parts, _ = feeds
    landing = f"{scratch}/landing"
    for p in daily_parts:
        _drop_in(spark, p, landing)
    log = streaming.maintain_latest_daily(spark, landing, f"{scratch}/job", max_files_per_trigger=1,
                                          compact_every=2)
    assert log.snapshots.latest_version() is not None
    _same(log.current(), forecasts.latest_daily(jobs.daily(spark, folder)))
    log.compact()
    _same(log.current(), forecasts.latest_daily(jobs.daily(spark, folder)))
