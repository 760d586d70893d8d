"""Relational operators: newest row per key, dense keys, runs of dates, the table store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isobar.operators import consecutive_date_runs, dense_keys, latest_per_key
from isobar.sources.store import TableStore


def test_latest_per_key_null_version_is_newest_and_ties_are_stable(spark):
    rows = [("k1", None, 1), ("k1", dt.datetime(2026, 1, 2), 2), ("k2", dt.datetime(2026, 1, 1), 3),
            ("k2", dt.datetime(2026, 1, 1), 5), ("k2", dt.datetime(2025, 1, 1), 9), (None, None, 7),
            (None, dt.datetime(2026, 1, 1), 8)]
    df = spark.createDataFrame(rows, "k string, v timestamp_ntz, x int")
    got = {r.k: (r.v, r.x) for r in latest_per_key(df, ["k"], "v").collect()}
    assert got == {"k1": (None, 1), "k2": (dt.datetime(2026, 1, 1), 5), None: (None, 7)}
    shuffled = latest_per_key(df.repartition(5).orderBy(F.rand(3)), ["k"], "v")
    assert sorted(map(tuple, shuffled.collect()), key=str) == \
        sorted(map(tuple, latest_per_key(df, ["k"], "v").collect()), key=str)


@pytest.mark.parametrize("rows_per_partition", [1_000_000, 7])
def test_dense_keys_equal_a_global_row_number(spark, rows_per_partition):
    values = [(f"s{i % 13}", i % 5 if i % 11 else None) for i in range(60)]
    df = spark.createDataFrame(values, "a string, b int").distinct()
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    keyed = dense_keys(df, "k", order, start=10, rows_per_partition=rows_per_partition)
    expected = df.withColumn("k", (F.row_number().over(Window.orderBy(*order)) + 9).cast("int"))
    assert sorted(map(tuple, keyed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_consecutive_date_runs(spark):
    days = [("p", dt.date(2026, 1, d)) for d in (1, 2, 3, 5, 6, 9)] + [("q", dt.date(2026, 1, 1))]
    df = spark.createDataFrame(days, "p string, day date")
    runs = consecutive_date_runs(df, ["p"], "day").groupBy("p", "run_start").count().collect()
    assert sorted((r.p, r.run_start.day, r["count"]) for r in runs) == [
        ("p", 1, 3), ("p", 5, 2), ("p", 9, 1), ("q", 1, 1)]


def test_store_publishes_only_committed_versions(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.latest_version() is None
    first = store.new_version()
    store.write(first, "t", spark.range(3))
    assert store.latest_version() is None
    store.commit(first, {"note": "one"})
    second = store.new_version()
    store.write(second, "t", spark.range(5))
    assert store.latest_version() == first
    assert store.read("t").count() == 3
    store.commit(second)
    assert store.read("t").count() == 5
    assert store.meta(first) == {"note": "one"}
    assert store.committed_versions() == [first, second]


def test_command_line_lists_every_job():
    from isobar.__main__ import job_names
    names = job_names()
    assert {"build_star", "fog_risk", "streaming_latest_daily", "forecast_convergence"} <= set(names)
    assert "refresh_star" not in names and "daily" not in names


def test_change_log_replays_change_nothing(spark, scratch):
    from pyspark.sql import types as T

    from isobar.streaming.changelog import ChangeLog
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = ChangeLog(spark, scratch, schema, ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    second = spark.createDataFrame([("a", 5)], schema)
    log.write(first, 0)
    log.write(second, 1)
    log.write(second, 1)
    log.write(first.limit(1), 0)
    assert sorted(map(tuple, log.current().collect())) == [("a", 5), ("b", 2)]
    log.compact()
    log.write(spark.createDataFrame([("b", 7)], schema), 2)
    assert sorted(map(tuple, log.current().collect())) == [("a", 5), ("b", 7)]
