"""Incremental merges end where a full refresh over all rows ends."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans.forecasts import daily_with_previous_avg
from isobar.plans.incremental import IncrementalStar
from isobar.plans.star import build_star, flatten_star
from isobar.sources.store import TableStore
from tests.golden import frames, star_from


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_any_batch_boundaries_give_the_full_refresh(spark, scratch, tmp_path_factory):
    daily, hourly = frames(spark)
    full = flatten_star(star_from(spark, str(tmp_path_factory.mktemp("full"))))
    target = IncrementalStar(spark, f"{scratch}/inc")
    # Newest issues first, so the older rows of the second batch arrive late.
    late = F.col("issued_at") < F.lit("2024-02-27 00:00:00").cast("timestamp_ntz")
    target.apply("b1", daily.filter(~late), hourly.filter(~late))
    target.apply("b2", daily.filter(late), hourly.filter(late))
    assert target.apply("b2", daily.filter(late), hourly.filter(late)) is None
    assert target.applied_batches() == ["b1", "b2"]
    assert _rows(flatten_star(target.star())) == _rows(full)


def test_a_batch_is_read_once(spark, scratch):
    """A batch may come from a stream or a costly filter, which every further reading would run again."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    daily, hourly = frames(spark)
    target = IncrementalStar(spark, scratch)
    for batch_id in ("b1", "b2"):
        target.apply(batch_id, *[rows.mapInArrow(counted, rows.schema) for rows in (daily, hourly)])
    assert read.value == 2 * (daily.count() + hourly.count())


def test_keys_are_not_renumbered(spark, scratch):
    daily, hourly = frames(spark)
    target = IncrementalStar(spark, scratch)
    target.apply("b1", daily.filter(F.col("pc_sect") == "B"), hourly.filter(F.col("pc_sect") == "B"))
    before = {tuple(r) for r in target.star().dim_location.collect()}
    target.apply("b2", daily.filter(F.col("pc_sect") == "A"), hourly.filter(F.col("pc_sect") == "A"))
    after = {tuple(r) for r in target.star().dim_location.collect()}
    assert before <= after and len(after) == 2


def test_registered_replay_equals_build_star(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert _rows(jobs.incremental_star_refresh(spark, folder)) == _rows(jobs.build_star(spark, folder))


def test_a_batch_rewrites_only_the_months_it_touches(spark, scratch):
    import os

    daily, hourly = frames(spark)
    target = IncrementalStar(spark, scratch)
    target.apply("b1", daily, hourly)
    march = F.month("validity_date") == 3
    v2 = target.apply("b2", daily.filter(march).withColumn("issued_at", F.col("issued_at") + F.expr("INTERVAL 1 DAYS")),
                      hourly.limit(0))
    written = sorted(os.listdir(os.path.join(scratch, v2, "latest_daily")))
    assert [d for d in written if d.startswith("_month=")] == ["_month=202403"]
    months = target.store.meta(v2)["months"]["latest_daily"]
    assert months["202403"] == v2 and months["202402"] != v2
    full = star_from(spark, f"{scratch}-full", daily=None)
    assert target.star().fact.count() == full.fact.count()


def _issued(df, day):
    return df.withColumn("issued_at", F.col("issued_at") + F.expr(f"INTERVAL {day} DAYS"))


def test_a_new_mean_reaches_the_next_stored_date_alone(spark, scratch):
    import os

    daily, hourly = frames(spark)
    target = IncrementalStar(spark, scratch, keep_stored_ties=True)
    v1 = target.apply("b1", daily, hourly)
    assert {r.change for r in target.changes().collect()} == {"added"}
    # 29 February becomes warmer; the next stored date is 2 March. All later dates stay as they are.
    warmer = _issued(hourly.where("pc_sect = 'A' AND to_date(validity_date_and_time) = DATE'2024-02-29'"), 1)
    v2 = target.apply("b2", daily.limit(0), warmer.withColumn("screen_temperature", F.lit("9.51").cast("decimal(6,2)")))
    assert sorted((str(r.validity_date), r.change, float(r.daily_avg), float(r.delta)) for r in target.changes().collect()) == [
        ("2024-02-29", "mean", 9.51, 8.5), ("2024-03-02", "delta", -2.0, 11.51)]
    months = target.store.meta(v2)["months"]["fact_weather_forecast"]
    assert months == {"202402": v2, "202403": v2}
    # A repeated issue changes nothing, so no month of the fact is written.
    v3 = target.apply("b3", daily.where("pc_sect = 'B'"), hourly.limit(0))
    assert target.changes().isEmpty() and target.store.meta(v3)["months"]["fact_weather_forecast"] == months
    assert not os.path.exists(os.path.join(scratch, v3, "fact_weather_forecast")) and v1 != v3


def test_a_date_bound_report_reads_only_its_months(spark, scratch):
    import datetime as dt

    daily, hourly = frames(spark)
    target = IncrementalStar(spark, scratch)
    target.apply("b1", daily, hourly)
    march = target.star(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert {f.split("_month=")[1][:6] for f in march.fact.inputFiles()} == {"202403"}
    assert march.fact.count() == target.star().fact.where("dim_date_key > 20240300").count() > 0


def test_moved_centres_and_new_labels_reach_all_their_rows(spark, scratch, tmp_path_factory):
    daily, hourly = frames(spark)
    a_day = daily.where("pc_sect = 'A' AND validity_date = DATE'2024-03-04'")
    moved = _issued(a_day, 1).withColumn("point", F.lit("POINT(-2.2 57.1)"))
    relabelled = _issued(a_day, 2).withColumn("significant_weather_type_day", F.lit("partly cloudy"))
    batches = [(daily, hourly), (moved, hourly.limit(0)), (relabelled, hourly.limit(0)), (_issued(daily, 3), _issued(hourly, 3))]
    target = IncrementalStar(spark, scratch)
    for i, (d, h) in enumerate(batches):
        target.apply(str(i), d, h)
        every_d, every_h = batches[0]
        for more_d, more_h in batches[1:i + 1]:
            every_d, every_h = every_d.union(more_d), every_h.union(more_h)
        full = build_star(spark, every_d, every_h, TableStore(spark, str(tmp_path_factory.mktemp("full"))))
        assert _rows(flatten_star(target.star())) == _rows(flatten_star(full)), i
        assert target.star().fact.select("id").distinct().count() == full.fact.count()


def test_late_delivery_ends_at_a_full_refresh(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    start, end = "TIMESTAMP_NTZ'2026-06-24'", "TIMESTAMP_NTZ'2026-07-01'"
    late = F.coalesce(F.expr(f"issued_at >= {start} AND issued_at < {end}"), F.lit(False))
    columns = ["pc_sect", "validity_date", "issued_at", "daily_avg", "delta"]
    before, after = ({(r.pc_sect, r.validity_date): tuple(r)[2:] for r in daily_with_previous_avg(d, h).select(*columns).collect() if r.pc_sect is not None}
                     for d, h in ((jobs.daily(spark, source).where(~late), jobs.hourly(spark, source).where(~late)),
                                  (jobs.daily(spark, source), jobs.hourly(spark, source))))

    def kind(key):
        if key not in before:
            return "added"
        return next((name for name, a, b in zip(("revised", "mean", "delta"), before[key], after[key]) if a != b), None)

    expected = {(*key, kind(key), *values) for key, values in after.items() if kind(key)}
    found = [tuple(r) for r in jobs.late_delivery_merge(spark, source).collect()]
    assert len(found) == len(expected) and set(found) == expected and {f[2] for f in found} >= {"added", "revised", "mean"}


def test_a_month_is_written_as_one_small_file(spark, scratch):
    target = IncrementalStar(spark, f"{scratch}/star")
    target.apply("all", *frames(spark))
    for table in ("latest_daily", "latest_hourly", "fact_weather_forecast"):
        months = [list(month.glob("*.parquet")) for month in Path(scratch).glob(f"star/v*/{table}/_month=*")]
        assert months and all(len(files) == 1 for files in months), table
