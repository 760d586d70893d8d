"""Streaming jobs that keep forecast tables current as feed files arrive.

Each job reads a feed folder as a stream, lets Spark's state store hold what
must be remembered (the newest row per key, counts per key), and writes every micro-batch's changed rows to a
:class:`~isobar.streaming.changelog.ChangeLog`. The stream's checkpoint
records progress; a replayed batch rewrites its own log folder, so a restart
after a stop neither loses nor doubles rows. Late rows are applied however
late they arrive, because no watermark drops them.

Every function takes a ``root`` folder on shared storage that holds the
job's checkpoint and its log, and returns the log. ``compact_every`` folds the
log into a snapshot every so many micro-batches, which keeps reads of the
current table bounded. By default the stream runs
until the files present are consumed (``availableNow``); pass
``processing_time`` to keep it running.

State grows with the number of keys: a row counts however late it arrives, so
no key is ever forgotten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar.functions.calendar import hour_start, lead_hours, wall_clock_micros
from isobar.operators.latest import newest_row_struct
from isobar.plans import incremental
from isobar.plans.forecasts import daily_avg_temperature, latest_hourly
from isobar.schemas import D62, DAILY_FEED, HOURLY_FEED
from isobar.sources.feeds import FEEDS
from isobar.streaming.changelog import ChangeLog
from isobar.streaming.sources import feed_stream

FOG_LIMIT = 1000
DENSE_FOG_LIMIT = 500
LIGHT_WIND_BELOW = 11


def _start(df: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None],
           checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(on_batch)
                .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def _log_batches(log: ChangeLog, compact_every: int | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch handler: write the batch's changes, compacting every ``compact_every`` batches."""
    def on_batch(df: DataFrame, batch_id: int) -> None:
        log.write(transform(df) if transform else df, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact()
    return on_batch


def _newest_updates(stream: DataFrame, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Streaming aggregate: each key's newest row; update mode emits keys that changed.

    The aggregate sorts its input, so rows are dealt out by key first and no task sorts a whole file split.
    """
    agg = stream.repartition(*keys).groupBy(*keys).agg(newest_row_struct(stream, keys, "issued_at").alias("_row"))
    return agg.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c)
                        for c in schema.names])


def maintain_latest(spark: SparkSession, path: str, feed: str, keys: Sequence[str], root: str,
                    processing_time: str | None = None,
                    max_files_per_trigger: int | None = None,
                    compact_every: int | None = None) -> ChangeLog:
    """Keep the newest row per ``keys`` of a feed; an older issue never overwrites a newer one."""
    _, schema = FEEDS[feed]
    log = ChangeLog(spark, f"{root}/log", schema, keys)
    updates = _newest_updates(feed_stream(spark, path, feed, max_files_per_trigger), keys, schema)
    _start(updates, "update", _log_batches(log, compact_every), f"{root}/_checkpoint",
           processing_time)
    return log


def maintain_latest_daily(spark, path, root, **kw) -> ChangeLog:
    """Newest daily forecast per (pc_sect, validity_date)."""
    return maintain_latest(spark, path, "daily", ["pc_sect", "validity_date"], root, **kw)


def maintain_latest_hourly(spark, path, root, **kw) -> ChangeLog:
    """Newest hourly forecast per (pc_sect, validity hour)."""
    return maintain_latest(spark, path, "hourly", ["pc_sect", "validity_date_and_time"], root, **kw)


# -- daily mean of the newest hours ---------------------------------------------

_DAY_MEAN = T.StructType([
    T.StructField("pc_sect", T.StringType()),
    T.StructField("v_date", T.DateType()),
    T.StructField("daily_avg", D62),
])
_HOURS = T.StructType([HOURLY_FEED[name] for name in
                       ("pc_sect", "validity_date_and_time", "issued_at", "screen_temperature")])


def _with_stored_hours(batch: DataFrame, hours: ChangeLog) -> DataFrame:
    """``batch`` and the stored rows of all days that it reaches."""
    day = F.to_date("validity_date_and_time")
    days = batch.select(F.col("pc_sect").alias("_sect"), day.alias("_day")).distinct()
    reached = F.col("pc_sect").eqNullSafe(F.col("_sect")) & day.eqNullSafe(F.col("_day"))
    return batch.unionByName(hours.current().join(days, reached, "left_semi"))


def maintain_daily_avg_temperature(spark: SparkSession, path: str, root: str,
                                   processing_time: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   compact_every: int | None = None) -> ChangeLog:
    """Keep the per-(sector, day) mean of the newest hourly temperatures current.

    A log of its own remembers the newest row of every hour. A micro-batch is merged with the stored hours of its
    days, and the means of these days are computed again from the merged hours.
    """
    hours = ChangeLog(spark, f"{root}/hours", _HOURS, ["pc_sect", "validity_date_and_time"])
    log = ChangeLog(spark, f"{root}/log", _DAY_MEAN, ["pc_sect", "v_date"])
    write_hours, write_means = _log_batches(hours, compact_every), _log_batches(log, compact_every)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_hours(latest_hourly(_with_stored_hours(df, hours) if batch_id else df), batch_id)
        merged = hours.entries(after=batch_id - 1).drop("batch_id")
        write_means(daily_avg_temperature(merged), batch_id)

    rows = feed_stream(spark, path, "hourly", max_files_per_trigger).select(*_HOURS.names)
    _start(rows, "append", on_batch, f"{root}/_checkpoint", processing_time)
    return log


# -- fog alerts -----------------------------------------------------------------

_ALERT = T.StructType([
    T.StructField("pc_sect", T.StringType()),
    T.StructField("validity_date", T.DateType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("visibility_midnight", T.IntegerType()),
    T.StructField("wind_speed_midnight", D62),
    T.StructField("fog_probability_pct", T.IntegerType()),
    T.StructField("is_alert", T.BooleanType()),
])


def fog_alert_rows(newest: DataFrame) -> DataFrame:
    """Alert status of newest daily rows: a score, or a withdrawal (is_alert false)."""
    vis = F.col("visibility_approx_local_midnight")
    speed = F.col("wind_speed_approx_local_midnight")
    score = F.when((vis < DENSE_FOG_LIMIT) & (speed < LIGHT_WIND_BELOW), 2).otherwise(1)
    return newest.select(
        "pc_sect", "validity_date", "issued_at",
        vis.alias("visibility_midnight"), speed.alias("wind_speed_midnight"),
        score.cast("int").alias("fog_probability_pct"),
        F.coalesce(vis < FOG_LIMIT, F.lit(False)).alias("is_alert"))


def maintain_fog_alerts(spark: SparkSession, path: str, root: str,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None,
                        compact_every: int | None = None) -> ChangeLog:
    """Keep fog alerts per (sector, date) in step with the newest daily issue."""
    keys = ["pc_sect", "validity_date"]
    stream = feed_stream(spark, path, "daily", max_files_per_trigger) \
        .filter(F.col("pc_sect").isNotNull())
    updates = _newest_updates(stream, keys, DAILY_FEED)
    log = ChangeLog(spark, f"{root}/log", _ALERT, keys)
    _start(updates, "update", _log_batches(log, compact_every, fog_alert_rows),
           f"{root}/_checkpoint", processing_time)
    return log


def current_fog_alerts(log: ChangeLog) -> DataFrame:
    return log.current().filter(F.col("is_alert")).drop("is_alert")


# -- arrival and lead-time monitors ----------------------------------------------

_ARRIVALS = T.StructType([
    T.StructField("issue_hour", T.TimestampNTZType()),
    T.StructField("pc_sect", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def maintain_arrival_counts(spark: SparkSession, path: str, root: str,
                            processing_time: str | None = None,
                            max_files_per_trigger: int | None = None,
                            compact_every: int | None = None) -> ChangeLog:
    """Rows received per (issue hour, sector) of the hourly feed, updated for late rows."""
    stream = feed_stream(spark, path, "hourly", max_files_per_trigger) \
        .filter(F.col("issued_at").isNotNull())
    counts = stream.groupBy(hour_start("issued_at").alias("issue_hour"),
                            "pc_sect").agg(F.count(F.lit(1)).alias("rows"))
    log = ChangeLog(spark, f"{root}/log", _ARRIVALS, ["issue_hour", "pc_sect"])
    _start(counts, "update", _log_batches(log, compact_every), f"{root}/_checkpoint",
           processing_time)
    return log


def arrival_counts(log: ChangeLog) -> DataFrame:
    """Rows and distinct non-NULL sectors per issue hour."""
    return log.current().groupBy("issue_hour").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("pc_sect").alias("sectors"))


_LEAD_MONITOR = T.StructType([
    T.StructField("issue_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("min_lead", T.LongType()),
    T.StructField("max_lead", T.LongType()),
    T.StructField("negative_leads", T.LongType()),
])


def maintain_lead_time_monitor(spark: SparkSession, path: str, root: str,
                               processing_time: str | None = None,
                               max_files_per_trigger: int | None = None,
                               compact_every: int | None = None) -> ChangeLog:
    """Per issue day of the daily feed: rows, shortest and longest lead, negative leads."""
    stream = feed_stream(spark, path, "daily", max_files_per_trigger) \
        .filter(F.col("issued_at").isNotNull())
    lead = lead_hours("issued_at", "validity_date")
    stats = stream.groupBy(F.to_date("issued_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lead).alias("min_lead"),
        F.max(lead).alias("max_lead"),
        F.count_if(lead < 0).cast("bigint").alias("negative_leads"))
    log = ChangeLog(spark, f"{root}/log", _LEAD_MONITOR, ["issue_date"])
    _start(stats, "update", _log_batches(log, compact_every), f"{root}/_checkpoint", processing_time)
    return log


# -- the whole star as a stream ---------------------------------------------------

def maintain_star(spark: SparkSession, daily_path: str, hourly_path: str, root: str,
                  processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> incremental.IncrementalStar:
    """Run the star load continuously: each micro-batch of either feed is merged and published.

    Both feeds are read as one stream (rows tagged by feed), so every
    micro-batch publishes one consistent star version; the star's own batch
    record makes a replayed micro-batch a no-op.
    """
    target = incremental.IncrementalStar(spark, f"{root}/star")
    daily = feed_stream(spark, daily_path, "daily", max_files_per_trigger) \
        .withColumn("_feed", F.lit("daily"))
    hourly = feed_stream(spark, hourly_path, "hourly", max_files_per_trigger) \
        .withColumn("_feed", F.lit("hourly"))
    both = daily.unionByName(hourly, allowMissingColumns=True)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        target.apply(f"stream-{batch_id:012d}",
                     df.filter(F.col("_feed") == "daily").select(*DAILY_FEED.names),
                     df.filter(F.col("_feed") == "hourly").select(*HOURLY_FEED.names))

    _start(both, "append", on_batch, f"{root}/_checkpoint", processing_time)
    return target
