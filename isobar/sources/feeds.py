"""Reading and staging the forecast feeds.

A feed is read from any Spark source (Parquet by default) and staged: each
declared column is taken by name, matched case-insensitively, and cast to the
declared type, failing on values that do not fit. Nothing is filtered,
deduplicated, trimmed or recased. When the source already has the declared
types, staging is a pure projection, so column pruning and filter pushdown
still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.schemas import DAILY_FEED, HOURLY_FEED, THREE_HOURLY_FEED, conform

# Feed name -> (table name in a source folder, declared schema).
FEEDS = {
    "daily": ("daily_forecasts", DAILY_FEED),
    "hourly": ("hourly_forecasts", HOURLY_FEED),
    "three_hourly": ("three_hourly_forecasts", THREE_HOURLY_FEED),
}


def feed_path(source_dir: str, feed: str) -> str:
    """Path of a feed's Parquet table inside ``source_dir``."""
    table, _ = FEEDS[feed]
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def feed_files(spark: SparkSession, source_dir: str, feed: str) -> dict[str, str]:
    """The files of a feed, each with its size and time, by which a changed file is noticed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(feed_path(source_dir, feed))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    files = {}
    while found.hasNext():
        status = found.next()
        if status.getPath().getName()[0] not in "._":
            files[status.getPath().toString()] = f"{status.getLen()} {status.getModificationTime()}"
    return files


def read_raw(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read a feed as delivered, with the source's own column names and types."""
    return spark.read.format(fmt).load(path)


def stage(raw: DataFrame, feed: str) -> DataFrame:
    """Stage a raw feed under lower-case names with the declared types.

    Every declared column must be present (names match case-insensitively,
    so a provider's ``PC_SECT`` or ``Validity_date`` is found).
    """
    _, schema = FEEDS[feed]
    return conform(raw, schema, strict=True, require_all=True)


def stage_daily(raw: DataFrame) -> DataFrame:
    """Staged daily feed: 18 declared columns, rows unchanged."""
    return stage(raw, "daily")


def stage_hourly(raw: DataFrame) -> DataFrame:
    """Staged hourly feed: 5 declared columns, rows unchanged."""
    return stage(raw, "hourly")


def stage_three_hourly(raw: DataFrame) -> DataFrame:
    """Staged three-hourly feed: 13 declared columns, rows unchanged."""
    return stage(raw, "three_hourly")


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read and stage one feed of ``source_dir``."""
    return stage(read_raw(spark, feed_path(source_dir, feed)), feed)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet to a new path; an existing path is refused, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def publish_staging(staged: DataFrame, store, name: str) -> DataFrame:
    """Write a staged feed as a new committed version of ``store`` and read it back.

    The strict casts run during the write, so a value that does not fit its
    declared type fails the job before anything is published.
    """
    version = store.new_version()
    written = store.write(version, name, staged)
    store.commit(version, {"table": name})
    return written
