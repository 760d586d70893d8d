"""Reading a feed as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.sources.feeds import FEEDS, stage


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a single file is addressed by an exact glob."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def feed_stream(spark: SparkSession, path: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A staged streaming DataFrame of a feed's Parquet files under ``path``.

    New files dropped into the folder arrive as new micro-batches, however
    late their rows are.
    """
    _, schema = FEEDS[feed]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage(reader.parquet(_stream_path(spark, path)), feed)
