"""A batch-addressed change log: the sink behind the streaming jobs.

Every micro-batch appends the rows it changed (absolute values, never deltas)
under ``batch_id=N`` in the log's root. A micro-batch replayed after a
failure recomputes exactly the same rows from the stream's checkpoint, so a
second (or partly written first) copy only repeats identical rows, and the
current table, the newest entry per key taken by batch id, is unchanged:
nothing is lost or doubled, and nothing stored is ever deleted.

:meth:`ChangeLog.compact` writes the current table as a snapshot labelled with
the last batch it covers; afterwards :meth:`ChangeLog.current` reads the
newest complete snapshot plus only the batch folders after it (partition
pruning on ``batch_id``), so reads stay bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.sources.store import TableStore

SNAPSHOT = "snapshot"


class ChangeLog:
    """Rows changed by each micro-batch, stored per batch id under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.snapshots = TableStore(spark, f"{self.root}/_snapshots")

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store one batch's changed rows (a replay appends identical rows)."""
        changes.select(*self.schema.names).write.mode("append") \
               .parquet(f"{self.batches_path}/batch_id={batch_id:012d}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hpath))

    def _with_batch(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])

    def entries(self, after: int = -1) -> DataFrame:
        """Logged rows with their ``batch_id``, for batches after ``after``."""
        if not self._exists(self.batches_path):
            return self.spark.createDataFrame([], self._with_batch())
        logged = self.spark.read.schema(self._with_batch()).parquet(self.batches_path)
        return logged.filter(F.col("batch_id") > after)

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        version = self.snapshots.latest_version()
        if version is None:
            return None, -1
        covered = int(self.snapshots.meta(version)["last_batch"])
        rows = self.snapshots.read(SNAPSHOT, version).withColumn("batch_id", F.lit(covered).cast("long"))
        return rows, covered

    def current(self) -> DataFrame:
        """The newest logged row per key: the table as of the last batch."""
        snapshot, covered = self._snapshot()
        rows = self.entries(after=covered)
        if snapshot is not None:
            rows = snapshot.select(*rows.columns).unionByName(rows)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        # Dealt out first: a split of the stored files can hold far more rows than one task should sort.
        return (rows.repartition(*self.keys).withColumn("_rank", F.row_number().over(w))
                    .filter(F.col("_rank") == 1).drop("_rank", "batch_id"))

    def last_batch(self) -> int:
        """The highest batch id logged so far (-1 when empty)."""
        value = self.entries().agg(F.max("batch_id")).first()[0]
        return -1 if value is None else int(value)

    def compact(self) -> DataFrame:
        """Publish the current table as a snapshot covering every batch so far; returns it."""
        last = self.last_batch()
        version = self.snapshots.new_version()
        written = self.snapshots.write(version, SNAPSHOT, self.current())
        self.snapshots.commit(version, {"last_batch": last})
        return written
