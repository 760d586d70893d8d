"""A versioned table store with atomic publication.

Each refresh writes its tables into a new version folder under the store's
root and then creates a ``_COMMITTED`` marker holding a small JSON document.
Readers only ever open the newest committed version, so they never see a
half-written refresh; a run that stops before its marker is complete leaves an
uncommitted folder that no reader opens, and a rerun simply writes a new
version. Older versions are left in place for the operator to retire.

Paths go through Hadoop's FileSystem API, so the store works on any file
system Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class TableStore:
    """Tables published together as numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(self.root).getFileSystem(conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs().exists(self._path(p)))

    # -- versions ------------------------------------------------------------
    def new_version(self) -> str:
        """Name of a fresh version folder; names sort in creation order."""
        return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str) -> str:
        return f"{self.root}/{version}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of a version and return it read back from storage."""
        path = self.table_path(version, table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, version: str, meta: dict | None = None) -> None:
        """Publish a version: write ``meta`` as JSON beside the marker's place, then rename it."""
        payload = json.dumps(meta or {}, sort_keys=True).encode("utf-8")
        written = self._path(f"{self.version_path(version)}/{MARKER}.{uuid.uuid4().hex[:8]}")
        out = self._fs().create(written, False)
        try:
            out.write(bytearray(payload))
        finally:
            out.close()
        if not self._fs().rename(written, self._path(f"{self.version_path(version)}/{MARKER}")):
            raise OSError(f"could not publish {self.version_path(version)}")

    def _is_committed(self, version: str) -> bool:
        """Whether the marker is there and complete; an empty or cut-off one counts as none."""
        if not self._exists(f"{self.version_path(version)}/{MARKER}"):
            return False
        try:
            return isinstance(self.meta(version), dict)
        except ValueError:
            return False

    def committed_versions(self) -> list[str]:
        """Committed versions, oldest first."""
        fs = self._fs()
        root = self._path(self.root)
        if not fs.exists(root):
            return []
        names = []
        for status in fs.listStatus(root):
            if status.isDirectory():
                name = status.getPath().getName()
                if self._is_committed(name):
                    names.append(name)
        return sorted(names)

    def latest_version(self) -> str | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def meta(self, version: str) -> dict:
        """The JSON document stored with a committed version."""
        stream = self._fs().open(self._path(f"{self.version_path(version)}/{MARKER}"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read ``table`` from ``version`` (default: the newest committed one)."""
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.table_path(version, table))
