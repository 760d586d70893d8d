"""Session settings and the shared checkpoint folder.

Jobs that cut lineage (surrogate keys, streaming checkpoints, written work
tables) need a folder every executor can reach. That folder is the one the
cluster names in ``spark.checkpoint.dir``; this module only reads it. A folder
is chosen here only when none is configured: the caller's fallback (as in
tests), or, for a local-mode session, where driver and executors are one
process, a new temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from the
# sizes it sees at run time, splits skewed shuffle partitions and coalesces
# small ones; timestamps in the feeds are wall-clock values without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "isobar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this application."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # A local-mode session is one machine: its own temporary folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="isobar-checkpoint-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir to a folder all "
        "executors can reach (for example on HDFS or an object store).")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return spark.sparkContext.getCheckpointDir() or fallback


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/isobar-{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where a job keeps its tables for one source, the same in every application.

    It lies in the folder that ``spark.checkpoint.dir`` names. Without that setting it lasts as long as the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/isobar-{purpose}-{digest}"
