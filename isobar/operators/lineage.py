"""Cutting lineage through the shared checkpoint folder.

A reliable checkpoint writes the rows to the folder the cluster names in
``spark.checkpoint.dir``; a lost executor then costs a re-read, not a re-run
of the plan, and the partitions stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from isobar.session import checkpoint_root, scratch_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_step(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for loops that join a table with itself.

    A checkpoint keeps Spark's estimate of its size, and a join multiplies the estimates of both sides. In such a loop
    the estimate's number of digits doubles with every step, until it fills the driver's memory. Files have a known size.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
