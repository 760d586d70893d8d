"""Operators over ordered rows of one key: previous values, runs of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[Column],
                   name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in ``order`` (NULLs are not skipped)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lag(F.col(value)).over(w))


def consecutive_date_runs(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Label maximal runs of consecutive calendar dates per key.

    ``df`` must hold one row per (keys, day). Adds ``run_start``: the first
    date of the row's run (gaps-and-islands: date minus its position is
    constant within a run).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(day))
    position = F.row_number().over(w)
    island = F.date_sub(F.col(day), position.cast("int"))
    w_island = Window.partitionBy(*keys, "_island")
    return (df.withColumn("_island", island)
              .withColumn("run_start", F.min(day).over(w_island))
              .drop("_island"))
