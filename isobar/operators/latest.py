"""Newest version of each key in a versioned feed.

A forecast feed holds several issues per (sector, validity) and re-sends rows.
``latest_per_key`` keeps one whole row per key: the one with the greatest
version, where a NULL version counts as newer than any value.

Plan shape: ``row_number() ... = 1`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, for which every map task sorts its whole
file split. Callers whose keys have few issues deal the rows out by key first, so
that a task sorts one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import wall_clock_micros

# Later than any time a timestamp can hold, in microseconds.
_MISSING_ISSUE = 1 << 61


def newest_first(version: str) -> Column:
    """Sort order for "newest first" where a NULL version is the newest."""
    return F.col(version).desc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``version`` (NULL greatest).

    Rows tied on the version are ordered by ``tiebreak`` (default: all other
    columns), largest first with NULLs lowest, so the pick is the same on
    every run and under any input order or partitioning, and equals the row
    chosen by :func:`newest_row_struct`. Exact repeated rows make no
    difference. NULL key values form groups of their own.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in set(keys) | {version}]
    order = [newest_first(version)] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("_rank_newest", F.row_number().over(w))
              .filter(F.col("_rank_newest") == 1)
              .drop("_rank_newest"))


def newest_rows_tied(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """All rows that share the newest ``version`` of their key (NULL newest)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(newest_first(version))
    return (df.withColumn("_rank_newest", F.rank().over(w))
              .filter(F.col("_rank_newest") == 1)
              .drop("_rank_newest"))


def newest_row_struct(df: DataFrame, keys: Sequence[str], version: str) -> Column:
    """An aggregate giving each key's newest row as a struct.

    Structs compare field by field with NULL lowest: a NULL version flag
    first (so a NULL version is newest), then the version, then the other
    columns. This is the same pick as :func:`latest_per_key`, expressed as an
    aggregate so it can run in a streaming aggregation.
    """
    rest = [c for c in df.columns if c not in set(keys)]
    return F.max(F.struct(F.col(version).isNull().alias("_version_missing"),
                          *[F.col(c) for c in [version] + [c for c in rest if c != version]]))


def newest_issue_flag(condition: Column, version: str | Column = "issued_at", until: Column | None = None) -> Column:
    """An aggregate: whether ``condition`` holds for any of the rows with the newest ``version``; NULL without rows.

    A NULL version is the newest. With ``until`` only rows up to that time count, and none without a version. Time and
    condition are packed in one number, so the aggregate combines before the shuffle and needs no sort.
    """
    time = F.col(version) if isinstance(version, str) else version
    packed = F.coalesce(wall_clock_micros(time), F.lit(_MISSING_ISSUE)) * 2 + F.coalesce(condition, F.lit(False)).cast("bigint")
    return (F.max(packed if until is None else F.when(time <= until, packed)) % 2) != 0
