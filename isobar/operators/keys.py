"""Surrogate keys assigned without moving an unbounded set of rows to one task.

``dense_keys`` numbers the rows of a DataFrame ``start, start + 1, ...`` in a
given sort order:

1. the rows (typically distinct dimension members) are checkpointed, so the
   source is scanned a single time;
2. up to ``rows_per_partition`` rows are sorted in one task, and their
   position is the key;
3. more rows are range-partitioned, sorted and checkpointed again (fixing
   partition contents for the two passes that follow), rows are counted per
   partition, and each row's key is its partition's offset plus its position
   in it. Only one count per partition reaches the driver.

The result equals ``row_number() OVER (ORDER BY order)`` over the whole
table (plus ``start - 1``), so a SQL statement can state the same keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.lineage import cut_lineage

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33
DEFAULT_ROWS_PER_PARTITION = 1_000_000


def dense_keys(df: DataFrame, key_name: str, order: Sequence[Column],
               start: int = 1, rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
               key_type: str = "int") -> DataFrame:
    """Add ``key_name`` numbering rows from ``start`` in ``order`` (rows should be distinct)."""
    members = cut_lineage(df)
    parts = math.ceil(members.count() / rows_per_partition)
    position = F.monotonically_increasing_id()
    if parts <= 1:
        return (members.coalesce(1).sortWithinPartitions(*order)
                       .withColumn(key_name, (F.lit(start).cast("bigint") + position).cast(key_type)))
    ranged = cut_lineage(members.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    positioned = ranged.select("*", F.spark_partition_id().alias("_key_part"),
                               position.alias("_key_mono"))
    counts = dict(
        (r["_key_part"], r["_key_rows"])
        for r in positioned.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_rows")).collect()
    )
    offsets, running = [], start
    for part in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          F.col("_key_part") + 1)
    local = F.col("_key_mono") - F.shiftleft(F.col("_key_part").cast("bigint"), _PARTITION_SHIFT)
    return (positioned.withColumn(key_name, (offset + local).cast(key_type))
                      .drop("_key_part", "_key_mono"))


def composite_id(group_key: Column, position: Column) -> Column:
    """A bigint unique per (group_key, position): group_key in the high 32 bits.

    Used for fact ids: group_key is the (int) location key and position the
    row's number within its location, so no global numbering pass is needed.
    """
    return F.shiftleft(group_key.cast("bigint"), 32) + position.cast("bigint")
