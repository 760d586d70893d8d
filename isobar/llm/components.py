"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.lineage import stored_step


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each (u, v) with ``low``, the smallest of u and all its v."""
    lowest = edges.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return edges.join(lowest, F.col("u") == F.col("of")).select("u", "v", F.least("u", "low").alias("low"))


def _state(edges: DataFrame) -> tuple:
    """Count and checksum, which tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns u, v): root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    link to its smallest neighbour, then its smaller neighbours do. Both keep the
    components and need a number of rounds logarithmic in their size. A node's
    neighbours are never gathered in one place: the smallest is an aggregate
    that combines before the shuffle, and it is joined back.
    """
    edges = stored_step(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        larger = _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = _with_lowest(larger).select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        edges = stored_step(smaller.distinct())
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
