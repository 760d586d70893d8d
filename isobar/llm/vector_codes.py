"""Vectors compressed to a byte per part, by a search that skips most codebook entries.

Vectors become integers and are cut into equal parts. Each part position has a
codebook, trained in a few rounds: every part goes to its nearest entry, and every
entry moves to the mean of its parts. All arithmetic is on integers, so the codes do
not depend on how the rows are partitioned.

The nearest entry is found by equal-average search. Entries are sorted by the sum of
their components. From the place of a part's own sum the search goes outward on both
sides, and stops where the squared gap between the sums, divided by the number of
components, is more than the best distance so far: no entry further out can be nearer.

A round sends one partial sum per entry and task to the shuffle; only the codebooks,
whose size does not depend on the number of vectors, reach the driver.

Defined results: NULL vectors and those with a NULL or non-finite component are left
out; a vector of another length than that of the smallest id has NULL code and error;
of equally near entries the first counts; repeated rows get the same code; fewer rows
than entries make smaller codebooks; an empty table gives an empty result. A component
beyond ``MAX_COMPONENT`` fails the job. Other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import pack, read_table
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import broadcast_if_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are multiplied by this and rounded down.
SCALE = 256
# Largest integer component; squared distances of vectors of thousands of components then fit 64 bits.
MAX_COMPONENT = 1 << 24


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for every row of ``parts``, and its squared distance."""
    size = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(size, 1))
    found = np.full(len(parts), len(entries))
    start = np.searchsorted(sums, own)
    fronts = {1: (np.arange(len(parts)), start), -1: (np.arange(len(parts)), start - 1)}
    while any(len(rows) for rows, _ in fronts.values()):
        for way, (rows, at) in fronts.items():
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (own[rows] - sums[at]) ** 2 <= best[rows] * size
            rows, at = rows[near], at[near]
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            fronts[way] = rows, at + way
    return found, best


def _matrix(vectors: pa.Array, n_parts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``length`` components, and those as (vector, part, component)."""
    fits = np.diff(vectors.offsets.to_numpy()) == length
    flat = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False)
    return fits, flat.astype(np.int64).reshape(-1, n_parts, length // n_parts)


def integer_vectors(vectors: DataFrame, vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(row, vector): the caller's columns packed, and the usable vectors as arrays of integers."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fitting = lambda x: F.when(F.abs(x) < MAX_COMPONENT // scale, F.floor(x.cast("double") * scale)).otherwise(
        F.raise_error(F.lit("a vector component is too large to be coded")).cast("bigint"))
    return pack(vectors.where(F.col(vector_column).isNotNull() & usable), vector=F.transform(vector_column, fitting))


def train_codebooks(packed: DataFrame, id_column: str, n_parts: int = PARTS, n_entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as (part, entry, component), started from the vectors with the smallest ids; None without vectors."""
    first = packed.orderBy(F.col("row").getField(id_column).asc_nulls_last(), "vector").select("vector").limit(n_entries).collect()
    if not first:
        return None
    length = len(first[0].vector)
    if length % n_parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {n_parts} equal parts")
    start = np.array([r.vector for r in first if len(r.vector) == length], np.int64)
    books = start.reshape(len(start), n_parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        shape = (*books.shape[:2], books.shape[2] + 1)  # the last place counts parts

        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)
            for batch in batches:
                _, matrix = _matrix(batch.column(0), n_parts, length)
                for part in range(n_parts):
                    entry, _ = nearest_entries(matrix[:, part], books[part])
                    np.add.at(total[part], entry, np.pad(matrix[:, part], ((0, 0), (0, 1)), constant_values=1))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

        total = np.zeros(shape, np.int64)
        for place, value in (packed.select("vector").mapInArrow(totals, "place bigint, total bigint")
                             .groupBy("place").agg(F.sum("total")).collect()):
            total.ravel()[place] = value
        used = total[..., -1] > 0
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def encode_vectors(packed: DataFrame, books: np.ndarray) -> DataFrame:
    """(row, code, error): an entry index per part, and the squared distance of the whole vector from its entries."""
    n_parts, length = len(books), books.shape[0] * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, matrix = _matrix(batch.column(1), n_parts, length)
            found = [nearest_entries(matrix[:, part], books[part]) for part in range(n_parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            at = np.cumsum(fits) - 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([codes[i].tobytes() if fit else None for i, fit in zip(at, fits)], pa.binary()),
                pa.array(np.append(sum(distance for _, distance in found), 0)[at], pa.int64(), mask=~fits)], names=["row", "code", "error"])

    row = packed.select("row").schema.simpleString().removeprefix("struct<row:").removesuffix(">")
    return packed.mapInArrow(run, f"row {row}, code binary, error bigint")


def decode_vectors(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The integer vectors that rows of entry indexes stand for."""
    return np.concatenate([books[part][codes[:, part]] for part in range(len(books))], axis=1)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its label as a whole, and a digest of the codebooks."""
    packed = integer_vectors(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    packed = packed.select(F.struct("row.vec_id", "row.label").alias("row"), "vector")
    books = train_codebooks(packed, "vec_id")
    if books is None:
        books = np.zeros((PARTS, 1, 1), np.int64)
    coded = cut_lineage(encode_vectors(packed, books).select("row.*", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
