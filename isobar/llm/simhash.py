"""Near-duplicate groups from SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked. Cut into
m > max_bits blocks, two such fingerprints agree on at least m - max_bits
blocks, so each fingerprint is filed under every choice of that many blocks and
compared only with those filed under the same bits. More blocks make the files
more selective; their number follows the number of fingerprints.

Equal fingerprints are one node. Within a file, only enough links to connect
what belongs together are written, never all pairs.

Defined results: NULL and empty texts have fingerprint 0 and link like any
other; a text of fewer words than a shingle is one shingle; ties and repeated
rows fall in the same component; an empty table gives an empty result. Only the
id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.tables import pack, read_table, unpack
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import broadcast_if_small

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints that one task compares at once; larger files are compared part by part.
FILE_ROWS = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    picked = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, bits bigint")


def block_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Masks of the block choices: so many that a fingerprint shares a file with one unrelated other on average."""
    blocks = max_bits + 1
    while 2.0 ** (64 * (blocks - max_bits) / blocks) < n_fingerprints:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints reachable from one another in steps of ``max_bits``.

    Walks each group outward from its first member; whatever is reached leaves
    the rows still to be compared, so a dense group costs little more than one pass.
    """
    left, ends_u, ends_v = np.arange(len(bits)), [], []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                ends_u.append(np.full(len(reached), bits[at]))
                ends_v.append(bits[reached])
                front.extend(reached.tolist())
    empty = np.empty(0, bits.dtype)
    return np.concatenate([empty, *ends_u]), np.concatenate([empty, *ends_v])


def _link_files(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each file of a partition sorted by file; a file may span batches."""
    def links(files: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
        sizes = np.diff(np.r_[starts, len(files)])
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
        found = [(bits[close], bits[close + 1])]
        found += [spanning_links(bits[s:s + n], max_bits) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        u, v = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], names=["u", "v"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        files = batch.column(0).to_numpy(zero_copy_only=False)
        bits = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        if not len(files):
            continue
        last = int(np.searchsorted(files, files[-1]))  # the last file may go on in the next batch
        if last or (held and held[0][0][0] != files[0]):
            held.append((files[:last], bits[:last]))
            yield links(*(np.concatenate(x) for x in zip(*held)))
            held = []
        held.append((files[last:], bits[last:]))
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held)))


def near_links(distinct: DataFrame, n_distinct: int, max_bits: int = MAX_BITS, file_rows: int = FILE_ROWS) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints in column ``bits``."""
    masks = block_masks(n_distinct, max_bits)
    filed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
        for i, m in enumerate(masks)])).alias("f")).select("bits", F.xxhash64("f.choice", "f.key").alias("file"))
    if n_distinct > file_rows:
        # Files too large for one task: cut into parts, and compare every pair of parts.
        large = (filed.groupBy(F.col("file").alias("of")).agg(F.count("*").alias("n")).where(F.col("n") > file_rows)
                 .select("of", F.ceil(2 * F.col("n") / file_rows).cast("int").alias("parts")))
        part = F.pmod(F.xxhash64("bits", F.lit(1)), F.col("parts")).cast("int")
        filed = (filed.join(large, F.col("file") == F.col("of"), "left")
                 .select("bits", "file", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("bigint")))
                         .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
                             "file", F.least(part, other), F.greatest(part, other))))).alias("pair"))
                 .select("bits", F.coalesce("pair", "file").alias("file")))
    return (filed.select("file", "bits").repartition("file").sortWithinPartitions("file", "bits")
            .mapInArrow(lambda batches: _link_files(batches, max_bits), "u bigint, v bigint"))


def near_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root) for those of the distinct fingerprints in column ``bits`` that are linked to another."""
    return connected_components(near_links(distinct.select("bits"), distinct.count(), max_bits))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest id reachable over links, itself included."""
    marked = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    members = distinct.join(near_groups(distinct, max_bits), F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = members.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, F.col("root") == F.col("of")).select(F.col("bits").alias("node"), "component_id")
    return marked.join(labels, F.col("bits") == F.col("node")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each component: that with the smallest id, or with none if no row has one.

    Ids may be NULL or repeated, so a row is known by its id and text together.
    """
    text = F.col(text_column)
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"))
    groups = cut_lineage(near_duplicates(docs.select(key.alias("key"), text.alias("text")), "key", "text", shingle_words, max_bits))
    surplus = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("surplus_key"))
    found = groups.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("keys"),
                       F.count_if(F.col("doc_id") != F.col("component_id")).alias("surplus")).first()
    kept = pack(docs, key=key).join(broadcast_if_small(surplus, rows=found["surplus"]),
                                    F.col("key") == F.col("surplus_key"), "left_anti")
    return unpack(kept if found["keys"] == found["rows"] else kept.dropDuplicates(["key"]))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
