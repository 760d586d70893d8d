"""Token ids in binary files: patched frame-of-reference blocks.

Texts are encoded in the order of their ids and end with an end id. A file holds the
ids of many documents one after the other, cut into blocks. A block stores its
smallest id once and the gaps to it at a fixed number of bits, chosen so that most
gaps fit; the few that do not are listed with their places. The file's index tells
where each block and each document starts, so ids can be read from any place without
decoding what lies before.

    magic | partition, sequence, documents, block length | document names | ids per document | block starts | blocks

All numbers are little-endian. Spark's text writer writes the files, so a lost executor
or a repeated task leaves no half-written file behind.

Defined results: a NULL text is encoded like an empty one, to the end id alone; special
tokens written out in a text are ordinary text; NULL document ids come first; rows that
share an id are ordered by their texts; an empty table gives no files and an empty
result. Only the id and text columns are read; others may have any name.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from isobar.llm.tables import read_table, use_one_thread
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import broadcast_if_small
from isobar.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1024
# Share of a block's gaps that fit its number of bits.
PACKED_SHARE = 0.9
# A file is closed when it holds so many ids (about 4 MB).
FILE_IDS = 2_000_000
MAGIC = b"IDBLOCK1"
# Bytes of text whose words are told apart at once, and texts whose ids are then put together at once.
WORDS_OF_BYTES = 16_000_000
TEXTS_AT_ONCE = 250
# Words cut further at once.
WORDS_AT_ONCE = 1000
# Pieces of words after which a Python worker forgets those that did not come again, and the longest it remembers.
MAX_KNOWN = 250_000
MAX_PIECE_CHARS = 64
_HEAD = struct.Struct("<IIQI")
_BLOCK = struct.Struct("<IBH")
# White space that tokenizers may tell apart from Python's; words holding it are not cut further.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# The same for Arrow, and spaces inside longer white space, before which a text may not be cut.
_UNCUT = (r"[\t\n\v\f\r ] (?:[\t\n\v\f\r ]|$)"
          r"|[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Latin and Cyrillic letters, which every version of Unicode counts as letters.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481\u048a-\u052f"
# Letters up to punctuation or white space; a line feed or tab before a letter; else all up to white space.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[\s!-/:-@\[-`{{-~]|\Z)|[\t\n\v\f\r](?=[{_LETTERS}])|\s*\S+|\s+")
_PLAIN = re.compile(f" ?[{_LETTERS}]+")
# How byte-level vocabularies write a line feed.
_LINE_MARK = "\u010a"


def pack_block(ids: np.ndarray, packed_share: float = PACKED_SHARE) -> bytes:
    """Minimum, gaps at the bits that ``packed_share`` of them need, and the places and values of the rest."""
    low = int(ids.min())
    gaps = ids - np.uint32(low)
    typical = int((len(ids) - 1) * packed_share)
    width = int(np.partition(gaps, typical)[typical]).bit_length()
    large = np.flatnonzero(gaps > (1 << width) - 1)
    bits = np.unpackbits(gaps.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width:]
    return (_BLOCK.pack(low, width, len(large)) + np.packbits(bits).tobytes()
            + large.astype("<u2").tobytes() + gaps[large].astype("<u4").tobytes())


def unpack_block(data: bytes, start: int, n_ids: int) -> np.ndarray:
    low, width, n_large = _BLOCK.unpack_from(data, start)
    start += _BLOCK.size
    size = -(-n_ids * width // 8)
    bits = np.zeros((n_ids, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=n_ids * width).reshape(n_ids, width)
    gaps = np.packbits(bits).view(">u4").astype("<u4")
    places = np.frombuffer(data, "<u2", n_large, start + size)
    gaps[places] = np.frombuffer(data, "<u4", n_large, start + size + 2 * n_large)
    return gaps + np.uint32(low)


class TokenFile:
    """The index of one file, and its ids from any place."""

    def __init__(self, data: bytes):
        if not data.startswith(MAGIC):
            raise ValueError("not a file of token blocks")
        self._data, at = data, len(MAGIC)
        self.partition, self.sequence, n_docs, self.block_ids = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        sizes = np.frombuffer(data, "<i4", n_docs, at)  # -1 for a NULL name
        at += 4 * n_docs
        ends = at + np.cumsum(np.maximum(sizes, 0))
        self.names = [None if size < 0 else data[end - size:end].decode() for size, end in zip(sizes.tolist(), ends.tolist())]
        at = int(ends[-1])
        self.doc_starts = np.concatenate(([0], np.cumsum(np.frombuffer(data, "<u8", n_docs, at), dtype=np.int64)))
        at += 8 * n_docs
        n_blocks = -(-int(self.doc_starts[-1]) // self.block_ids)
        self.block_starts = at + 8 * n_blocks + np.frombuffer(data, "<u8", n_blocks, at).astype(np.int64)

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to before ``end``, decoding only the blocks they lie in."""
        first, last, total = start // self.block_ids, -(-end // self.block_ids), int(self.doc_starts[-1])
        blocks = [unpack_block(self._data, int(self.block_starts[b]), min(self.block_ids, total - b * self.block_ids))
                  for b in range(first, last)]
        found = np.concatenate([np.empty(0, "<u4"), *blocks])
        return found[start - first * self.block_ids:end - first * self.block_ids]


def format_file(partition: int, sequence: int, names: list[str | None], ids: np.ndarray, counts: np.ndarray,
                block_ids: int = BLOCK_IDS) -> bytes:
    """A file of the documents ``names``, each of which has as many of the ``ids`` as ``counts`` says."""
    blocks = [pack_block(ids[i:i + block_ids]) for i in range(0, len(ids), block_ids)]
    plain = [None if name is None else name.encode("utf-8", "replace") for name in names]
    return b"".join([
        MAGIC, _HEAD.pack(partition, sequence, len(names), block_ids),
        np.array([-1 if name is None else len(name) for name in plain], "<i4").tobytes(), *filter(None, plain),
        counts.astype("<u8").tobytes(),
        np.array([0, *accumulate(map(len, blocks))][:-1], "<u8").tobytes(), *blocks])


class TextEncoder:
    """Encodes the distinct words of many texts, with the white space before them: tokens never reach over these places."""

    def __init__(self, tokenizer: str):
        use_one_thread()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: plain ones by the model alone, as the tokenizer would not cut them further."""
        plain = list(filter(_PLAIN.fullmatch, pieces))
        if plain:
            written = self._as_bytes.pre_tokenize_str("\n".join(plain))[0][0].split(_LINE_MARK)
            for piece, text in zip(plain, written, strict=True):
                self._known[piece] = array("I", [t.id for t in self._model.tokenize(text)]).tobytes()
        others = list(pieces.difference(plain))
        for piece, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._known[piece] = array("I", found.ids).tobytes()

    def _encode_strings(self, strings: list[str], at_once: int) -> Iterator[bytes]:
        """The ids of each string, as 32-bit integers."""
        for i in range(0, len(strings), at_once):
            parts = [_PIECE.findall(s) if not _RARE_SPACE.search(s) else [s] for s in strings[i:i + at_once]]
            new = set(chain.from_iterable(parts)).difference(self._known)
            again = {piece: self._older[piece] for piece in new if piece in self._older}
            self._known.update(again)
            self._learn(new.difference(again))
            yield from [b"".join(map(self._known.__getitem__, pieces)) for pieces in parts]
            for long in [piece for piece in new if len(piece) > MAX_PIECE_CHARS]:
                del self._known[long]
            if len(self._known) > MAX_KNOWN:
                self._known, self._older = {}, self._known

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For a few texts at a time, their ids one after the other, and how many each has."""
        texts = texts.fill_null("")
        uncut = pc.match_substring_regex(texts, _UNCUT)
        cut = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        words, starts = cut.flatten().dictionary_encode(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        first = pc.if_else(uncut, texts, cut.flatten().take(pa.array(starts[:-1]))).to_pylist()
        # A text's first word has no space before it.
        later = [f" {w}" for w in words.dictionary.to_numpy(zero_copy_only=False)]
        encoded = [*self._encode_strings(later, WORDS_AT_ONCE), *self._encode_strings(first, TEXTS_AT_ONCE)]
        places = words.indices.to_numpy().copy()
        places[starts[:-1]] = len(later) + np.arange(len(texts))
        ids, sizes = np.frombuffer(b"".join(encoded), "<u4"), np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        before = np.cumsum(sizes) - sizes
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            edges = starts[i:i + TEXTS_AT_ONCE + 1]
            here = places[edges[0]:edges[-1]]
            counts = sizes[here]
            shift = np.repeat(before[here] - np.cumsum(counts) + counts, counts)
            yield ids[shift + np.arange(len(shift))], np.add.reduceat(counts, edges[:-1] - edges[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        slices = [(np.empty(0, "<u4"), np.empty(0, np.int64)), *self.encode_slices(texts)]
        return np.concatenate([ids for ids, _ in slices]), np.concatenate([counts for _, counts in slices])


def slices_of_bytes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes or less."""
    for whole in batches:
        rows = max(1, whole.num_rows * size // max(whole.nbytes, size))
        yield from (whole.slice(i, rows) for i in range(0, whole.num_rows, rows))


_encoders: dict[str, TextEncoder] = {}


def _encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder for a tokenizer; it keeps its pieces from task to task."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = TextEncoder(tokenizer)
    return _encoders[tokenizer]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                      end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Write the ids of all texts under ``path``, in ascending order of ``id_column``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    order = [F.col("id").asc_nulls_first(), F.col("copy")]
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("copy"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("id").cast("string"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, ids, counts, sequence = _encoder(shared.value), [], [], [], 0
        partition = TaskContext.get().partitionId()

        def file() -> pa.RecordBatch:
            data = format_file(partition, sequence, names, np.concatenate(ids), np.concatenate(counts))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

        for batch in slices_of_bytes(batches, WORDS_OF_BYTES):
            done = 0
            for found, sizes in encoder.encode_slices(batch.column(1)):
                names += batch.column(0).slice(done, len(sizes)).to_pylist()
                done += len(sizes)
                ids.append(np.insert(found, np.cumsum(sizes), end_id))
                counts.append(sizes + 1)
                if sum(map(len, ids)) >= file_ids:
                    yield file()
                    names, ids, counts, sequence = [], [], [], sequence + 1
        if names:
            yield file()

    # The writer ends each row, which is a file, with a line feed that readers do not need.
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(name, start, n_tokens, ids_crc32, ids) per document under ``path``; ``start`` counts the ids of all documents before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (value for batch in batches for value in batch.column(0)):
            file = TokenFile(data.as_py())
            starts = file.doc_starts.tolist()
            for i in range(0, len(file.names), 500):
                names, edges = file.names[i:i + 500], starts[i:i + 501]
                ids = file.read(edges[0], edges[-1])
                docs = [ids[a - edges[0]:b - edges[0]] for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([file.partition] * len(names)), pa.array([file.sequence] * len(names)), pa.array(names, pa.string()),
                    pa.array(edges[:-1], pa.int64()), pa.array(map(len, docs), pa.int64()), pa.array([zlib.crc32(d) for d in docs], pa.int64()),
                    *([pa.array(docs, pa.list_(pa.int64()))] if with_ids else [])], names=fields.names)

    fields = T.StructType.fromDDL("partition bigint, sequence bigint, name string, local bigint, n_tokens bigint, ids_crc32 bigint"
                                  + (", ids array<bigint>" if with_ids else ""))
    docs = cut_lineage(spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, fields))
    # One row per file, so this window stays small.
    files = docs.groupBy("partition", "sequence").agg(F.sum("n_tokens").alias("n")).select(
        F.col("partition").alias("p"), F.col("sequence").alias("s"),
        F.coalesce(F.sum("n").over(Window.orderBy("partition", "sequence").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (docs.join(broadcast_if_small(files), (F.col("partition") == F.col("p")) & (F.col("sequence") == F.col("s")))
            .select("name", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to binary files, read them back, and list what they hold."""
    docs, path = read_table(spark, source_dir, "documents"), scratch_path(spark, "token-ids")
    write_token_files(docs, path, read_tokenizer())
    return read_token_files(spark, path, with_ids=False).select(
        F.col("name").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "start", "n_tokens", "ids_crc32")
