"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read as the protobuf it is, and its normaliser, white-space
marker, scores or merges and byte fallback are rebuilt for the tokenizers
library. No piece of a usual vocabulary holds the marker after another
character, so a text falls into units (a word with the spaces before it) that
encode independently: a unit is encoded once and then looked up. Each new unit is
also encoded by the sentencepiece library; where the two differ, the document is
marked.

Defined results: a NULL text gives NULL ids and decodes to NULL; an empty text
gives no ids; repeated rows encode alike; an empty table gives an empty result.
Other columns may have any name.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models, normalizers

from isobar.llm.tables import map_column, pack, read_table, use_one_thread

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Units remembered by a Python worker (about 200 bytes each), and the longest of them.
MAX_KNOWN = 100_000
MAX_UNIT_CHARS = 64
# Documents encoded at a time. All their words are in memory at once, scattered among those that are remembered.
SLICE_ROWS = 100
_UNIT = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class PieceCodec:
    """One model, encoding batches of texts to ids and back."""

    def __init__(self, model: bytes):
        use_one_thread()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind, rules = sentencepiece_model_pb2.ModelProto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("models that mark spaces at the end of a word, or not at all, are not supported")
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        charsmap = rules.precompiled_charsmap
        self._charsmap = normalizers.Precompiled(charsmap) if charsmap else None
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        normal = {p: (i, s) for i, (p, s, t) in enumerate(pieces) if t in (kind.NORMAL, kind.USER_DEFINED)}
        self._splits = not any(re.search(f"[^{MARK}]{MARK}", p) for p in normal)
        bytes_too = any(t == kind.BYTE for _, _, t in pieces)
        unknown = next(i for i, (_, _, t) in enumerate(pieces) if t == kind.UNKNOWN)
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            # A merge is every split of a piece into two pieces; better pieces merge first.
            merges = sorted((-score, normal[p[:i]][0], normal[p[i:]][0], p[:i], p[i:]) for p, (_, score) in normal.items()
                            for i in range(1, len(p)) if p[:i] in normal and p[i:] in normal)
            backend = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, [m[3:] for m in merges],
                                 unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=bytes_too)
        else:
            # Pieces that text never encodes to keep their place, at a score that never wins.
            backend = models.Unigram([(p, s if p in normal else -1e6) for p, s, _ in pieces], unknown, bytes_too)
        self._backend = Tokenizer(backend)
        self._reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes = [bytes([int(p[1:-1], 16)]) if t == kind.BYTE else
                       b"" if t == kind.CONTROL else " ⁇ ".encode() if t == kind.UNKNOWN else
                       p.replace(MARK, " ").encode() for p, _, t in pieces]
        self._known: dict[str, bytes] = {}
        self._unequal: set[str] = set()

    def _units(self, text: str) -> list[str]:
        if self._charsmap:
            text = self._charsmap.normalize_str(text)
        if self._trim:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return []
        text = (MARK if self._prefix else "") + text.replace(" ", MARK)
        return _UNIT.findall(text) if self._splits else [text]

    def _learn(self, units: list[str]) -> None:
        """Encode new units, and compare the ids with the other library's."""
        plain = [(u[1:] if self._prefix else u).replace(MARK, " ") for u in units]
        ours = self._backend.encode_batch_fast(units, add_special_tokens=False)
        for unit, text, encoding, reference in zip(units, plain, ours, self._reference.encode(plain, num_threads=1)):
            if text and encoding.ids != reference:  # a space at the end cannot be given to the other library alone
                self._unequal.add(unit)
            self._known[unit] = np.array(encoding.ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray | None], list[bool | None]]:
        """Ids of each text, and whether both libraries agree on all of it."""
        units = [None if t is None else self._units(t) for t in texts]
        distinct = {u for text in units if text for u in text}
        new = [u for u in distinct if u not in self._known]
        if len(self._known) + len(new) > MAX_KNOWN:  # go on with the units that came again
            self._known = {u: self._known[u] for u in distinct.difference(new)}
        self._learn(new)
        ids = [None if u is None else np.frombuffer(b"".join(map(self._known.__getitem__, u)), np.int32) for u in units]
        agree = [None if u is None else not self._unequal or self._unequal.isdisjoint(u) for u in units]
        for unit in new:
            if len(unit) > MAX_UNIT_CHARS:
                del self._known[unit]
        return ids, agree

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self._prefix and text[:1] == " " else text


_codecs: dict[bytes, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model; it keeps its units from task to task."""
    if model not in _codecs:
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(row, ids, agrees, comes_back) per document: the caller's columns (or ``keep``) packed, the ids of
    the whole text, whether the two libraries agree on them, and whether they decode to the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        codec, plain = _codec(shared.value), texts.to_pylist()
        ids, agree = codec.encode(plain)
        back = [None if t is None else codec.decode(i.tolist()) == t for t, i in zip(plain, ids)]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(agree, pa.bool_()), pa.array(back, pa.bool_())]

    return map_column(pack(docs, keep, text=text_column), compute, "ids array<int>, agrees boolean, comes_back boolean",
                      rows=SLICE_ROWS)


def decode_pieces(encoded: DataFrame, model: bytes, ids_column: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """(row, text) with the text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value)
        return [pa.array([None if r is None else codec.decode(r) for r in rows.to_pylist()], pa.string())]

    return map_column(pack(encoded, keep, ids=ids_column), compute, "text string", "ids")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's ids, decoded again to check that its text comes back."""
    encoded = encode_pieces(read_table(spark, source_dir, "documents"), read_model(), keep=["doc_id"])
    return encoded.select("row.doc_id", F.size("ids").alias("n_ids"), "ids", "agrees", "comes_back")
