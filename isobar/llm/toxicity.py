"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A text is reduced to the beginnings of its words, so that inflected forms agree,
and a few at a time are compressed with either dictionary; text like the toxic
sample gets shorter with the toxic one. What the classes share says nothing, so
both dictionaries begin with the same common words. Each ends with word
beginnings of its own class: those that its texts have more often than the other
class's. They are counted over all labelled texts, so a rarer language needs a
few texts, not a share of all. A logistic fit turns the differences in length
into a probability; it sees each labelled text through dictionaries trained
without it.

Defined results: NULL and empty texts are one empty window and get a score;
rows that repeat score alike; labels that are NULL are left out; without labels of
both classes every score is 0.5; an empty table gives an empty result. Other
columns may have any name, and no column but the text enters a score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.logistic import Logistic, fit_logistic
from isobar.llm.tables import map_column, pack, read_table
from isobar.operators.lineage import cut_lineage

WINDOW_WORDS = 3
# Every window begins with this run. It always compresses, so zstandard never stores a window as it is, which would hide small gains.
WINDOW_HEAD = b"\x01" * 32
SHARED_BYTES = 32_768
OWN_BYTES = 8_192
TOXIC_AT = 0.7
# A word beginning is typical of a class if so many of its pieces have it, and its share of them is so many times
# that of the other class. Toxic words are few among the ordinary words of a toxic text, so they must stand out more.
MIN_PIECES = 5
TOXIC_FACTOR, ORDINARY_FACTOR = 10, 1
BEGINNING_BYTES = 8
# Parts of the labelled documents that are each measured with dictionaries trained on the others.
FOLDS = 4
# Default bounds of what is fitted on: labelled documents, and pieces of 4,096 characters of each class.
MAX_DOCUMENTS = 20_000
MAX_PIECES = 3_000
PIECE_CHARS = 4_096
# Thai, Lao, Chinese and Japanese are written without spaces: any two of their characters count as a word.
_UNSPACED = rb"(?:(?:[\xe3-\xe9][\x80-\xbf]|\xe0[\xb8-\xbb])[\x80-\xbf])"
_WORD = re.compile(rb"(?=(%b{2}))%b|(%b|(?:[a-z0-9\x80-\xdf\xe1\xe2\xea-\xff]|\xe0(?![\xb8-\xbb]))+)" % ((_UNSPACED,) * 3))
# The shortest match that the compressors look for; shorter ones are chance.
_MATCH_BYTES = 6


def _beginnings(text: bytes) -> list[bytes]:
    """Beginnings of the text's words, each after a space."""
    return [b" " + (pair or word[:BEGINNING_BYTES]) for pair, word in _WORD.findall(text)]


def _without_copies(texts: list[bytes]) -> list[bytes]:
    """Texts of which at least half the sentences are new: what copies share is typical of nothing."""
    seen: set[bytes] = set()
    fresh = []
    for text in texts:
        sentences = set(re.split(rb"[.\n]", text)) - {b""}
        if 2 * len(sentences & seen) <= len(sentences):
            fresh.append(text)
        seen |= sentences
    return fresh


def _count(texts: list[bytes]) -> Counter[bytes]:
    """In how many texts each word beginning occurs."""
    return Counter(b for text in texts for b in set(_beginnings(text)))


def typical_passages(texts: list[bytes], others: list[bytes], factor: float) -> list[bytes]:
    """Word beginnings typical of ``texts`` against ``others``, the commonest last."""
    own, other = _count(texts), _count(others)
    return sorted((b for b, n in own.items() if n >= MIN_PIECES and len(b) >= _MATCH_BYTES
                   and n / len(texts) > factor * (other[b] + 1) / len(others)), key=lambda b: (own[b], b))


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents of equal length; what stands near the end is cheapest to refer to."""
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    common = b"".join(b for b, _ in sorted(_count(ordinary).items(), key=lambda x: (-x[1], x[0])))[:SHARED_BYTES].ljust(8)
    own = b"".join(typical_passages(toxic, ordinary, TOXIC_FACTOR))[-OWN_BYTES:] + b" "
    other = b"".join(typical_passages(ordinary, toxic, ORDINARY_FACTOR)) + b" "
    return common + own, common + other[-len(own):].rjust(len(own), b"\0")


@dataclass
class CompressionDistance:
    """Features of a text from window lengths under two dictionaries; picklable, as it travels to tasks."""
    toxic: bytes
    ordinary: bytes

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "_compressors": None}

    def _lengths(self, compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
        return np.fromiter((len(compressor.compress(w)) for w in windows), np.int64, len(windows))

    def features(self, text: str | None) -> list[float]:
        if self._compressors is None:
            settings = zstandard.ZstdCompressionParameters.from_level(
                12, source_size=128, dict_size=len(self.toxic), min_match=_MATCH_BYTES, strategy=zstandard.STRATEGY_BTLAZY2,
                write_content_size=False, write_dict_id=False)
            self._compressors = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.toxic, self.ordinary)]
        words = _beginnings((text or "").lower().encode("utf-8", "surrogatepass"))
        windows = [WINDOW_HEAD + b"".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, max(1, len(words)), WINDOW_WORDS)]
        toxic, ordinary = (self._lengths(c, windows) for c in self._compressors)
        gain = np.sort(ordinary - toxic)[::-1]
        over = np.array([(gain >= t).sum() for t in (1, 2, 3, 4, 6)])
        return [*np.r_[gain, np.zeros(4)][:4].tolist(), float(gain.mean()), *(over / len(gain)).tolist(),
                *np.log1p(over).tolist(), float(np.log(len(gain)))]


@dataclass
class ToxicityModel:
    distance: CompressionDistance
    calibration: Logistic


def _pieces(sample: DataFrame, toxic: int, max_pieces: int) -> list[tuple[int, bytes]]:
    """(fold, piece) of one class's texts, chosen by hash if there are more than the bound."""
    n = F.ceil(F.char_length("text") / PIECE_CHARS).cast("int")
    piece = F.explode(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                                  lambda i: F.col("text").substr(i * PIECE_CHARS + 1, F.lit(PIECE_CHARS))))
    rows = (sample.where((F.col("label") == toxic) & F.col("text").isNotNull()).select("fold", piece.alias("piece"))
            .orderBy(F.xxhash64("piece"), "piece", "fold").limit(max_pieces).collect())
    return [(r.fold, r.piece.lower().encode("utf-8", "surrogatepass")) for r in rows]


def _feature_rows(packed: DataFrame, distance: CompressionDistance) -> DataFrame:
    return map_column(packed, lambda texts: [pa.array([distance.features(t) for t in texts.to_pylist()],
                                                             pa.list_(pa.float64()))],
                     "features array<double>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_documents: int = MAX_DOCUMENTS, max_pieces: int = MAX_PIECES) -> ToxicityModel | None:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    The dictionaries are trained on at most ``max_pieces`` pieces of either class's texts. The calibration measures each part
    of them with dictionaries trained on the other parts.
    """
    chosen = (labels.select(F.col(id_column).alias("of"), F.col(label_column).cast("int").alias("label"))
              .where("of is not null and label is not null").dropDuplicates(["of"])
              .orderBy(F.xxhash64("of"), "of").limit(max_documents))
    sample = cut_lineage(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                         .join(F.broadcast(chosen), F.col("id") == F.col("of"))
                         .select("text", "label", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")))
    toxic, ordinary = (_pieces(sample, c, max_pieces) for c in (1, 0))
    if not toxic or not ordinary:
        return None
    rows = []
    for fold in range(FOLDS):
        others = [[text for at, text in pieces if at != fold] for pieces in (toxic, ordinary)]
        if all(others):
            part = sample.where(F.col("fold") == fold).select(F.struct("label").alias("row"), "text")
            rows += _feature_rows(part, CompressionDistance(*train_dictionaries(*others))).select("row.label", "features").collect()
    if len({r.label for r in rows}) < 2:
        return None
    distance = CompressionDistance(*train_dictionaries(*([text for _, text in pieces] for pieces in (toxic, ordinary))))
    return ToxicityModel(distance, fit_logistic(np.array([r.features for r in rows]), np.array([r.label for r in rows])))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """(row, score) per document: the caller's columns (or ``keep``) packed, and the probability that the text is toxic."""
    packed = pack(docs, keep, text=text_column)
    if model is None:
        return packed.select("row", F.lit(0.5).alias("score"))
    return _feature_rows(packed, model.distance).select("row", model.calibration.column("features").alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document. Labels of a third of the ids are held out, to measure the fit."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 3 == 1
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels").where(~held_out("doc_id")))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
