"""Document quality from a kernel model over simple text statistics.

Random Fourier features turn the statistics into coordinates in which a linear
model behaves like one with a Gaussian kernel. Ridge weights come from normal
equations that each partition sums for itself, so all labelled documents take
part however many there are. An isotonic fit on labelled documents that the
ridge fit has not seen turns its scores into probabilities.

Defined results: NULL and empty texts have statistics of zero and get a score;
repeated rows score alike; NULL labels are left out; without labels of both
classes every score is 0.5; an empty table gives an empty result. Other columns
may have any name, and no column but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import map_column, pack, read_table
from isobar.operators.lineage import cut_lineage

N_COORDINATES = 256
RIDGE = 1.0
GOOD_AT = 0.3

# Byte classes whose shares are statistics; every other byte is in class 0.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"-()", b"!?",
            b"#*$%&|<>", bytes(range(128, 256)))
_CLASS_OF = np.zeros(256, np.uint8)
for _i, _members in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_members)] = _i


def statistics(text: str | None) -> list[float]:
    """Shares of byte classes, sizes, and how often words and lines repeat."""
    body = (text or "").encode("utf-8", "surrogatepass")
    words, lines = body.split(), [line for line in body.split(b"\n") if line.strip()]
    shares = np.bincount(_CLASS_OF[np.frombuffer(body, np.uint8)], minlength=len(_CLASSES) + 1) / max(1, len(body))
    repeated = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    return [*shares.tolist(), float(np.log1p(len(words))), sum(map(len, words)) / max(1, len(words)),
            len(set(words)) / max(1, len(words)), repeated, len(set(lines)) / max(1, len(lines))]


@dataclass
class KernelRidge:
    """Score = weights . cos(statistics @ directions + phases)."""
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None

    def coordinates(self, statistics_rows: np.ndarray) -> np.ndarray:
        z = np.clip((statistics_rows - self.mean) / self.scale, -8, 8)
        return np.c_[np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases)), np.ones(len(z))]

    def column(self, packed: DataFrame) -> DataFrame:
        """(row, raw) with scores rounded to a thousandth, which bounds the steps of the calibration."""
        return map_column(packed, lambda rows: [pa.array(np.round(
            self.coordinates(_matrix(rows, len(self.mean))) @ self.weights, 3))], "raw double", "statistics")


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _normal_equations(labelled: DataFrame, model: KernelRidge) -> np.ndarray:
    """Sum over all rows of the outer product of (coordinates, label) with itself."""
    size = len(model.phases) + 2
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = np.c_[model.coordinates(_matrix(batch.column(0), len(model.mean))), batch.column(1).to_numpy()]
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "value"])

    cells = (labelled.select("statistics", "label").mapInArrow(run, "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((size, size))
    for cell, value in cells:
        total[upper[0][cell], upper[1][cell]] = total[upper[1][cell], upper[0][cell]] = value
    return total


def text_statistics(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(row, statistics) per document: the caller's columns (or ``keep``) packed, and the statistics of the whole text."""
    return map_column(pack(docs, keep, text=text_column), lambda texts: [pa.array(
        [statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))], "statistics array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                label_column: str = "quality") -> tuple[KernelRidge, IsotonicRegressionModel] | None:
    """Fit on every labelled document; ``measured`` has the id in its packed row. A quarter is left for the calibration."""
    known = (labels.select(F.col(id_column).alias("of"), F.col(label_column).cast("double").alias("label"))
             .where("of is not null and label is not null").dropDuplicates(["of"]))
    labelled = cut_lineage(measured.join(known, F.col(f"row.{id_column}") == F.col("of"))
                           .select(F.struct("label").alias("row"), "statistics", "label",
                                   (F.pmod(F.xxhash64("of"), F.lit(4)) == 0).alias("calibrates")))
    width = len(statistics(None))
    column = lambda i: F.get("statistics", F.lit(i))
    n, *moments = labelled.agg(F.count_distinct("label"), *[F.avg(column(i)) for i in range(width)],
                               *[F.stddev_pop(column(i)) for i in range(width)]).first()
    if n < 2:
        return None
    random = np.random.default_rng(7)
    model = KernelRidge(np.array(moments[:width]), np.array(moments[width:]) + 1e-6,
                        random.normal(size=(width, N_COORDINATES)) / np.sqrt(width), random.uniform(0, 2 * np.pi, N_COORDINATES))
    total = _normal_equations(labelled.where("not calibrates"), model)
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(len(total) - 1), total[:-1, -1])
    held = cut_lineage(model.column(labelled.where("calibrates")).select(F.col("row.label").alias("label"), "raw"))
    if held.isEmpty():
        return None
    return model, IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)


def score_quality(measured: DataFrame, model: tuple[KernelRidge, IsotonicRegressionModel] | None) -> DataFrame:
    """(row, score): the probability that a document is good."""
    if model is None:
        return measured.select("row", F.lit(0.5).alias("score"))
    ridge, calibration = model
    return calibration.transform(ridge.column(measured)).select("row", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document. Labels of a fifth of the ids are held out, to measure the fit."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 0
    measured = cut_lineage(text_statistics(read_table(spark, source_dir, "documents"), keep=["doc_id"]))
    model = fit_quality(measured, read_table(spark, source_dir, "labels").where(~held_out("doc_id")))
    return score_quality(measured, model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                                                 (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
