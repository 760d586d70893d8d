"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.decontamination import drop_contaminated
from isobar.llm.line_dedup import drop_boilerplate
from isobar.llm.quality_rules import apply_policy, evaluate_rules, measure_texts
from isobar.llm.sentencepiece_codec import encode_pieces, read_model
from isobar.llm.simhash import drop_near_duplicates
from isobar.llm.tables import pack, read_table, unpack
from isobar.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    return unpack(apply_policy(evaluate_rules(measure_texts(pack(docs, text="text")))).where("kept"))


def boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(docs)
    return unpack(cleaned, text=F.col("clean"), n_chars=F.when(F.col("n_dropped") == 0, F.col("row.n_chars"))
                  .otherwise(F.char_length("clean")).cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids."""
    encoded = encode_pieces(docs, read_model(), keep=["doc_id", "lang", "source"])
    return encoded.select("row.*", F.size("ids").alias("n_ids"), "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", boilerplate),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each written to the shared folder and read again."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
