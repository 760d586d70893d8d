"""Reading the corpus tables, and keeping a caller's columns through an operator."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def use_one_thread() -> None:
    """Keep the tokenizers library to the thread that calls it, unless the user set it otherwise.

    Spark already runs a task per core. Each further thread keeps memory of its own for as long as the Python worker lives.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def pack(df: DataFrame, keep: Sequence[str] | None = None, **columns: str | Column) -> DataFrame:
    """The caller's columns (or those in ``keep``) as one ``row`` column beside those an operator needs.

    An operator can then add columns of any name; ``unpack`` returns the caller's own.
    """
    row = F.struct("*") if keep is None else F.struct(*keep)
    return df.select(row.alias("row"), *[(F.col(c) if isinstance(c, str) else c).alias(name)
                                         for name, c in columns.items()])


def unpack(df: DataFrame, **changed) -> DataFrame:
    """The packed columns again, in their order, some of them with new values."""
    names = df.schema["row"].dataType.names
    return df.select(*[(changed[n] if n in changed else F.col("row").getField(n)).alias(n) for n in names])


def map_column(packed: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], schema: str,
               column: str = "text", rows: int = 500, in_row: bool = False) -> DataFrame:
    """(row, *schema) for packed rows: ``compute`` turns a few ``rows`` of ``column`` at a time into the columns of ``schema``.

    With ``in_row`` the column is one of the caller's own, so that its values travel once and not twice.
    """
    fields = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, rows) for whole in batches for i in range(0, whole.num_rows, rows)):
            values = pc.struct_field(batch.column(0), place) if in_row else batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(values)], names=["row", *fields.names])

    place = packed.schema["row"].dataType.names.index(column) if in_row else None
    return packed.select("row", *([] if in_row else [column])).mapInArrow(run, T.StructType([packed.schema["row"], *fields]))
