"""Benchmark passages in training documents, found by Wu-Manber search over words.

A test item is searched as all its windows of ten consecutive words; an item of
fewer words is one window. The search reads a text in steps: the last two words
under the window tell, from a shift table, how far the next possible occurrence
lies. Only where that distance is zero does a bucket of windows ending in these
two words come into play, and each is compared in full.

Texts are searched where they lie, with no shuffle. The benchmark is split into
blocks of a fixed size. The driver reads one block at a time and a task builds
the tables of one block at a time; a task also holds the items' plain texts.

Defined results: NULL and empty texts have no words and no hits; an item
without words is never found; items that share an id count once, a NULL id as an
empty string; repeated rows are treated alike; an empty benchmark hits nothing.
Other columns may have any name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import map_column, pack, read_table, unpack

WINDOW_WORDS = 10
# Characters of test items whose tables a task holds at once (about 200 MB).
BLOCK_CHARS = 5_000_000
# Every ASCII character that is neither a digit nor a letter separates words.
_SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return [w for w in _SEPARATORS.split((text or "").translate(_LOWER)) if w]


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[str, int] = {}
        self.buckets: dict[str, dict[str, set[str]]] = {}

    def add(self, window: list[str], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = " ".join(window[end - self.block:end])
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        bucket = self.buckets.setdefault(" ".join(window[-self.block:]), {})
        bucket.setdefault(" ".join(window), set()).add(item)

    def find(self, text: list[str]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        skip = self.length - self.block + 1
        end = self.length
        while end <= len(text):
            suffix = " ".join(text[end - self.block:end])
            step = self.shift.get(suffix, skip)
            if step:
                end += step
                continue
            items = self.buckets[suffix].get(" ".join(text[end - self.length:end]))
            if items:
                yield end - self.length, items
            end += 1


def build_searches(items: list[tuple[str, str | None]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        found = words(text)
        size = min(window_words, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            searches.setdefault(size, WindowSearch(size)).add(found[i:i + size], item)
    return list(searches.values())


def hits(text: list[str], searches: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges inside an occurrence, and the items that occur."""
    spans, items = [], set()
    for search in searches:
        for at, found in search.find(text):
            spans.append((at, at + search.length))
            items |= found
    return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS,
                            keep: list[str] | None = None) -> DataFrame:
    """(row, n_words, spans, items) per document: the caller's columns (or ``keep``) packed, the number of
    words, the merged word ranges ``[start, end)`` inside benchmark windows, and the sorted item ids.
    """
    context = docs.sparkSession.sparkContext
    tests = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_column).alias("text")).where(F.col("text").isNotNull())
    blocks = 1 + (tests.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars
    number = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    shared = [context.broadcast([tuple(r) for r in tests.where(number == n).toLocalIterator()]) for n in range(blocks)]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    whole = []  # a single block's tables are built once per task

    def compute(batch: pa.Array) -> list[pa.Array]:
        texts = [words(t) for t in batch.to_pylist()]
        spans, items = [[] for _ in texts], [set() for _ in texts]
        for block in shared:
            searches = whole or build_searches(block.value, window_words)
            if len(shared) == 1:
                whole[:] = searches
            for i, text in enumerate(texts):
                more_spans, more_items = hits(text, searches)
                spans[i] += more_spans
                items[i] |= more_items
        return [pa.array(map(len, texts), pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in merge_spans(s)] for s in spans], pa.list_(span)),
                pa.array([sorted(i) for i in items], pa.list_(pa.string()))]

    in_row = keep is None
    packed = pack(docs) if in_row else pack(docs, keep, text=text_column)
    return map_column(packed, compute, "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>",
                      text_column if in_row else "text", in_row=in_row,
                      rows=500 if blocks == 1 else 10_000)  # several blocks: build their tables less often


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs."""
    return unpack(find_benchmark_passages(docs, benchmark, text_column).where(F.size("spans") == 0))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and from which items."""
    found = find_benchmark_passages(read_table(spark, source_dir, "documents"),
                                    read_table(spark, source_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
