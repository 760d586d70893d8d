"""Collocations: phrases that occur more often than their parts suggest.

A text's longest phrases, here of three words, are the edges of a graph: an edge joins
the phrase without its last word to the phrase without its first. Edges are counted, and
every shorter phrase takes its count from the flow through its node: the edges that
leave it, plus the pieces of text that end there and so have no edge. The number of
words in a language is the flow through the empty phrase.

Tasks count a slice of text at a time and pack the counts into one compressed row per
part of the phrases, dealt by hash. A phrase thus reaches the shuffle at most once per
slice however often it occurs, and no word or word pair gathers in one place. Phrases
below the least count are dropped only after all slices are added up.

Frequent edges that follow one another without a fork form a path: a fixed wording
longer than the longest phrase counted. Paths are found by pointer jumping.

Defined results: a NULL text is empty; a NULL language is ``und``; punctuation and line
ends cut phrases; an empty table gives an empty result. Only the text and language
columns are read; others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.tables import read_table
from isobar.operators.lineage import cut_lineage, stored_step
from isobar.operators.lookup import broadcast_if_small

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is dropped if one longer phrase around it has at least this percentage of its count.
MAX_INSIDE_PERCENT = 50
TOP_PHRASES = 2_000
# Characters that a task counts at once, and characters whose phrases make one part.
SLICE_CHARS = 4_000_000
PART_CHARS = 8_000_000
# Phrases broadcast at most, about 20 MB; larger tables are joined by a shuffle.
MAX_BROADCAST_PHRASES = 100_000
# A-Z become lower case, a tab a space, and every character that ends a piece a line feed.
_TRANSLATE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def _translated(texts: pa.Array) -> pa.Array:
    """The texts with one byte per translated byte, so that their places stay the same."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(_TRANSLATE))
    return pa.LargeStringArray.from_buffers(len(texts), offsets, data)


def phrase_table(texts: pa.Array, langs: pa.Array, max_words: int = MAX_WORDS) -> tuple[np.ndarray, pa.Array]:
    """One row per word of ``texts``: language, word and the words after it in its piece (-1: none), as places in the second result."""
    pieces = pc.split_pattern(_translated(texts), "\n")
    piece_lang = np.repeat(np.arange(len(texts)), np.diff(pieces.offsets.to_numpy()))
    words = pc.split_pattern(pieces.flatten(), " ")
    piece = np.repeat(np.arange(len(piece_lang)), np.diff(words.offsets.to_numpy()))
    words = words.flatten()
    real = pc.not_equal(words, "")
    piece = piece[real.to_numpy(zero_copy_only=False)]
    coded, lang = words.filter(real).dictionary_encode(), langs.dictionary_encode()
    code = coded.indices.to_numpy()
    columns = [lang.indices.to_numpy()[piece_lang[piece]] + len(coded.dictionary), code]
    for ahead in range(1, max_words):
        following = np.full(len(code), -1, np.int32)
        same = piece[:-ahead] == piece[ahead:]
        following[:-ahead][same] = code[ahead:][same]
        columns.append(following)
    # Languages are quoted, so that a space ends them.
    names = pa.array([quote(name, safe="") for name in lang.dictionary.to_pylist()], pa.large_string())
    return np.stack(columns, axis=1), pa.concat_arrays([coded.dictionary, names])


def add_up(rows: np.ndarray, counts: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` in order, each with the sum of its counts."""
    if not len(rows):
        return rows, counts
    keys, bits = [], 64
    for column in rows.T:  # several columns in one sort key, as long as they fit
        if bits + n_words.bit_length() >= 63:
            keys.append(np.zeros(len(rows), np.int64))
            bits = 0
        bits += n_words.bit_length()
        keys[-1] = (keys[-1] << n_words.bit_length()) + column + 1
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    changed = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    starts = np.flatnonzero(np.r_[True, changed])
    return rows[order[starts]], np.add.reduceat(counts[order], starts)


def node_flows(edges: np.ndarray, counts: np.ndarray, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases and counts for every length, the longest first: a phrase has the counts of all rows that begin with it.

    Rows that end before the length of an edge are the pieces that end there.
    """
    for length in range(edges.shape[1], 0, -1):
        edges, counts = add_up(edges[:, :length], counts, n_words)
        whole = edges[:, -1] >= 0
        yield edges[whole], counts[whole]


def _spelled(rows: np.ndarray, words: pa.Array) -> pa.Array:
    """Each row's words with spaces between and a line feed at the end."""
    columns = [words.take(pa.array(column)) for column in rows.T]
    empty, space, line_end = (pa.scalar(c, pa.large_string()) for c in ("", " ", "\n"))
    columns[-1] = pc.binary_join_element_wise(columns[-1], empty, line_end)
    return pc.binary_join_element_wise(*columns, space)


def _count_slices(batches: Iterator[pa.RecordBatch], n_parts: int, max_words: int, slice_chars: int) -> Iterator[pa.RecordBatch]:
    """(part, width, phrases, counts) rows for each slice of a task's texts."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def packed(texts: list[pa.Array], langs: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        edges, words = phrase_table(pa.concat_arrays(texts), pa.concat_arrays(langs), max_words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
        for rows, counts in node_flows(edges, np.ones(len(edges), np.int64), len(words)):
            mixed = np.zeros(len(rows), np.uint64)
            for column in rows.T:
                mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            part = (mixed % np.uint64(n_parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            text, counts = _spelled(rows[order], words), counts[order].astype("<i8")
            ends = np.searchsorted(part[order], np.arange(n_parts + 1))
            _, places, data = text.buffers()
            places = np.frombuffer(places, np.int64, len(text) + 1)
            filled = [(p, a, b) for p, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([p for p, _, _ in filled], pa.int32()), pa.array([rows.shape[1]] * len(filled), pa.int32()),
                pa.array([compress(data[places[a]:places[b]]) for _, a, b in filled], pa.binary()),
                pa.array([compress(counts[a:b]) for _, a, b in filled], pa.binary())], names=["part", "width", "phrases", "counts"])

    texts, langs, size = [], [], 0
    for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
        texts.append(batch.column(0))
        langs.append(batch.column(1))
        size += pc.sum(pc.binary_length(batch.column(0))).as_py() or 0
        if size >= slice_chars:
            yield from packed(texts, langs)
            texts, langs, size = [], [], 0
    if texts:
        yield from packed(texts, langs)


def _merge_parts(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, words, n) of the frequent phrases, from rows sorted by part and width."""
    decompress = zstandard.ZstdDecompressor().decompress

    def merged(width: int, phrases: list[pa.Array], counts: list[np.ndarray]) -> pa.RecordBatch:
        total = pa.table({"phrase": pa.chunked_array(phrases), "n": np.concatenate(counts)}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        total = total.filter(pc.greater_equal(total["n_sum"], min_count if width > 1 else 1))
        found = [p.partition(" ") for p in total["phrase"].to_pylist()]
        return pa.RecordBatch.from_arrays([
            pa.array([unquote(lang) for lang, _, _ in found], pa.string()), pa.array([phrase for _, _, phrase in found], pa.string()),
            pa.array([width - 1] * len(found), pa.int32()), total["n_sum"].combine_chunks()], names=["lang", "phrase", "words", "n"])

    key, phrases, counts = None, [], []
    for batch in batches:
        for part, width, text, n in zip(*(column.to_pylist() for column in batch.columns)):
            if (part, width) != key and phrases:
                yield merged(key[1], phrases, counts)
                phrases, counts = [], []
            key = (part, width)
            counts.append(np.frombuffer(decompress(n), "<i8"))
            phrases.append(pc.split_pattern(pa.array([decompress(text)], pa.large_string()), "\n").flatten()[:len(counts[-1])])
    if phrases:
        yield merged(key[1], phrases, counts)


def count_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT, slice_chars: int = SLICE_CHARS, part_chars: int = PART_CHARS) -> DataFrame:
    """(lang, phrase, words, n) for all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times,
    and for the empty phrase, whose count is the number of all words in the language."""
    picked = docs.select(F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(lang_column, F.lit("und")).alias("lang"))
    n_parts = 1 + (picked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_chars
    return (picked.mapInArrow(lambda batches: _count_slices(batches, n_parts, max_words, slice_chars), "part int, width int, phrases binary, counts binary")
            .repartition(n_parts, "part").sortWithinPartitions("part", "width")
            .mapInArrow(lambda batches: _merge_parts(batches, min_count), "lang string, phrase string, words int, n bigint"))


def first_words(phrase: str | Column, count: int) -> Column:
    return F.substring_index(phrase, " ", count)


def last_words(phrase: str | Column, count: int) -> Column:
    return F.substring_index(phrase, " ", -count)


def _lookup(rows: DataFrame, table: DataFrame, n_table: int, phrase: Column, name: str) -> DataFrame:
    """``rows`` with the count of ``phrase`` as ``name``."""
    found = broadcast_if_small(table.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("n").alias(name)), n_table, MAX_BROADCAST_PHRASES)
    return rows.join(found, (F.col("lang") == F.col("_lang")) & (phrase == F.col("_phrase"))).drop("_lang", "_phrase")


def score_phrases(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) for every phrase of two words or more in ``counts``.

    A phrase cut in two scores 1,000,000 a² / (l r), rounded down, where a, l and r count the phrase, its first and
    its second part. The cut with the lowest score counts; of equal ones the first.
    """
    sizes = {r.words: r["count"] for r in counts.groupBy("words").count().collect()}
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    scored = None
    for words in range(2, max_words + 1):
        rows = counts.where(F.col("words") == words)
        for cut in range(1, words):
            for part, length, name in ((first_words("phrase", cut), cut, f"l{cut}"), (last_words("phrase", words - cut), words - cut, f"r{cut}")):
                rows = _lookup(rows, counts.where(F.col("words") == length), sizes.get(length, 0), part, name)
        rows = rows.withColumn("best", F.array_min(F.array(*[F.struct(
            F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole("n") * whole("n"), whole(f"l{cut}") * whole(f"r{cut}")).alias("score"),
            F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")) for cut in range(1, words)])))
        rows = rows.select("lang", "phrase", "words", F.col("n").alias("a"), "best.l", "best.r", "best.score")
        scored = rows if scored is None else scored.unionByName(rows)
    return scored


def drop_contained(phrases: DataFrame, counts: DataFrame, max_words: int = MAX_WORDS, inside_percent: int = MAX_INSIDE_PERCENT) -> DataFrame:
    """``phrases`` without those that a longer phrase of ``counts`` contains in at least ``inside_percent`` of their occurrences.

    The phrases one word longer tell: any longer one occurs no more often than the one between.
    """
    longer = counts.where(F.col("words") > 2)
    part = lambda count: F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)
    around = (longer.select(F.col("lang").alias("_lang"), "n", F.explode(F.array(part(F.col("words") - 1), part(1 - F.col("words")))).alias("_phrase"))
              .groupBy("_lang", "_phrase").agg(F.max("n").alias("_around")))
    return (phrases.join(around, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left")
            .where(F.col("_around").isNull() | (100 * F.col("_around") < inside_percent * F.col("a"))).drop("_lang", "_phrase", "_around"))


def fixed_wordings(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, path_start, path_words) for the longest phrases: the path of edges without a fork that each lies
    on, by its first edge and its number of words. Both are NULL on a path that runs in a circle.

    Every edge points to the one before it, then to the one before that, then four further back, until all point to
    the first; a path of n edges takes about log2(n) joins.
    """
    edges = counts.where(F.col("words") == max_words).select("lang", "phrase")
    ends = edges.select("lang", "phrase", F.explode(F.array(
        F.struct(last_words("phrase", max_words - 1).alias("node"), F.lit(True).alias("enters")),
        F.struct(first_words("phrase", max_words - 1).alias("node"), F.lit(False).alias("enters")))).alias("end"))
    links = (ends.groupBy("lang", "end.node").agg(
        F.count_if("end.enters").alias("n_in"), F.count_if(~F.col("end.enters")).alias("n_out"),
        F.max(F.when(F.col("end.enters"), F.col("phrase"))).alias("before"), F.max(F.when(~F.col("end.enters"), F.col("phrase"))).alias("phrase"))
        .where("n_in = 1 AND n_out = 1 AND before != phrase").select("lang", "phrase", "before"))
    paths = stored_step(edges.join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("start"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("bigint").alias("steps")))
    n_edges, total = paths.agg(F.count("*"), F.sum("steps")).first()
    reach, before = 1, None
    while total != before and reach <= n_edges:
        ahead = paths.select("lang", F.col("phrase").alias("start"), F.col("start").alias("next"), F.col("steps").alias("more"))
        # Files of phrases are far smaller than the phrases, so Spark would broadcast too many of them.
        ahead = F.broadcast(ahead) if n_edges <= MAX_BROADCAST_PHRASES else ahead.hint("shuffle_merge")
        paths = stored_step(paths.join(ahead, ["lang", "start"]).select(
            "lang", "phrase", F.col("next").alias("start"), (F.col("steps") + F.col("more")).alias("steps")))
        reach, before, total = 2 * reach, total, paths.agg(F.sum("steps")).first()[0]
    open_paths = paths.where(F.col("steps") < n_edges)
    lengths = open_paths.groupBy("lang", "start").agg((F.max("steps") + max_words).alias("path_words"))
    found = open_paths.join(broadcast_if_small(lengths, max_rows=MAX_BROADCAST_PHRASES), ["lang", "start"]).select("lang", "phrase", F.col("start").alias("path_start"), "path_words")
    return edges.join(found, ["lang", "phrase"], "left")


def top_phrases(scored: DataFrame, counts: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The first ``top`` phrases of each language by score, count and text, with their rank and the language's words."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within shares of a language, so that the last step gets a bounded number of rows.
    share = F.pmod(F.xxhash64("phrase"), F.lit(16))
    scored = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    words = counts.where("words = 0").select(F.col("lang").alias("_lang"), "n")
    first = scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    return first.join(broadcast_if_small(words), F.col("lang") == F.col("_lang")).drop("_lang", "place")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    counts = cut_lineage(count_phrases(read_table(spark, source_dir, "documents")))
    top = cut_lineage(top_phrases(drop_contained(score_phrases(counts), counts), counts))
    paths = fixed_wordings(counts).select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), "path_words")
    return top.join(paths, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words")
