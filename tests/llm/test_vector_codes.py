"""Vector codes against a search over all entries in plain Python."""

import hashlib
import math

import numpy as np
import pytest

from isobar.llm.vector_codes import (decode_vectors, embedding_codes, encode_vectors, integer_vectors, nearest_entries,
                                     train_codebooks)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows, n_parts=16, n_entries=64, rounds=2):
    """vec_id -> (code, error) and the codebooks, comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // n_parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    books = [[cut(v, p) for _, v in kept[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                groups.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(book)]
    codes = {}
    for i, v in kept:
        found = [nearest(cut(v, p), books[p]) for p in range(n_parts)]
        codes[i] = "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)
    return codes, books


def test_search_equals_comparing_all_entries():
    random = np.random.default_rng(5)
    for size in (1, 3, 4):
        parts, entries = random.integers(-9, 9, (400, size)), random.integers(-9, 9, (40, size))
        all_distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest_entries(parts, entries)
        assert (found == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


@pytest.mark.parametrize("n_rows", [5, 200])
def test_codes_equal_plain_python(spark, tmp_path, n_rows):
    random = np.random.default_rng(n_rows)
    rows = [(i * 3, [float(np.float32(x)) for x in random.normal(size=32)], None if i % 7 == 0 else i % 3) for i in range(n_rows)]
    rows[2] = (rows[2][0], rows[1][1], 1)  # equal vectors
    rows += [(1000, None, 1), (1001, [None] + [0.5] * 31, 1), (1002, [math.nan] * 32, 2), (1003, [math.inf] * 32, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, books = plain_codes(rows)
    labels = {i: label for i, _, label in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == n_rows
    for r in found:
        assert (r.code, r.error) == codes[r.vec_id]
        assert r.label_error == sum(error for i, (_, error) in codes.items() if labels[i] == labels[r.vec_id])
        assert r.codebooks_sha256 == digest


def test_odd_vectors(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path)).collect() == []
    rows = [(1, [0.5, 1.0], "a", b"x"), (1, [0.5, 1.0], "a", b"x"), (None, [0.0, -1.0], None, None), (2, [3.0], "b", None), (3, [], "c", None)]
    packed = integer_vectors(spark.createDataFrame(rows, "id bigint, v array<double>, row string, code binary"), "v")
    books = train_codebooks(packed, "id", n_parts=2, n_entries=2)
    coded = {(r.row.id, r.row.row): (r.code and bytes(r.code), r.error) for r in encode_vectors(packed, books).collect()}
    assert coded[2, "b"] == coded[3, "c"] == (None, None)
    assert coded[1, "a"][1] == 0
    assert decode_vectors(np.frombuffer(coded[1, "a"][0], np.uint8)[None], books).tolist() == [[128, 256]]
