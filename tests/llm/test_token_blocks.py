"""Token files against the tokenizer's own output, and exact round trips of blocks."""

import glob
import os
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from isobar.llm.token_blocks import (TOKENIZER_FILE, TextEncoder, TokenFile, document_token_files, format_file, pack_block,
                                     read_token_files, read_tokenizer, unpack_block, write_token_files)


@pytest.mark.parametrize("ids", [[0], [7] * 1024, list(range(1000)), [3, 2**32 - 1, 0, 5], [50_000] * 999 + [1], [1, 2, 2**31]])
def test_blocks_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack_block(b"xx" + pack_block(ids), 2, len(ids)) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.array([5, 6] * 500 + [4_000_000_000] * 9, np.uint32)
    assert len(pack_block(ids)) < 1009 / 8 + 9 * 6 + 16


def test_a_file_is_read_from_any_place():
    random = np.random.default_rng(3)
    docs = [random.integers(0, 50_000, n).astype("<u4") for n in (0, 1, 700, 3, 260)]
    file = TokenFile(format_file(4, 2, ["a", None, "é", "", "b"], np.concatenate(docs), np.array(list(map(len, docs))), block_ids=64) + b"\n")
    whole = np.concatenate(docs)
    assert (file.partition, file.sequence, file.names) == (4, 2, ["a", None, "é", "", "b"])
    assert file.doc_starts.tolist() == [0, 0, 1, 701, 704, 964]
    for start, end in ((0, 964), (0, 0), (63, 65), (700, 964), (128, 192)):
        assert (file.read(start, end) == whole[start:end]).all()


def test_words_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    texts = ["", " ", "a  b\n\n c\t\td \n", "don't stop; it's 12.5% (x)", "  lead", "trail  ", "\xa0 b \xa0\n c", "a\x1f \x1fb", "x　　y z",
             "a   b", "a \n  b", "x \n y", "it's 'tis 're,'s", "y  ", "été 中文 текст 🙂🙂  🙂", "<|endoftext|> a<|endoftext|>b", "a\r\n\r\nb", "_-_ --  ** \x00 \x0b\x0c q", "word " * 500 + "x" * 3000]
    encoder = TextEncoder(read_tokenizer())
    for _ in range(2):
        ids, counts = encoder.encode(pa.array([None, *texts]))
        assert counts[0] == 0 and [part.tolist() for part in np.split(ids, np.cumsum(counts)[1:-1])] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_letters_of_other_alphabets_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts = ["Élan, été.\nÀ l'œuvre!", "straße\tÜber\n\nÖl \nß.\rx", "привет, мир.\nЁж", "ñandú² é1 ño\u0301 a\u0300.", "x\n\n\né \n\té", "ий\u0482б ×é÷"]
    ids, counts = TextEncoder(read_tokenizer()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_come_again_are_not_encoded_again(monkeypatch):
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + j)}{chr(97 + k)}{chr(97 + m)}" for j in range(20) for k in range(20) for m in range(20)) for i in range(10)]
    encoder, learned = TextEncoder(read_tokenizer()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    for text in texts * 2:
        encoder.encode(pa.array([text]))
    assert len(learned) == len(set(learned)) >= 80_000


def test_documents_equal_the_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        start, expected = 0, {}
        for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect():
            ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
            expected[r.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)
        found = document_token_files(spark, folder).collect()
        assert len(found) == len(expected)
        assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_odd_documents_and_small_files(spark, scratch):
    rows = [(None, "no id", 1), (None, None, 2), (5, "b", 1), (5, "a b", 1), (5, "b", 1), (1, "", 3), (9, "long " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "id bigint, text string, start int").repartition(4)
    write_token_files(docs, f"{scratch}/some", read_tokenizer(), id_column="id", file_ids=3)
    assert glob.glob(f"{scratch}/some/part-*")
    found = sorted(read_token_files(spark, f"{scratch}/some").collect(), key=lambda r: r.start)
    assert [r.name for r in found] == [None, None, "1", "5", "5", "5", "9"]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    assert found[-1].n_tokens == len(found[-1].ids) > 20_000 and found[2].ids == [0]
    write_token_files(docs.limit(0), f"{scratch}/none", read_tokenizer(), id_column="id")
    assert read_token_files(spark, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("encoder", [
    "from isobar.llm.token_blocks import TextEncoder, read_tokenizer; e = TextEncoder(read_tokenizer()); run = lambda w: e.encode(pa.array(w))",
    "from isobar.llm.sentencepiece_codec import PieceCodec, read_model; run = PieceCodec(read_model()).encode"])
def test_encoding_starts_no_threads(encoder):
    """A task has one core; threads beside it would keep memory for as long as the worker lives."""
    code = (f"import os, pyarrow as pa; {encoder}; before = len(os.listdir('/proc/self/task'))\n"
            "run([f'x{i} y{i}.' for i in range(2000)]); print(len(os.listdir('/proc/self/task')) - before)")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout == "0\n"
