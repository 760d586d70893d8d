"""Near-duplicates, benchmark passages and licences against plain versions over small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from isobar.llm import components, decontamination, licences, simhash

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew Alder".split()


def sentence(random_: random.Random, n: int) -> str:
    return " ".join(random_.choice(WORDS) + str(random_.randrange(40)) for _ in range(n))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(marks: dict) -> dict:
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 60) for _ in range(12)]
    texts += [t + " end" for t in texts[:5]] + [t.upper() for t in texts[3:6]] + texts[:2] * 3
    texts += [None, "", " \n\t", "one", "One", "a b c", "É\xa0b c d e", "x" * 5000]
    rows = [(i * 3 + 1, t, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: got[i].fingerprint for i in got} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {i: got[i].component_id for i in got} == plain_groups(marks)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(marks).values()))


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "e f g h i")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2]


def test_missing_and_shared_ids_lose_no_text(spark):
    a, b, c, d = (sentence(random.Random(i), 40) for i in range(4))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (2, c), (2, d), (None, d)], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (1, c), (2, d)], key=str)


@pytest.mark.parametrize("file_rows", [1_000_000, 40])
def test_links_connect_dense_groups(spark, file_rows):
    """Chains and clouds of close fingerprints, also with files cut into parts."""
    rng = random.Random(3)
    bits = {0, (1 << 64) - 1}
    for _ in range(4):
        at = rng.getrandbits(64)
        for _ in range(60):
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            bits.add(at)
    bits |= {rng.getrandbits(64) for _ in range(50)}
    marks = {b - (1 << 64) if b >> 63 else b: b for b in bits}
    frame = spark.createDataFrame([(b,) for b in marks], "bits long")
    links = simhash.near_links(frame, len(marks), 4, file_rows)
    assert all((marks[r.u] ^ marks[r.v]).bit_count() <= 4 for r in links.collect())
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert {b: got.get(b, b) for b in marks} == plain_groups(marks)


def test_block_choices_cover_every_close_pair():
    rng = random.Random(1)
    for n in (10, 10**6, 10**9):
        masks = simhash.block_masks(n, 4)
        for _ in range(200):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), 4):
                b ^= 1 << bit
            assert any(a & m == b & m for m in masks)


def test_components_of_a_long_path(spark):
    order = list(np.random.default_rng(2).permutation(300))
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in zip(order, order[1:])] + [(900, 901), (5, 5)], "u long, v long")
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}
    assert components.connected_components(edges.limit(0)).count() == 0


def plain_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        size = min(10, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == item_words[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [5_000_000, 300])
def test_benchmark_passages_match_plain_search(spark, block_chars):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([25, 14, 10, 9, 3, 1, 12])] + [(7, None), (8, "?!"), (9, "oak1 oak1 oak1")]
    texts = [None, "", "...", sentence(rng, 200), "oak1, OAK1; oak1 oak1"]
    for _, text in items[:7]:
        words = text.split()
        texts += [sentence(rng, 8) + " " + text.upper().replace(" ", ", ") + " " + sentence(rng, 5),
                  " ".join(words[2:13]), " ".join(words[:-1]), text + " " + text]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, tests, block_chars=block_chars).collect()
    for r in found:
        got = (r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
        assert got == plain_contamination(r.row.text, items), r.row.text
    clean = decontamination.drop_contaminated(docs, tests)
    assert clean.columns == docs.columns and clean.count() == sum(not r.spans for r in found)
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == len(texts)


def test_licences_in_other_dress(spark):
    known = licences.known_licences(spark)
    mit = next(r.text for r in known.collect() if r.licence == "MIT" and len(r.text) > 500)
    # Made-up copyright holders.
    dressed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2019-2021 Ada Example").replace(". ", ".\n").replace("SUBLICENSE", "sub-licence")
    texts = [dressed, mit + " And more.", "Some words.\n  licensed under cc-by-nc 4.0\nMore", "MIT", None, "", "Copyright 2020 Ada Example"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences string")
    got = {r.doc_id: (r.whole_text, r.licences) for r in licences.find_licences(docs, known).collect()}
    assert got == {0: ("MIT", ["MIT"]), 2: (None, ["CC-BY-NC-4.0"])}
    assert licences.find_licences(docs.limit(0), known).count() == 0


def test_licence_files_as_projects_write_them(spark):
    known = licences.known_licences(spark)
    texts = {r.licence: r.text for r in known.collect() if len(r.text) > 500}
    # Made-up copyright holders.
    terms = {name: texts[name].split("<copyright holders>\n", 1)[1] for name in ("MIT", "BSD-3-Clause")}
    holder = "Copyright (c) 2021, Ada Example\n"
    bsd = terms["BSD-3-Clause"].replace("1. ", " * ").replace("2. ", " * ").replace("3. ", " * ").replace("the copyright holder nor", "Example Works Ltd. nor")
    files = [("MIT", "The MIT License (MIT)\n\n" + holder + terms["MIT"]), ("MIT", holder + terms["MIT"]), ("MIT", terms["MIT"]),
             ("MIT", "MIT License\n" + holder + terms["MIT"].replace("NONINFRINGEMENT", "NON-INFRINGEMENT")),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + holder + "All rights reserved.\n" + terms["BSD-3-Clause"]),
             ("BSD-3-Clause", holder + "All rights reserved.\n" + terms["BSD-3-Clause"]), ("BSD-3-Clause", holder + terms["BSD-3-Clause"]),
             ("BSD-3-Clause", holder + "All rights reserved.\n" + bsd),
             (None, "The MIT License (MIT)\n" + holder + terms["MIT"] + "\nAnd more text."), (None, "MIT License"), (None, "All rights reserved."),
             (None, holder + terms["MIT"] * 300)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    got = {r.doc_id: r.whole_text for r in licences.find_licences(docs, known).collect()}
    assert [got.get(i) for i in range(len(files))] == [name for name, _ in files]
    tied = spark.createDataFrame([("B", "Do as you like"), ("A", "do as you like!")], "licence string, text string")
    assert [r.licences for r in licences.find_licences(spark.createDataFrame([(1, "Do as you like.")], "doc_id long, text string"), tied).collect()] == [["A"]]


def test_long_licence_texts(spark):
    known = licences.known_licences(spark)
    apache = max((r.text for r in known.collect() if r.licence == "Apache-2.0"), key=len)
    terms = apache[:apache.index("APPENDIX")]
    assert len(terms) > 9000
    texts = [apache.upper().replace("\n", "  \n\t"), terms, terms[:5000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.whole_text for r in licences.find_licences(docs, known).collect()}
    assert {i for i, licence in got.items() if licence == "Apache-2.0"} == {0, 1}
