"""Phrase counts and scores against plain Python over small texts."""

import random
import re
from collections import Counter

from isobar.llm.components import connected_components
from isobar.llm.phrases import count_phrases, document_collocations, drop_contained, fixed_wordings, score_phrases, top_phrases

_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(docs, max_words=3):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total["und" if lang is None else lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update(("und" if lang is None else lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, total


def plain_collocations(docs, min_count=10, top=2000):
    counts, total = plain_counts(docs)
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= min_count:
            cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            longer = [n for (other, *w), n in counts.items() if other == lang and len(w) > len(words) and n >= min_count
                      and any(w[i:i + len(words)] == words for i in range(len(w)))]
            if not any(100 * n >= 50 * a for n in longer):
                found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return {(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def made_up_texts(n=400):
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "É", "été", "a\x1fb", "x\xa0y", "<b>", "zz", "über"]
    texts = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 40)))
        texts.append((text + rng.choice(["", "New York City", "one fixed wording of seven words here."]), rng.choice(["en", "en", "en", "fr", "e n", None])))
    return texts + [(None, "en"), ("", None), (" \t. ,", "de"), ("lone", "es")]


def test_collocations_equal_plain_python(spark, tmp_path):
    docs = made_up_texts()
    spark.createDataFrame([(t, l, 1) for t, l in docs], "text string, lang string, n int").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_collocations(spark, str(tmp_path)).collect()
    assert {(r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == plain_collocations(docs)
    assert len(found) == len({(r.lang, r["rank"]) for r in found}) > 50


def test_counts_do_not_depend_on_slices_and_parts(spark):
    docs = made_up_texts(200)
    counts, total = plain_counts(docs, 4)
    frame = spark.createDataFrame([(l, t) for t, l in docs], "n string, phrase string").repartition(4)
    found = count_phrases(frame, "phrase", "n", max_words=4, min_count=3, slice_chars=500, part_chars=1000).collect()
    expected = {(lang, " ".join(w), len(w), n) for (lang, *w), n in counts.items() if n >= 3 or len(w) == 0}
    assert {tuple(r) for r in found if r.words > 1} == {e for e in expected if e[2] > 1}
    assert {(r.lang, r.n) for r in found if r.words == 0} == {(lang, n) for lang, n in total.items() if n}
    assert len(found) == len({tuple(r)[:3] for r in found})


def test_fixed_wordings(spark):
    docs = [("a b c d e f. q q q q. x y z x y z x y z x y z", "en")] * 3 + [("k c d m", "en"), ("b c d", "fr")] * 3
    counts = count_phrases(spark.createDataFrame(docs, "text string, lang string"), min_count=3)
    found = {(r.lang, r.phrase): (r.path_start, r.path_words) for r in fixed_wordings(counts).collect()}
    # "b c d" and "k c d" both lead to "c d", from which "c d e" and "c d m" leave.
    assert found["en", "a b c"] == found["en", "b c d"] == ("a b c", 4)
    assert found["en", "c d e"] == found["en", "d e f"] == ("c d e", 4)
    assert found["en", "k c d"] == ("k c d", 3) and found["fr", "b c d"] == ("b c d", 3) and found["en", "q q q"] == ("q q q", 3)
    assert found["en", "x y z"] == found["en", "z x y"] == (None, None)


def test_large_counts_stay_exact(spark):
    big = 3_000_000_019
    rows = [("en", "a", 1, big + 2), ("en", "b", 1, big + 1), ("en", "a b", 2, big), ("en", "", 0, 4 * big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, n bigint")
    found = top_phrases(drop_contained(score_phrases(counts), counts), counts).collect()
    assert [r.score for r in found] == [1_000_000 * big * big // ((big + 2) * (big + 1))] and found[0].n == 4 * big


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_collocations(spark, str(tmp_path)).collect() == []


def test_size_estimates_stay_small_over_many_steps(spark):
    """A ring of phrases keeps pointer jumping going for as many steps as there could be edges on a path."""
    ring = [("en", phrase, 3, 10) for phrase in ("x y z", "y z x", "z x y")]
    rows = ring + [("en", f"a{i} b{i} c{i}", 3, 10) for i in range(1_000)]
    found = fixed_wordings(spark.createDataFrame(rows, "lang string, phrase string, words int, n bigint"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 1_000
    assert found.where("path_start IS NULL").count() == 3 and found.where("path_words = 3").count() == 1_000


def test_size_estimates_stay_small_over_linked_rows(spark):
    edges = spark.range(200).selectExpr("id AS u", "id + 1 AS v")
    found = connected_components(edges)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 1_000
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(201)}
