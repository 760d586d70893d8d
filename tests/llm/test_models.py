"""Held-out accuracy of the classifiers on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from isobar.llm import quality_classifier, toxicity

PLAIN = "table river window garden morning letter bridge market winter summer paper silver".split()
# Made-up rude words that stand for toxic language.
RUDE = "blorkhead snivelwretch gruntfool muckbrain".split()


def made_up(n: int, bad) -> list[tuple]:
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice(PLAIN) + rng.choice(["", "s", "ly", "er"]) for _ in range(rng.randrange(40, 160)))
    return [(i, bad(text(), rng) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(n)]


def accuracy(scored, rows, at) -> float:
    truth = {i: label for i, _, label in rows}
    got = {r.row.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values())
    return sum((got[i] >= at) == bool(truth[i]) for i in truth) / len(truth)


def test_toxicity_on_unseen_documents(spark):
    def rude(text, rng):
        words = text.split()
        for _ in range(1 + len(words) // 12):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        return " ".join(words)

    rows = made_up(900, rude)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert accuracy(toxicity.score_toxicity(docs.where("doc_id >= 600"), model), rows[600:], 0.5) > 0.95
    odd = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (3, "a" * 50_000, 2.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_typical_passages_of_a_rare_language():
    """One toxic text in fifty is in another language, with a made-up rude word in many forms."""
    rng = random.Random(2)
    text = lambda *rude: " ".join([rng.choice(PLAIN) + str(rng.randrange(900)) for _ in range(40)] + list(rude)).encode()
    toxic = [text("krapouteux" + "abcdefghij"[i // 50] if i % 50 == 0 else rng.choice(RUDE)) for i in range(500)]
    found = toxicity.typical_passages(toxic, [text() for _ in range(1500)], toxicity.TOXIC_FACTOR)
    assert any(b"krapout" in passage for passage in found) and any(b"muckbrai" in passage for passage in found)


def test_each_dictionary_ends_with_words_of_its_class():
    rng = random.Random(4)
    text = lambda words, *rude: " ".join([rng.choice(words) for _ in range(30)] + list(rude)).encode()
    toxic, ordinary = toxicity.train_dictionaries([text(PLAIN[:6], rng.choice(RUDE)) for _ in range(300)], [text(PLAIN) for _ in range(300)])
    assert len(toxic) == len(ordinary)
    own, other = toxic[-30:], ordinary[-30:]
    assert any(word[:8].encode() in own for word in RUDE) and not any(word.encode() in own for word in PLAIN)
    assert any(word[:8].encode() in other for word in PLAIN[6:]) and b"blorkhea" not in ordinary


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.fit_toxicity(docs, labels) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.5}


def test_quality_on_unseen_documents(spark):
    junk = lambda text, rng: rng.choice([text.upper() + "!!", text.replace(" ", " | "), text.replace(" ", "*** ")])
    rows = made_up(900, junk)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - y) for i, _, y in rows if i < 600], "doc_id long, quality int")
    measured = quality_classifier.text_statistics(docs)
    model = quality_classifier.fit_quality(measured, labels)
    good = [(i, t, 1 - y) for i, t, y in rows[600:]]
    assert accuracy(quality_classifier.score_quality(measured.where("row.doc_id between 600 and 899"), model), good, 0.5) > 0.95
    assert quality_classifier.score_quality(measured, model).where("score is null or score < 0 or score > 1").count() == 0
    assert quality_classifier.fit_quality(measured, labels.limit(0)) is None
    assert {r.score for r in quality_classifier.score_quality(measured, None).collect()} == {0.5}
