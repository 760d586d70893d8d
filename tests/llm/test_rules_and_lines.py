"""Quality measurements and boilerplate lines against plain versions over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from isobar.llm import line_dedup, quality_rules
from isobar.llm.tables import pack

TEXTS = [None, "", " \n ", "one", "a b c d e a b c d e", "a a a a a a a", "x y\nx y\n\nx y \n z", "é\xa0ü # * | <b>",
         "one two three four five six seven eight nine ten", "A B C D E F G H I J K L", "\x0bq\x0c w\r\n\r\n", "#" * 3000]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measurements_and_verdicts(spark):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choice("abc") for _ in range(n)) for n in (5, 9, 30, 80)] + [
        " ".join(f"w{rng.randrange(60)}" for _ in range(300)) + " w1 w2 w3 w4 w5 w6 w7 w1 w2 w3 w4 w5 w6"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ledger = quality_rules.apply_policy(quality_rules.evaluate_rules(quality_rules.measure_texts(pack(docs, text="text"))))
    for r in ledger.collect():
        want = plain_measures(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.row.text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    assert ledger.where("kept").count() == sum(r.kept for r in ledger.collect())


def test_ablation_counts_what_one_rule_rejects(spark):
    names = list(quality_rules.RULES)
    bit = lambda *rules: sum(1 << names.index(r) for r in rules)
    ledger = spark.createDataFrame([(b,) for b in (0, bit("few_words"), bit("few_words", "symbols"), bit("symbols"), bit("symbols"))],
                                   "failures long")
    got = {r.rule: (r.failed, r.failed_only_this) for r in quality_rules.ablation(ledger).collect()}
    assert got["few_words"] == (2, 1) and got["symbols"] == (3, 2) and got["capitals"] == (0, 0)


def test_boilerplate_matches_plain_version(spark):
    rng = random.Random(6)
    rows = []
    for i in range(120):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"own {i} {j}" for j in range(rng.randrange(4))] + ["menu"] * (rng.random() < 0.6) + ["", "  "]
        lines += [f"sometimes {rng.randrange(9)}"]
        rng.shuffle(lines)
        rows.append((i, site, "\n".join(lines), "x"))
    rows += [(200 + i, "a", "copied\npage", "x") for i in range(50)] + [(300, "a", None, "x"), (301, "b", "", "x"), (302, "b", "menu", "x")]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string, clean string")
    on, texts = defaultdict(set), defaultdict(set)
    for _, site, text, _ in rows:
        if text is not None:
            texts[site].add(text)
            for line in text.split("\n"):
                on[site, line].add(text)
    drop = {k for k, v in on.items() if k[1].strip() and len(v) >= 5 and len(v) > 0.2 * len(texts[k[0]])}
    assert drop and ("a", "copied") not in drop
    for r in line_dedup.drop_boilerplate(pages, max_ratio=0.2).collect():
        text, site = r.row.text, r.row.source
        lines = (text or "").split("\n")
        kept = [x for x in lines if (site, x) not in drop]
        whole = text is None or not any(x.strip() for x in kept)
        assert r.clean == (text if whole else "\n".join(kept)), text
        assert r.n_dropped == (0 if whole else len(lines) - len(kept))
    assert line_dedup.drop_boilerplate(pages.limit(0)).count() == 0


def test_near_copies_keep_their_content(spark):
    """Copies of a page that differ in a few words are one page; a menu on different pages still goes."""
    rng = random.Random(7)
    line = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    original = [line() for _ in range(8)]
    rows = [(i, "a", "menu\n" + line()) for i in range(300)]
    for i in range(30):
        copy = list(original)
        copy[i % 8] += f" edited {i}"
        rows.append((1000 + i, "a", "\n".join(["menu", *copy])))
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for r in line_dedup.drop_boilerplate(pages).collect():
        assert r.clean == r.row.text.removeprefix("menu\n") and r.n_dropped == 1
