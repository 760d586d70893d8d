"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. Its outcome is one bit of
``failures``; the measurements behind it are stored beside it. A policy is a
set of rules under a version name, so changing a policy, or asking what a rule
costs, reads the narrow ledger and never the texts again.

Everything runs as built-in column functions, with no shuffle of texts.

Defined results: a NULL or empty text has no words, so it fails ``few_words``;
equal rows get equal ledger rows; an empty table gives an empty ledger. The
caller's columns stay packed in ``row``, so they may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import WORD_SPACE, pack, read_table

WINDOW = 5

# Rule name -> condition over the measurements under which a document fails. The position is the rule's bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 4 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 30 * n_words",
}

# Version -> the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2026-01": ("few_words", "repeated_words", "symbols", "duplicate_lines", "capitals", "long_words"),
}
CURRENT_POLICY = "2026-01"


def policy_mask(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WORD_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x09-\x0D ]+"))


def _covered_words(windows: Column) -> Column:
    """Number of words inside windows that occur twice or more, given each window's hash."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(sorted_windows, j)["h"] == x["h"], F.lit(False))
        return F.filter(sorted_windows, lambda x, j: same(x, j - 1) | same(x, j + 1))

    # Bind each intermediate array once, as the element of a one-element array.
    starts = F.transform(F.array(placed), lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["i"])))[0]
    return F.transform(F.array(starts), lambda s: F.aggregate(
        F.transform(s, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1), p + WINDOW) - p)),
        F.lit(0), lambda total, x: total + x))[0]


def measure_texts(packed: DataFrame) -> DataFrame:
    """Counts over each whole ``text``, beside the packed ``row``.

    Words are runs of characters other than ASCII white space. A duplicate line
    has a word and equals an earlier line. Repeated words lie in a five-word
    window that occurs twice or more in the text, the first one included.
    """
    has_word = lambda line: F.btrim(line, F.lit(WORD_SPACE)) != ""
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    return (packed.select("row", F.coalesce("text", F.lit("")).alias("text"))
            .select("row", "text", _words(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), has_word).alias("lines"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("windows", F.transform(starts, lambda h, i: F.xxhash64(
                h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])))
            # Through inline, a later filter stays above the measuring; pushed below, it would measure again.
            .select("row", F.inline(F.array(F.struct(
                F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
                 .otherwise(_covered_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
                F.size("lines").cast("long").alias("n_lines"),
                F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))))))


def evaluate_rules(measured: DataFrame) -> DataFrame:
    """The ledger: the measurements and ``failures``, with bit i set if rule i fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """The ledger with ``base_failed`` and the verdict ``kept`` of one policy version."""
    hit = lambda name: F.col("failures").bitwiseAND(F.lit(policy_mask(name))) != 0
    return ledger.withColumn("base_failed", hit("base")).withColumn("kept", ~(hit("base") | hit(version)))


def ablation(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects.

    The latter come back when the rule is taken out of the policy. The ledger is
    first counted by its failure bits, of which there are at most 2^rules.
    """
    names = list(RULES)
    by_bits = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(version))).alias("bits"))
               .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[version]]))
    return (by_bits.select("bits", "n", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_only_this")))


def document_quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    docs = pack(read_table(spark, source_dir, "documents"), keep=["doc_id"], text="text")
    return apply_policy(evaluate_rules(measure_texts(docs))).select("row.doc_id", "*").drop("row")
