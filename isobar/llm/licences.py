"""Licence texts and notices found by their canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines
and spelling. All of that is normalised away, and the digest of what is left is
looked up among those of known texts. Whole documents are looked up, as they are
and without title, "All rights reserved" and list numbers, which copies often
lack. So is every line, since a notice is usually a line of its own.

Texts are normalised by built-in functions where they lie; only matches are
grouped. The known texts are a parameter; they are broadcast if they are few.

Defined results: if licences share a text, the first name by text counts; NULL, empty and wordless texts match nothing; repeated ids are
one document; an empty table gives an empty result. Only the id and text columns
are read, so other columns may have any name.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.tables import read_table
from isobar.operators.lookup import broadcast_if_small

# Spellings that count as equal in licence texts.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "copyright owner": "copyright holder", "authorisation": "authorization",
    "authorised": "authorized", "organisation": "organization", "recognised": "recognized", "favour": "favor",
    "honour": "honor", "per cent": "percent", "whilst": "while", "wilful": "willful",
    "fulfil": "fulfill", "acknowledgement": "acknowledgment", "https": "http",
    "non infringement": "noninfringement", "copyright owners": "copyright holders", "judgement": "judgment", "programme": "program",
}
# Lines above the terms: titles, and what often follows a copyright line.
_ABOVE_TERMS = r"^(?:(?:all rights reserved|(?:the )?(?:[\p{L}\p{N}]+ ){0,5}license(?: mit| isc| bsd)?)\n)+"
# The clause that names the holder of the rights, where copies put their own name.
_NAMED = r"neither the name of (?:[\p{L}\p{N}]+ ){1,15}?nor the names of (?:its|their|the|any) "
_UNNAMED = "neither the name of the copyright holder nor the names of its "

END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form; copyright lines and lines without a word are empty."""
    lower = F.lower(text)
    bare = F.regexp_replace(lower, r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright\b|\(c\)|©)(?=[^\n]*(?:\d{4}|<|\[|©|\(c\)))[^\n]*$", "")
    # Anything but letters, digits and line ends is one space, and so is the start and end of a line.
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(bare, r"[^\p{L}\p{N}\n]+", " "), " ?\n ?", " \n "), F.lit(" "))
    for old, new in SPELLINGS.items():
        spaced = F.replace(spaced, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.transform(F.split(spaced, "\n"), lambda line: F.btrim(line))


def _digest(line: Column) -> Column:
    return F.sha2(line, 256)


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _bare(lines: Column) -> Column:
    """The whole text without the lines above the terms, list numbers and the holder's name."""
    text = F.regexp_replace(F.array_join(F.filter(lines, lambda line: line != ""), "\n"), _ABOVE_TERMS, "")
    return F.regexp_replace(F.replace(F.regexp_replace(text, r"(?m)^\d{1,2} ", ""), F.lit("\n"), F.lit(" ")), _NAMED, _UNNAMED)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the texts and notices that come with the library."""
    rows = []
    for file in sorted(resources.files("isobar.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        content = file.read_text(encoding="utf-8")
        if file.name == "notices.tsv":
            rows += [tuple(line.split("\t")) for line in content.splitlines() if line]
        elif file.name.endswith(".txt"):
            name = file.name.removesuffix(".txt")
            rows.append((name, content))
            # The advice on how to apply a licence is often left out.
            terms, end, advice = content.partition(END_OF_TERMS)
            rows += [(name, terms + end), (name, terms)] if advice.strip() else []
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, whole_text, licences, n_lines) for each document with a match.

    ``whole_text`` is the licence that the document is, if it is one; ``licences``
    are all that occur in it; ``n_lines`` is how many lines are notices.
    """
    forms = known.select("licence", canonical_lines(F.col("text")).alias("lines")).select(
        "licence", F.explode(F.array(_whole(F.col("lines")), _bare(F.col("lines")))).alias("text"))
    digests = broadcast_if_small(forms.where("text != ''").groupBy(_digest(F.col("text")).alias("known")).agg(F.min("licence").alias("licence")))
    lines = docs.select(F.col(id_column).alias("doc_id"), canonical_lines(F.col(text_column)).alias("lines"))
    forms = F.array_distinct(F.array(_whole(F.col("lines")), _bare(F.col("lines"))))
    texts = F.filter(F.concat(F.transform(forms, lambda text: F.struct(F.lit(True).alias("whole"), text.alias("text"))),
                              F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))),
                     lambda x: x["text"] != "")
    return (lines.select("doc_id", F.explode(texts).alias("x"))
            .select("doc_id", "x.whole", _digest(F.col("x.text")).alias("digest"))
            .join(digests, F.col("digest") == F.col("known"))
            .groupBy("doc_id").agg(F.max(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"),
                                   F.sort_array(F.collect_set("licence")).alias("licences"),
                                   F.count_if(~F.col("whole")).alias("n_lines")))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that are a known licence text or carry a known notice."""
    return find_licences(read_table(spark, source_dir, "documents"), known_licences(spark))
