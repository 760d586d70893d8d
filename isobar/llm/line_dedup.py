"""Removal of a site's boilerplate lines.

A line is boilerplate on its site when the share of the site's pages that carry
it exceeds a ratio. Near-duplicates, as ``simhash`` groups them, count as one
page, so a page that is served many times, with a date or a name changed, does
not turn its own content into boilerplate.

Defined results: a NULL text stays NULL; a NULL site is a site of its own;
lines without a word are never boilerplate; a page on which every worded line is
boilerplate keeps its text, as it is a copy of other pages rather than a page
with boilerplate around it; repeated rows are treated alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.simhash import fingerprints, near_groups
from isobar.llm.tables import WORD_SPACE, pack, read_table
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import broadcast_if_small

MAX_RATIO = 0.02
MIN_PAGES = 5


def _line_hashes(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WORD_SPACE)) != "")
    return F.transform(worded, lambda line: F.xxhash64(line))


def boilerplate_lines(pages: DataFrame, site_column: str = "source", text_column: str = "text",
                      max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Lines (as hashes) on more than ``max_ratio`` of a site's different pages, and on ``min_pages`` at least."""
    text = F.col(text_column)
    read = pages.where(text.isNotNull()).select(text.alias("text"), F.struct(
        F.col(site_column).alias("site"), F.array_distinct(_line_hashes(text)).alias("lines")).alias("page"))
    marked = cut_lineage(fingerprints(read, "page", "text").select("doc_id.site", "doc_id.lines", "bits")
                         .groupBy("site", "bits", F.xxhash64("lines").alias("copy")).agg(F.first("lines").alias("lines")))
    groups = cut_lineage(near_groups(cut_lineage(marked.select("bits").distinct())))
    different = (marked.join(broadcast_if_small(groups), F.col("bits") == F.col("node"), "left")
                 .select("site", "lines", F.coalesce("root", "bits").alias("page")))
    # A page adds one row with a NULL line, which counts the site's pages in the same pass.
    counts = (different.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
              .groupBy("site", "line").agg(F.count_distinct("page").alias("n_pages"))
              .where((F.col("n_pages") >= min_pages) | F.col("line").isNull()))
    counts = cut_lineage(counts)
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("n_pages").alias("total"))
    return (counts.where(F.col("line").isNotNull())
            .join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("n_pages") > max_ratio * F.col("total"))
            .select("site", "line", "n_pages", (F.col("n_pages") / F.col("total")).alias("ratio")))


def drop_boilerplate(pages: DataFrame, site_column: str = "source", text_column: str = "text",
                     max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The packed rows with ``clean`` text and the numbers of lines read and dropped.

    A site has at most (lines per page / ratio) boilerplate lines, so they travel
    as one array per site. The arrays are broadcast if there are few lines in all.
    """
    lines = cut_lineage(boilerplate_lines(pages, site_column, text_column, max_ratio, min_pages))
    by_site = lines.groupBy(F.col("site").alias("of")).agg(F.collect_set("line").alias("known"))
    by_site = broadcast_if_small(by_site, rows=lines.count())
    kept = lambda line: ~F.array_contains("found", F.xxhash64(line)) | (F.btrim(line, F.lit(WORD_SPACE)) == "")
    return (pack(pages, site=site_column, text=text_column)
            .join(by_site, F.col("site").eqNullSafe(F.col("of")), "left")
            .withColumn("hashes", _line_hashes(F.col("text")))
            .withColumn("found", F.when(F.col("known").isNull(), F.array().cast("array<bigint>"))
                        .otherwise(F.array_intersect("hashes", "known")))
            # Nothing to drop, or nothing would be left.
            .withColumn("whole", (F.size("found") == 0) | (F.size(F.array_except("hashes", "found")) == 0))
            .withColumn("clean", F.when(F.col("whole"), F.col("text"))
                        .otherwise(F.array_join(F.filter(F.split("text", "\n"), kept), "\n")))
            .select("row", "clean", F.coalesce(F.size("hashes"), F.lit(0)).alias("n_lines"),
                    F.when(F.coalesce("whole", F.lit(True)), F.lit(0)).otherwise(
                        F.size(F.filter("hashes", lambda h: F.array_contains("found", h)))).alias("n_dropped")))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats across pages."""
    cleaned = drop_boilerplate(read_table(spark, source_dir, "documents"))
    return cleaned.select("row.doc_id", "row.source", F.col("clean").alias("text"), "n_lines", "n_dropped")
