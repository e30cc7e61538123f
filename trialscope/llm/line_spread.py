"""Removal of lines that stand on many sites.

Each distinct line has a HyperLogLog sketch of the sites it was seen on. Sketches merge as
they are aggregated, so a line that stands everywhere costs no more than any other. Lines
whose estimate is near the threshold are counted exactly, and lines on enough sites are cut
out of every document.

Lines are compared without white space at their ends and regardless of case. Lines of few
words repeat by chance and are kept; in scripts without spaces, two characters count as a word. The lines of a page that was copied to many sites are
as widespread as boilerplate. So a document stays whole if most of its text would go and it is a
near copy of another whole document: near-duplicate removal then finds the same group and keeps
one of it. Null texts stay null. A null site is no site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.simhash import near_duplicates
from trialscope.session import cut_lineage

#: 2 ** 10 registers: a standard error of 3.3%.
SKETCH_BITS, STANDARD_ERROR = 10, 0.033
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _long_lines(docs: DataFrame, text_col: str, min_words: int, *keep: Column) -> DataFrame:
    """One row per line of at least ``min_words`` words."""
    lines = docs.select(*keep, F.explode(F.split(F.col(text_col), "\n")).alias("_line"))
    enough = F.col("_line").rlike(rf"^\s*(?:\S+\s+){{{min_words - 1}}}\S") | F.col("_line").rlike(
        rf"(?:{UNSPACED}[^{UNSPACED[1:]}*){{{2 * min_words}}}")
    return lines.where(enough).withColumn("_key", line_key(F.col("_line")))


def widespread_lines(docs: DataFrame, site_col: str, text_col: str, min_sites: int, min_words: int) -> DataFrame:
    """(_key, n_sites) of the lines on at least ``min_sites`` sites."""
    lines = _long_lines(docs.where(F.col(site_col).isNotNull()), text_col, min_words, F.col(site_col).cast("string").alias("_site"))
    sketched = lines.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"),
                                         F.hll_sketch_agg("_site", F.lit(SKETCH_BITS)).alias("_sketch"))
    margin = 1 + 4 * STANDARD_ERROR
    seen = cut_lineage(sketched.where(F.col("_n") >= min_sites).select(
        "_key", F.hll_sketch_estimate("_sketch").alias("n_sites")).where(F.col("n_sites") >= int(min_sites / margin)))
    near = seen.where(F.col("n_sites") <= min_sites * margin + 1).select("_key")
    # A line may stand on one site very often: each site counts once before lines meet by key.
    exact = lines.select("_key", "_site").distinct().join(near, "_key", "left_semi").groupBy("_key").agg(
        F.count(F.lit(1)).alias("_exact"))
    return seen.join(exact, "_key", "left").select("_key", F.coalesce("_exact", "n_sites").alias("n_sites")).where(
        F.col("n_sites") >= min_sites)


def copied_texts(docs: DataFrame, text_col: str) -> DataFrame:
    """(_text): hashes of the texts that have an equal or a near copy in another row."""
    groups = near_duplicates(docs.select(F.xxhash64(text_col).alias("_text"), text_col), "_text", text_col)
    equal = groups.groupBy("_text").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_text")
    # A group is known by one of its texts, which is a copy if the group has any other.
    near = groups.where("_text <> component_id").select(F.explode(F.array("_text", "component_id")).alias("_text"))
    return equal.union(near).distinct()


def remove_widespread_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", min_sites: int = 3,
                            min_words: int = 5, most_removed: float = 0.5,
                            count_col: str = "n_removed") -> DataFrame:
    """``docs`` with the widespread lines cut out of ``text_col``, and how many these were.

    Only copies of other documents that would lose more than ``most_removed`` of their text keep them.
    """
    spread = cut_lineage(widespread_lines(docs, site_col, text_col, min_sites, min_words))
    # Lines to cut are kept by text, so copies of a document share them.
    cuts = _long_lines(docs, text_col, min_words, F.xxhash64(text_col).alias("_text")).join(
        spread, "_key", "left_semi").groupBy("_text").agg(F.collect_set("_key").alias("_cuts"))
    copied = copied_texts(docs, text_col).withColumn("_copied", F.lit(True))
    cuts = cuts.join(copied, "_text", "left")
    marked = docs.withColumn("_text", F.xxhash64(text_col)).join(cuts, "_text", "left").drop("_text")
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_join(F.filter(lines, lambda line: ~F.array_contains("_cuts", line_key(line))), "\n")
    tried = marked.withColumn("_kept", F.when(F.col("_cuts").isNotNull(), kept))
    is_cut = F.col("_kept").isNotNull() & (F.col("_copied").isNull() | (F.length("_kept") >= (1 - most_removed) * F.length(text_col)))
    n_lines = F.size(lines) - F.when(F.col("_kept") == "", 0).otherwise(F.size(F.split("_kept", "\n")))
    return tried.withColumns({text_col: F.when(is_cut, F.col("_kept")).otherwise(F.col(text_col)),
                              count_col: F.when(is_cut, n_lines).otherwise(0)}).drop("_cuts", "_copied", "_kept")
