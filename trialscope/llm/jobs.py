"""Corpus jobs: each reads its tables from a folder and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.decontamination import find_leaks
from trialscope.llm.filter_audit import audit_filters, outcome_counts, quality_checks
from trialscope.llm.licences import NOTICES, Notice, scan_notices
from trialscope.llm.line_spread import remove_widespread_lines
from trialscope.llm.mixing import mix_sources
from trialscope.llm.pseudonyms import pseudonymise
from trialscope.llm.resampling import resample_to_target
from trialscope.llm.simhash import near_duplicates
from trialscope.llm.token_counts import read_vocabulary, vocabulary_path, with_token_counts
from trialscope.llm.toxicity import fit_toxicity
from trialscope.llm.url_filter import Rule, filter_urls

#: Hosts and language sections that the corpus takes or leaves; the longest fitting rule wins.
URL_RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"),
             Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block"),
             Rule("net", "/fr/", "block")]
#: Sources weigh 3, 1, 2, 3, ... in order of name; the mix has 1.5 times the words of the corpus.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5

#: Phrases that always count as a licence statement, with their labels.
LICENCE_PHRASES = [Notice("cc-by", "cc by"), Notice("gpl", "general public license"), Notice("reserved", "all rights reserved")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL may enter the corpus, and which rule said so."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict",
                                                "score")


def private_values_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its private numbers, dates and addresses under pseudonyms.

    The key comes from the setting ``spark.trialscope.pseudonymKey``; the public
    default only suits trial runs, as anyone can undo its pseudonyms.
    """
    key = spark.conf.get("spark.trialscope.pseudonymKey", "trial run")
    return pseudonymise(_table(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, replaced words included."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix of one and a half times the corpus takes from each document."""
    mixed = mix_sources(_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on three sources or more."""
    return remove_widespread_lines(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document, for budgets and batch plans."""
    vocabulary = read_vocabulary(spark, vocabulary_path())
    return with_token_counts(_table(spark, data_dir, "documents"), vocabulary).select("doc_id", "source", "n_tokens")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels only serve to test models."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return model.score(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language in every order, to choose filters and their order.

    A: under 100 words; B: under 80% distinct words; C: over 10% capitals; D: marks of code and
    prices; E: copies of another document.
    """
    counts = outcome_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), quality_checks())
    return audit_filters(counts, "ABCDE")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    return resample_to_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and where its plain licence phrases stand."""
    docs = scan_notices(_table(spark, data_dir, "documents").select("doc_id", "text"), LICENCE_PHRASES + NOTICES)
    plain = F.filter("notices", lambda n: n["label"].isin([phrase.label for phrase in LICENCE_PHRASES]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return docs.withColumn("_plain", plain).select(
        "doc_id", "n_words", F.size("_plain").cast("long").alias("n_base"), F.array_min("_plain.start").alias("first_word"),
        F.array_max("_plain.start").alias("last_word"), labels(F.col("_plain")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max("notices.likeness"), F.lit(0.0)).alias("score"))
