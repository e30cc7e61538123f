"""Prepares a training corpus from raw documents, in stages.

Toxic documents go, lines that stand on many sources are cut out, one document of each group
of near copies stays, documents that repeat benchmark items go, and the rest is mixed to
target weights. Each stage works on all that the one before kept, and but for the last
returns the columns it was given. ``run`` writes every stage's documents to the shared folder
in ``spark.checkpoint.dir`` and reads them again, so a lost executor costs one stage at most.

Rows without an id cannot be told apart by one: they are judged by toxicity and for
boilerplate only, and equal ones count as copies. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.decontamination import find_leaks
from trialscope.llm.jobs import MIX_SHARE, MIX_WEIGHTS, held_out
from trialscope.llm.line_spread import remove_widespread_lines
from trialscope.llm.mixing import mix_sources, word_count
from trialscope.llm.simhash import near_duplicates
from trialscope.llm.toxicity import fit_toxicity
from trialscope.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return model.score(docs, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that stand on three sources or more."""
    cleaned = remove_widespread_lines(docs, count_col="_removed")
    length = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).drop("_removed")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs, shingle=4, max_bits=4).where("doc_id <> component_id").select("doc_id")
    single = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return single.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = mix_sources(docs, MIX_WEIGHTS, MIX_SHARE).where("copies > 0").groupBy(
        F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(F.max("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (word_count(F.col("text")) == F.col("_size"))
    repeated = docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_boilerplate), ("near duplicates", drop_near_copies),
          ("benchmark decontamination", drop_leaks), ("source mix", mix)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are left after all stages, as often as the mix takes them."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
