"""Streaming totals kept exactly once in a table of daily versions.

The stream itself is stateless: each micro-batch is reduced to totals per key and merged
with the last version of every day it touches; the result is a new version of these days,
named by the batch. A batch that runs again after a failure starts from the versions before
it and overwrites its own, so nothing is counted twice. Late rows, even weeks late, only
touch their own day, no state grows in the checkpoint, and a batch reads one version per day
however many came before. Older versions are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class TotalsSpec:
    """How to reduce rows to totals.

    ``keys`` are the grouping columns (including ``day``); ``partial`` maps an
    output column to its aggregate over raw rows; ``merge`` maps it to the
    aggregate that combines partial values (sum for counts and sums, max for
    latest times). ``spread`` is how many write tasks (and files) one day may
    use, so a day holding a large share of a batch is still written in parallel.
    """
    keys: dict
    partial: dict
    merge: dict
    where: Column | None = None
    spread: int = 8


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")


def by_day(df: DataFrame, spec: TotalsSpec) -> DataFrame:
    """Groups rows of one day into at most ``spec.spread`` write tasks."""
    spread = F.pmod(F.xxhash64(*[F.col(k) for k in spec.keys]), F.lit(spec.spread))
    return df.repartition(F.col("day"), spread)


def latest_totals(totals: DataFrame, before: int = 2 ** 62) -> DataFrame:
    """The last version of each day, of those written by batches below ``before``."""
    known = totals.where(F.col("batch_id") < before)
    last = known.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return known.join(last, ["day", "batch_id"]).drop("batch_id")


def apply_batch(batch: DataFrame, batch_id: int, spec: TotalsSpec, totals_dir: str) -> None:
    """Writes a new version of the days that one micro-batch touches."""
    spark = batch.sparkSession
    rows = batch if spec.where is None else batch.where(spec.where)
    partial = (rows.groupBy(*[expr.alias(name) for name, expr in spec.keys.items()])
               .agg(*[agg.alias(name) for name, agg in spec.partial.items()])).persist()
    days = [r["day"] for r in partial.select("day").distinct().collect()]
    if days:
        previous = latest_totals(spark.read.parquet(totals_dir).where(F.col("day").isin(*days)), batch_id)
        totals = previous.unionByName(partial).groupBy(*spec.keys).agg(
            *[agg.alias(name) for name, agg in spec.merge.items()])
        _dynamic(by_day(totals, spec).withColumn("batch_id", F.lit(int(batch_id)))
                 .write.partitionBy("day", "batch_id")).parquet(totals_dir)
    partial.unpersist()


def run_totals_stream(spark: SparkSession, source: str, schema: str, spec: TotalsSpec,
                      sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 100):
    """Processes everything available in ``source`` (Parquet files, oldest first) and stops;
    a later call resumes from ``checkpoint_dir`` with only the files not yet committed."""
    prepare_totals(spark, schema, spec, sink_dir)
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", False)
              .parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: apply_batch(df, bid, spec, f"{sink_dir}/totals"))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def prepare_totals(spark: SparkSession, schema: str, spec: TotalsSpec, sink_dir: str) -> None:
    """Writes an empty totals table, so that a feed without rows has totals to read."""
    rows = spark.createDataFrame([], schema).groupBy(*[expr.alias(name) for name, expr in spec.keys.items()])
    empty = rows.agg(*[agg.alias(name) for name, agg in spec.partial.items()])
    totals = empty.groupBy(*spec.keys).agg(*[agg.alias(name) for name, agg in spec.merge.items()])
    totals.drop("day").write.mode("ignore").parquet(f"{sink_dir}/totals/day=1970-01-01/batch_id=-1")


def read_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_totals(spark.read.parquet(f"{sink_dir}/totals"))
