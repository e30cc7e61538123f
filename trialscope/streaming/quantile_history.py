"""How long and how completely lessons are watched, from stored summaries of each day.

A day's values are kept as a KLL sketch: some hundred of the values, from which any quantile
follows within a known error of rank. Sketches merge, so new and late views only need the
summaries of their own days, and a window of days needs no views at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import new_run_dir
from trialscope.sources.specs import TABLE_SCHEMAS
from trialscope.streaming.feeds import feed_glob
from trialscope.streaming.upsert import TotalsSpec, apply_batch, prepare_totals, read_totals

#: Size of the sketches: ranks are then off by about 0.3%.
SKETCH_SIZE = 1000
WINDOWS, QUANTILES = (1, 7, 28), (0.1, 0.25, 0.5, 0.75, 0.9)
MEASURES = "measure string, value double, view_date timestamp_ntz"


def watch_measures(views: DataFrame) -> DataFrame:
    """(measure, value, view_date): seconds watched and share of the lesson, where they are finite numbers."""
    values = F.array(F.struct(F.lit("watch_seconds").alias("measure"), F.col("sum").alias("value")),
                     F.struct(F.lit("completion").alias("measure"), F.try_divide("sum", "video_duration").alias("value")))
    rows = views.select("view_date", F.explode(values).alias("_m")).select("_m.measure", "_m.value", "view_date")
    return rows.where((F.abs("value") < float("inf")) & F.col("view_date").isNotNull())


def day_summaries() -> TotalsSpec:
    """One row per measure and day: the number of values and their sketch."""
    return TotalsSpec(keys={"measure": F.col("measure"), "day": F.to_date("view_date")},
                      partial={"views": F.count(F.lit(1)), "sketch": F.kll_sketch_agg_double("value", SKETCH_SIZE)},
                      merge={"views": F.sum("views"), "sketch": F.kll_merge_agg_double("sketch", SKETCH_SIZE)})


def update_summaries(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Takes in the views that arrived in ``source`` since the last call; returns all days' summaries."""
    spec, sink = day_summaries(), f"{work_dir}/sink"
    prepare_totals(spark, MEASURES, spec, sink)
    views = spark.readStream.schema(TABLE_SCHEMAS["video_views"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (watch_measures(views).writeStream
             .foreachBatch(lambda rows, batch: apply_batch(rows, batch, spec, f"{sink}/totals"))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_totals(spark, sink)


def trailing_quantiles(summaries: DataFrame, windows=WINDOWS, quantiles=QUANTILES) -> DataFrame:
    """Quantiles over the days up to each day that has values, for each length of window."""
    reach = F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.lit(ahead).alias("ahead"))
                                for w in windows for ahead in range(w)]))
    spread = summaries.select("measure", F.col("day").alias("_own"), "views", "sketch", reach.alias("_r")).select(
        "measure", F.date_add("_own", F.col("_r.ahead")).alias("day"), "_r.window_days", "views", "sketch")
    merged = spread.join(summaries.select("measure", "day"), ["measure", "day"], "left_semi").groupBy("measure", "day", "window_days").agg(
        F.sum("views").alias("views"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    found = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("value"))
                                for p in quantiles]))
    return merged.select("measure", "day", "window_days", "views", found.alias("_q")).select(
        "measure", "day", "window_days", "_q.p", "views", "_q.value")


def watch_quantile_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly quantiles of seconds watched and of lesson completion."""
    work_dir = work_dir or new_run_dir(spark, "watch_quantiles")
    return trailing_quantiles(update_summaries(spark, feed_glob(data_dir, "video_views"), work_dir))
