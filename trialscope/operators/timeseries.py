"""Daily series: resampling on a date spine, moving statistics, time-window rates and
additive weekly decomposition.

Series are first reduced to one row per day (and group), so windows run over
days, not over events. The one event-level window, the rolling rate over a
five-day time range, is the difference of two running totals, so its cost does
not depend on how many events the range holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import DAY_MICROS, micros_between
from trialscope.operators.ranking import running_totals
from trialscope.session import cut_lineage

EPOCH = "1970-01-01 00:00:00"


def date_spine(df: DataFrame, day: str = "day", by: list[str] = ()) -> DataFrame:
    """One row per ``by`` group and calendar day from its first to its last ``day``."""
    bounds = df.groupBy(*by).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.select(*by, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias(day))


def resample_daily(df: DataFrame, ts: str, aggs: list, by: list[str] = (),
                   fill: dict | None = None) -> DataFrame:
    """Aggregates rows per calendar day of ``ts`` (and ``by``) on a gap-free date spine.

    Days without rows are present; ``fill`` gives their values for the listed
    columns (counts 0), the rest stay null (means).
    """
    daily = df.withColumn("day", F.to_date(ts)).groupBy(*by, "day").agg(*aggs)
    spine = date_spine(daily, "day", list(by))
    out = spine.join(daily, [*by, "day"], "left")
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def moving_stats(daily: DataFrame, col: str, n: int, by: list[str] = (), day: str = "day",
                 mean_name: str | None = None, std_name: str | None = None) -> DataFrame:
    """Trailing n-row mean and population std of ``col``; null unless all n values exist."""
    w = Window.partitionBy(*by).orderBy(day).rowsBetween(1 - n, 0)
    full = F.count(F.col(col)).over(w) == n
    out = daily.withColumn(mean_name or f"{col}_mean{n}", F.when(full, F.avg(col).over(w)))
    if std_name is not None:
        out = out.withColumn(std_name, F.when(full, F.stddev_pop(col).over(w)))
    return out


def moving_mean_rows(daily: DataFrame, col: str, n: int, by: list[str], day: str = "day",
                     name: str | None = None) -> DataFrame:
    """Trailing n-row mean per group; null for each group's first n - 1 rows."""
    w = Window.partitionBy(*by).orderBy(day)
    frame = w.rowsBetween(1 - n, 0)
    return daily.withColumn(name or f"{col}_mean{n}",
                            F.when(F.row_number().over(w) >= n, F.avg(col).over(frame)))


def rolling_rate(df: DataFrame, ts: str, label: str, days: int = 5) -> DataFrame:
    """Per row, mean and population std of the 0/1 ``label`` over rows with time in
    (t - days, t] (ties all included); then averaged per calendar day.

    Rows are reduced to one row per timestamp first. Each counts from its own time on and is
    taken off again ``days`` later, so the running totals at a time are the sums over its range.
    """
    per_ts = cut_lineage(df.groupBy(ts).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label)).cast("long").alias("_s"))
                         .select(F.to_date(ts).alias("_d"), "_n", "_s",
                                 micros_between(F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts)).alias("_t")))
    leaving = per_ts.select(F.lit(None).cast("date").alias("_d"), (-F.col("_n")).alias("_n"), (-F.col("_s")).alias("_s"),
                            (F.col("_t") + days * DAY_MICROS).alias("_t"))
    rolled = running_totals(per_ts.unionByName(leaving), [], "_t", ["_n", "_s"]).where(F.col("_d").isNotNull())
    m = F.col("_s_cum") / F.col("_n_cum")
    rolled = rolled.withColumn("_m", m).withColumn(
        "_sd", F.sqrt(F.greatest(F.col("_m") - F.col("_m") * F.col("_m"), F.lit(0.0))))
    daily = rolled.groupBy(F.col("_d").alias("day")).agg(
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("mean_rate"),
        (F.sum(F.col("_n") * F.col("_sd")) / F.sum("_n")).alias("mean_std"))
    return daily.select("day", "mean_rate", "mean_std",
                        (F.col("mean_rate") - F.col("mean_std")).alias("band_low"),
                        (F.col("mean_rate") + F.col("mean_std")).alias("band_high"))


def seasonal_decompose(daily: DataFrame, col: str, period: int = 7, day: str = "day"
                       ) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-phase seasonal effect
    re-centred on 0, and residual. Trend is null where the window is incomplete."""
    half = period // 2
    order = Window.orderBy(day)
    centred = order.rowsBetween(-half, half)
    pos = F.row_number().over(order) - 1
    s = daily.select(day, col, pos.alias("_i"),
                     F.when(F.count(F.col(col)).over(centred) == period,
                            F.avg(col).over(centred)).alias("trend"))
    s = s.withColumn("_detr", F.col(col) - F.col("trend")).withColumn(
        "_phase", F.pmod(F.col("_i"), F.lit(period)))
    phase = s.groupBy("_phase").agg(F.avg("_detr").alias("_pm"))
    phase = phase.select("_phase", (F.col("_pm") - F.avg("_pm").over(Window.partitionBy()))
                         .alias("seasonal"))
    # One row per phase of the period.
    out = s.join(F.broadcast(phase), "_phase", "left")
    return out.select(day, col, "trend", "seasonal",
                      (F.col(col) - F.col("trend") - F.col("seasonal")).alias("residual"))
