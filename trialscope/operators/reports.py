"""Cohort reports and profiling: rates by group, funnels, lifts, buckets, profiles.

Each report is one or two aggregations. Parameter sweeps (thresholds,
horizons) are folded into one pass with conditional aggregates instead of one
scan per parameter value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import safe_ratio, watch_bucket, watch_bucket_edge
from trialscope.operators.ranking import exact_quantiles
from trialscope.session import cut_lineage


def conversion_by_dimensions(df: DataFrame, dims: dict, label: str = "success") -> DataFrame:
    """Users, conversions, rate and dense rank of rate per dimension and group.

    ``dims`` maps a dimension name to a column expression; rows with a null
    value are left out of that dimension. One pass: rows are exploded to one
    (dimension, value) pair per dimension, then aggregated once.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("group_value"))
        for name, expr in dims.items()])).alias("_p")
    long = df.select(F.col(label), pairs).select(label, "_p.dimension", "_p.group_value")
    agg = (long.where(F.col("group_value").isNotNull())
           .groupBy("dimension", "group_value")
           .agg(F.count(F.lit(1)).alias("users"),
                F.sum(F.col(label)).cast("long").alias("conversions"))
           .withColumn("rate", safe_ratio("conversions", "users")))
    rank = F.dense_rank().over(Window.partitionBy("dimension").orderBy(F.desc("rate")))
    return agg.withColumn("rank", rank.cast("int"))


def conversion_funnel(df: DataFrame, label: str = "success",
                      cancelled: str = "is_cancel_during_trial",
                      engaged: str = "engaged") -> DataFrame:
    """Users and rate for everyone, cancelled, not cancelled, and not cancelled with and
    without engagement, in one aggregation."""
    stages = {
        "all": F.lit(True),
        "cancelled": F.col(cancelled) == 1,
        "not_cancelled": F.col(cancelled) == 0,
        "not_cancelled_engaged": (F.col(cancelled) == 0) & (F.col(engaged) == F.lit(True)),
        "not_cancelled_not_engaged": (F.col(cancelled) == 0) & (F.col(engaged) == F.lit(False)),
    }
    aggs = []
    for name, cond in stages.items():
        aggs.append(F.count_if(cond).alias(f"{name}__users"))
        aggs.append(F.count_if(cond & (F.col(label) == 1)).alias(f"{name}__conv"))
    row = df.agg(*aggs)
    out = row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"{name}__users").alias("users"),
                 F.col(f"{name}__conv").alias("conversions")) for name in stages])).alias("s"))
    return out.select("s.stage", "s.users", "s.conversions",
                      safe_ratio("s.conversions", "s.users").alias("rate"))


def threshold_lift(df: DataFrame, x: str, thresholds: list[int], label: str = "success",
                   engaged: str = "engaged") -> DataFrame:
    """Conversion at or below versus above each threshold, and above it among engaged users,
    all thresholds in one aggregation pass."""
    aggs = []
    y = F.col(label)
    for t in thresholds:
        low = F.col(x) <= t
        high = F.col(x) > t
        eng = high & (F.col(engaged) == F.lit(True))
        aggs += [F.count_if(low).alias(f"lo_n_{t}"), F.avg(F.when(low, y)).alias(f"lo_r_{t}"),
                 F.count_if(high).alias(f"hi_n_{t}"), F.avg(F.when(high, y)).alias(f"hi_r_{t}"),
                 F.avg(F.when(eng, y)).alias(f"en_r_{t}")]
    row = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"),
                 F.col(f"lo_n_{t}").alias("users_at_or_below"),
                 F.col(f"lo_r_{t}").cast("double").alias("rate_at_or_below"),
                 F.col(f"hi_n_{t}").alias("users_above"),
                 F.col(f"hi_r_{t}").cast("double").alias("rate_above"),
                 F.col(f"en_r_{t}").cast("double").alias("rate_above_engaged"))
        for t in thresholds])).alias("r")
    return row.select(rows).select("r.*")


def conversion_by_bucket(df: DataFrame, x: str, by: list[str] = (),
                         label: str = "success") -> DataFrame:
    """Trials, conversions and rate per watch-time bucket of ``x`` seconds (and ``by``)."""
    b = df.withColumn("bucket", watch_bucket(x))
    return (b.groupBy(*by, "bucket")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.sum(F.col(label)).cast("long").alias("conversions"))
            .select(*by, "bucket", watch_bucket_edge("bucket").alias("lower_edge_min"),
                    "trials", "conversions", safe_ratio("conversions", "trials").alias("rate")))


def guarded_corr(a: str, b: str):
    """Pearson correlation, null with fewer than two points or a zero variance."""
    n = F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.lit(1)))
    sa = F.stddev_pop(F.when(F.col(b).isNotNull(), F.col(a)))
    sb = F.stddev_pop(F.when(F.col(a).isNotNull(), F.col(b)))
    cov = F.covar_pop(F.col(a), F.col(b))
    return F.when((n >= 2) & (sa > 0) & (sb > 0), cov / (sa * sb))


def bucket_correlation(buckets: DataFrame, by: str = "horizon", x: str = "lower_edge_min",
                       y: str = "rate") -> DataFrame:
    """Per ``by``, the unweighted Pearson correlation across bucket rows of edge and rate."""
    return buckets.groupBy(by).agg(F.count(F.lit(1)).alias("buckets"),
                                   guarded_corr(x, y).alias("correlation"))


def top_sources(df: DataFrame, by: str, k: int = 20, label: str = "success") -> DataFrame:
    """Mean, size and sample std of the label for the ``k`` largest groups, with a
    mean +- std / 2 band; ties by group value. Nulls are not a group."""
    g = (df.where(F.col(by).isNotNull()).groupBy(by)
         .agg(F.count(F.lit(1)).alias("size"), F.avg(F.col(label)).alias("mean"),
              F.stddev_samp(F.col(label).cast("double")).alias("_std")))
    g = g.withColumn("std", F.when(F.col("size") > 1, F.col("_std")))
    top = g.orderBy(F.desc("size"), F.asc(by)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("size"), F.asc(by)))
    return top.select(rank.cast("int").alias("rank"), by, "size", "mean", "std",
                      (F.col("mean") - F.col("std") / 2).alias("band_low"),
                      (F.col("mean") + F.col("std") / 2).alias("band_high"))


def group_profile(df: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles (exact, linear) and max per group and measure."""
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
        for m in measures])).alias("_m")).select(*by, "_m.measure", "_m.x")
    keys = [*by, "measure"]
    stats = (long.where(F.col("x").isNotNull()).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"),
                  F.stddev_samp("x").alias("_std"), F.min("x").alias("min"),
                  F.max("x").alias("max")))
    stats = stats.withColumn("std", F.when(F.col("count") > 1, F.col("_std"))).drop("_std")
    q = exact_quantiles(long, keys, "x", [0.25, 0.5, 0.75])
    qw = (q.groupBy(*keys).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
          .withColumnsRenamed({"0.25": "q1", "0.5": "median", "0.75": "q3"}))
    return stats.join(qw, keys, "left").select(*keys, "count", "mean", "std", "min", "q1",
                                               "median", "q3", "max")


def crosstab(df: DataFrame, dims: dict, label: str = "success",
             null_label: str = "(null)") -> DataFrame:
    """Counts of each dimension value against the 0/1 outcome, zero-filled; nulls form a group."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"),
                 F.coalesce(expr.cast("string"), F.lit(null_label)).alias("group_value"))
        for name, expr in dims.items()])).alias("_p")
    long = df.select(F.col(label), pairs).select(label, "_p.dimension", "_p.group_value")
    return (long.groupBy("dimension", "group_value")
            .agg(F.count_if(F.col(label) == 0).alias("not_converted"),
                 F.count_if(F.col(label) == 1).alias("converted"))
            .withColumn("total", F.col("not_converted") + F.col("converted")))


def value_counts(df: DataFrame, cols: dict, null_label: str = "(null)") -> DataFrame:
    """Frequency table with shares per column, nulls kept as ``null_label``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.coalesce(expr.cast("string"), F.lit(null_label)).alias("value"))
        for name, expr in cols.items()])).alias("_p")
    long = df.select(pairs).select("_p.column_name", "_p.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("count") / total)


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: rows, nulls, distinct values, min, max, mean, sample std and exact
    quartiles.

    The table is scanned once into (column, value, count) rows; every statistic
    comes from that much smaller table, so there is one shuffle of the data and
    no per-column distinct aggregation.
    """
    whole = {c for c, kind in df.dtypes if kind in ("tinyint", "smallint", "int", "bigint")}
    # Large ids collapse as doubles, so whole numbers are told apart, and centred, as decimals.
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x"),
                 (F.col(f"`{c}`") if c in whole else F.lit(None)).cast("decimal(20,0)").alias("i"))
        for c in cols])).alias("_m")).select("_m.*")
    counts = cut_lineage(long.groupBy("column_name", "x", "i").agg(F.count(F.lit(1)).alias("_n")))
    nn = F.col("x").isNotNull()
    n_valid = F.sum(F.when(nn, F.col("_n")))
    mean = F.sum(F.when(nn, F.col("x") * F.col("_n"))) / n_valid
    stats = counts.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(~nn, F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count_if(nn).alias("distinct"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        n_valid.alias("_c"), mean.alias("mean"), F.min("i").alias("_low"))
    # Squares of the distance to the mean, both taken from the smallest whole number if there is one.
    from_low = F.coalesce((F.col("i") - F.col("_low")).cast("double"), F.col("x"))
    centred = counts.where(nn).join(F.broadcast(stats.select("column_name", "_low")), "column_name").select(
        "column_name", "_n", from_low.alias("_d"))
    centres = centred.groupBy("column_name").agg(
        (F.sum(F.col("_d") * F.col("_n")) / F.sum("_n")).alias("_centre"))
    squares = centred.join(F.broadcast(centres), "column_name").groupBy("column_name").agg(
        F.sum(F.pow(F.col("_d") - F.col("_centre"), 2) * F.col("_n")).alias("_ss"))
    stats = stats.join(squares, "column_name", "left").withColumn(
        "std", F.when(F.col("_c") > 1, F.sqrt(F.col("_ss") / (F.col("_c") - 1))))
    q = exact_quantiles(counts.select("column_name", "x", "_n"), ["column_name"], "x",
                        [0.25, 0.5, 0.75], weight="_n")
    qw = (q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
          .withColumnsRenamed({"0.25": "q1", "0.5": "median", "0.75": "q3"}))
    return stats.join(qw, "column_name", "left").select(
        "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"), "distinct",
        "min", "max", "mean", "std", "q1", "median", "q3")


def duplicate_keys(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Rows, distinct non-null keys, keys with more than one row and the largest key size.

    One partially aggregated group-by on the key, then one global aggregate.
    """
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_ok", nonnull)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("_ok")).alias("distinct_keys"),
        F.count_if(F.col("_ok") & (F.col("_n") > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("max_rows_per_key"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
             "rows", "distinct_keys", "repeated_keys", "max_rows_per_key")


def histogram(df: DataFrame, x: str, bins: int = 20, by: str = "success") -> DataFrame:
    """Equal-width bins on the shared [min, max] range; the maximum falls in the last bin.

    The range is two scalars fetched first. Every (group present, bin) pair is
    reported, 0 when empty.
    """
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if hi == lo:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.least(F.floor((F.col(x) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counts = (df.withColumn("bin", bin_expr.cast("int"))
              .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("_n")))
    groups = df.select(by).distinct()
    grid = groups.select(by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left")
    return out.select(by, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
                      (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_high"),
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("users"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations for every ordered pair, diagonal included."""
    aggs = []
    for a in cols:
        for b in cols:
            aggs.append(guarded_corr(a, b).alias(f"{a}__{b}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                 F.col(f"{a}__{b}").alias("corr"))
        for a in cols for b in cols])).alias("c")).select("c.*")


def daily_curve(df: DataFrame, by: list[str], day_cols: list[str], value: str = "mean_watch",
                day_pattern: str = r"(\d+)$") -> DataFrame:
    """Mean of each per-day column per group, reshaped wide to long with the day number
    parsed from the column name: (by..., day, value)."""
    long = df.unpivot([*by], list(day_cols), "_col", "_v")
    return (long.withColumn("day", F.regexp_extract("_col", day_pattern, 1).cast("int"))
            .groupBy(*by, "day").agg(F.avg("_v").alias(value)))
