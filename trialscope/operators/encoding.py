"""Encoders and scalers: one-hot, grouped flags, category codes, range flags, scaling.

Vocabularies (distinct values of a low-cardinality column) and scaler
statistics are the only things fetched to the driver; they are checked against
a size limit and then applied as column expressions in one narrow ``select``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import WATCH_BUCKETS, strip_tags, watch_bucket
from trialscope.session import cut_lineage

# Largest vocabulary turned into columns; a larger one means a free-text column.
MAX_VOCABULARY = 10_000

# Countries with their own flag in the feature table; the rest share one flag.
KEPT_COUNTRIES = ["United States", "United Kingdom", "Canada", "India"]


def vocabulary(df: DataFrame, col: str, limit: int = MAX_VOCABULARY) -> list:
    """Sorted distinct non-null values of ``col`` (code-point order), size-checked."""
    vals = (df.where(F.col(col).isNotNull()).select(col).distinct()
            .limit(limit + 1).collect())
    if len(vals) > limit:
        raise ValueError(f"{col} has more than {limit} distinct values; not a category")
    return sorted(r[0] for r in vals)


def sanitize(name: str) -> str:
    """Column-safe version of a feature name."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def one_hot_long(df: DataFrame, key: str, col: str, vocab: list) -> DataFrame:
    """(key, value, flag) rows: one per vocabulary value; a null gives 0 everywhere."""
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(v).alias("value"),
                 F.when(F.col(col) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias("flag"))
        for v in vocab])).alias("_o")).select(key, "_o.value", "_o.flag")


def group_flags(df: DataFrame, key: str, col: str, groups: list, name: str,
                other: str | None = None) -> DataFrame:
    """(key, flag_name, flag) rows: one flag per listed value and a rest flag that also
    catches nulls and unlisted values."""
    rest = other or f"{name}_other"
    listed = F.col(col).isin(*groups) if groups else F.lit(False)
    flags = [F.struct(F.lit(f"{name}={g}").alias("flag_name"),
                      F.when(F.col(col) == F.lit(g), 1).otherwise(0).alias("flag"))
             for g in groups]
    flags.append(F.struct(F.lit(rest).alias("flag_name"),
                          F.when(F.coalesce(listed, F.lit(False)), 0).otherwise(1).alias("flag")))
    return df.select(key, F.explode(F.array(*flags)).alias("_f")).select(key, "_f.flag_name",
                                                                         "_f.flag")


def top_values(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` non-null values with most rows, ties by value (code point)."""
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)).limit(k).collect())
    return [r[0] for r in rows]


def code_lookup(df: DataFrame, col: str) -> DataFrame:
    """(value, code, volume): distinct non-null values in code-point order get codes
    0, 1, 2, ...; volume counts the rows holding each value.

    The dictionary (one row per value) is sorted across tasks and numbered within each
    part; a part's codes start after the values of the parts before it.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("volume")))
    ordered = cut_lineage(counts.orderBy("value").withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("value")) - 1
    return ordered.withColumn("_place", place).join(starts, "_part").select(
        "value", (F.col("_start") + F.col("_place")).cast("int").alias("code"), "volume")


def category_codes(df: DataFrame, cols: list[str], lookups: dict | None = None) -> DataFrame:
    """Adds ``<col>_cat_codes``: the value's code in the lookup, -1 for null."""
    out = df
    for c in cols:
        lk = (lookups or {}).get(c)
        if lk is None:
            lk = code_lookup(df, c)
        small = lk.select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_cat_codes"))
        out = (out.join(small, out[c] == small[f"_v_{c}"], "left").drop(f"_v_{c}")
               .withColumn(f"{c}_cat_codes", F.coalesce(F.col(f"{c}_cat_codes"), F.lit(-1))))
    return out


def bucket_flags_long(df: DataFrame, key: list[str], x: str) -> DataFrame:
    """(key..., bucket, flag): one row per watch bucket, flag 1 for the bucket holding ``x``."""
    label = watch_bucket(x)
    return df.select(*key, label.alias("_b"), F.explode(F.array(*[
        F.lit(b[0]) for b in WATCH_BUCKETS])).alias("bucket")).select(
        *key, "bucket", F.when(F.col("bucket") == F.col("_b"), 1).otherwise(0).alias("flag"))


def fit_scaler(df: DataFrame, cols: list[str]) -> dict:
    """Mean, population std, min and max of each column: one aggregate, a few scalars back."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).collect()[0].asDict()
    return {c: {k: row[f"{c}__{k}"] for k in ("mean", "std", "min", "max")} for c in cols}


def standard_scale(x, stats: dict):
    """(x - mean) / population std, 0 when the deviation is 0 or undefined."""
    std = stats["std"]
    if std is None or std == 0 or stats["mean"] is None:
        return F.lit(0.0)
    return (x.cast("double") - F.lit(stats["mean"])) / F.lit(std)


def minmax_scale(x, stats: dict):
    """(x - min) / (max - min), 0 when the range is 0 or undefined."""
    lo, hi = stats["min"], stats["max"]
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)


def scale(df: DataFrame, cols: list[str], method: str = "standard",
          stats: dict | None = None) -> DataFrame:
    """Replaces ``cols`` by their z-scores or min-max values (fitted on ``df`` unless given)."""
    stats = stats or fit_scaler(df, cols)
    fn = standard_scale if method == "standard" else minmax_scale
    return df.withColumns({c: fn(F.col(c), stats[c]) for c in cols})


def clean_text(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Removes every markup tag from ``col``; nothing else changes."""
    return df.withColumn(out or col, strip_tags(col))
