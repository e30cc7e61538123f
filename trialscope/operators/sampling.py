"""Sorting, set operations, reproducible sampling, splits, folds and oversampling.

Samples and splits filter on an md5 prefix of the key, so the same users are
chosen whatever the partitioning, file layout or run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import HASH_SPACE, md5_prefix
from trialscope.operators.ranking import row_positions

# Hash cut of the 20% hold-out: users whose 32-bit md5 prefix is below it are test users.
TEST_CUT = 858993459
# Hash cut of the 10% exploratory sample.
SAMPLE_CUT = 429496730


def hash_cut(fraction: float) -> int:
    return int(round(fraction * HASH_SPACE))


def sample_by_hash(df: DataFrame, key: str, fraction: float, cut: int | None = None) -> DataFrame:
    """Rows whose key's md5 prefix falls below ``fraction`` of the hash space."""
    if cut is None:
        cut = SAMPLE_CUT if abs(fraction - 0.1) < 1e-12 else hash_cut(fraction)
    return df.where(md5_prefix(key) < F.lit(cut))


def train_test_split(df: DataFrame, key: str = "user_uid", cut: int = TEST_CUT) -> DataFrame:
    """Adds ``split`` = 'test' for keys whose md5 prefix is below ``cut`` (about 20%), else
    'train'. Not stratified; a key's split never changes between runs."""
    return df.withColumn("split", F.when(md5_prefix(key) < F.lit(cut), F.lit("test"))
                         .otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, by: list[str], label: str = "success", key: str = "user_uid",
                     folds: int = 5) -> DataFrame:
    """Adds ``fold`` in 0..folds-1 so that each fold's label share is as close as possible
    to the whole: within each (by, label) class, users in md5 order are dealt round-robin.

    Positions come from block running totals, so no class is sorted in one task.
    """
    h = df.withColumn("_h", md5_prefix(key))
    pos = row_positions(h, [*by, label], "_h", [key], name="_pos")
    return pos.withColumn("fold", (F.pmod(F.col("_pos") - 1, F.lit(folds))).cast("int")).drop(
        "_h", "_pos")


def oversample(df: DataFrame, by: list[str], label: str = "success", key: str = "user_uid"
               ) -> DataFrame:
    """Repeats minority-class rows so both classes of each ``by`` group have M rows.

    With M and m the larger and smaller class sizes, each minority row gets
    floor(M / m) copies and the first M mod m of them (md5 order) one more.
    Adds ``copies``; a group with one class is returned with copies 1.
    """
    grp = Window.partitionBy(*by)
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_n")).select(
        *by, label, "_n", F.max("_n").over(grp).alias("_big"),
        F.min("_n").over(grp).alias("_small"), F.count(F.lit(1)).over(grp).alias("_k"))
    # At most two rows (one per class) per group: bounded by the number of groups.
    tagged = df.join(F.broadcast(counts), [*by, label])
    h = tagged.withColumn("_h", md5_prefix(key))
    pos = row_positions(h, [*by, label], "_h", [key], name="_pos")
    minority = ((F.col("_k") == 2) & (F.col("_n") == F.col("_small"))
                & (F.col("_big") != F.col("_small")))
    base = F.floor(F.col("_big") / F.col("_small"))
    extra = F.when(F.col("_pos") <= F.pmod(F.col("_big"), F.col("_small")), F.lit(1)).otherwise(
        F.lit(0))
    copies = F.when(minority, base + extra).otherwise(F.lit(1)).cast("long")
    return pos.withColumn("copies", copies).drop("_n", "_big", "_small", "_k", "_h", "_pos")
