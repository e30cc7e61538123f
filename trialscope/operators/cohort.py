"""Trial cohort: eligibility, one start per user, conversion label and cancellation.

The cohort is the base of every per-user job: each user's latest eligible week
or month trial start, labelled with whether the user converted to paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import elapsed_days

# Trial lengths (days) with their own models, and the segment name of each.
SEGMENTS = {7: "week", 31: "month"}
# Offer text of each trial length, as shown to analysts.
OFFER_NAMES = {7: "One Week", 31: "One Month"}

COHORT_COLUMNS = ["user_uid", "id", "create_time", "trial_length_days", "trial_end",
                  "success", "segment"]


def eligible_trials(starts: DataFrame, lengths=(7, 31)) -> DataFrame:
    """Annual plan; not team, scholarship, direct-to-paid or upgraded; had a trial;
    trial length in ``lengths``. A null in any of these fields fails the test."""
    cond = ((F.col("plan_length") == 12)
            & F.col("trial_length_days").isin(*lengths)
            & (F.col("had_trial") == F.lit(True))
            & (F.col("is_team") == F.lit(False))
            & (F.col("is_scholarship") == F.lit(False))
            & (F.col("is_direct_to_paid") == F.lit(False))
            & (F.col("was_upgraded") == F.lit(False)))
    return starts.where(cond)


def latest_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple (later entries break ties).

    Written as a max over a struct, so it is a partially aggregated group-by:
    a key with millions of rows is reduced map-side to one row per task before
    the shuffle, instead of being sorted whole in one window partition.
    """
    rest = [c for c in keep if c not in order and c != key]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def label_conversion(starts: DataFrame) -> DataFrame:
    """success = 1 when a first payment exists and the start was not refunded (null = not)."""
    return starts.withColumn(
        "success",
        F.when(F.col("first_payment_time").isNotNull()
               & ~F.coalesce(F.col("is_refunded"), F.lit(False)), F.lit(1))
        .otherwise(F.lit(0)).cast("int"))


def segment_of(length_col="trial_length_days"):
    expr = None
    for days, name in SEGMENTS.items():
        expr = (F.when(F.col(length_col) == days, F.lit(name)) if expr is None
                else expr.when(F.col(length_col) == days, F.lit(name)))
    return expr


def trial_cohort(starts: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Each user's latest eligible week or month trial start with its outcome.

    Ties on ``create_time`` go to the larger start id. ``extra`` start columns
    of the kept start are carried along for later reports.
    """
    needed = ["id", "create_time", "trial_length_days", "first_payment_time", "is_refunded",
              *extra]
    keep = list(dict.fromkeys(needed))
    latest = latest_per_key(eligible_trials(starts), "user_uid", ["create_time", "id"], keep)
    out = (label_conversion(latest)
           .withColumn("trial_end",
                       F.col("create_time")
                       + F.make_dt_interval(F.col("trial_length_days"), F.lit(0), F.lit(0),
                                            F.lit(0)))
           .withColumn("segment", segment_of()))
    return out.select(*COHORT_COLUMNS, *[c for c in extra if c not in COHORT_COLUMNS])


def cancellation_features(df: DataFrame) -> DataFrame:
    """is_cancel_during_trial (cancelled at or before the original trial end; nulls give 0)
    and whole days from start to cancellation (floored; null without a cancellation)."""
    return (df.withColumn(
                "is_cancel_during_trial",
                F.when(F.col("cancellation_time").isNotNull()
                       & (F.col("cancellation_time") <= F.col("original_trial_end")), F.lit(1))
                .otherwise(F.lit(0)).cast("int"))
            .withColumn("days_to_cancel", elapsed_days("create_time", "cancellation_time")))


def drop_contradictory(df: DataFrame, label: str = "success",
                       cancelled: str = "is_cancel_during_trial") -> DataFrame:
    """Removes users marked both converted and cancelled during the trial."""
    return df.where(~((F.col(label) == 1) & (F.col(cancelled) == 1)))
