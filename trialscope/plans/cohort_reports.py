"""Cohort jobs: the labelled cohort, the flagship early-watch report and cohort tables.

Each job takes ``(spark, data_dir)``, reads the raw tables under ``data_dir``
and returns a lazy DataFrame. The ``*_SQL`` constants state the same result
in DuckDB SQL over the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.columns import elapsed_days
from trialscope.operators.cohort import OFFER_NAMES, cancellation_features
from trialscope.operators.features import cohort_views
from trialscope.operators.reports import conversion_by_bucket, crosstab, top_sources, value_counts
from trialscope.operators.sampling import sample_by_hash, train_test_split
from trialscope.plans.common import COHORT_SQL, cohort, table


def trial_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest eligible week or month trial start, labelled with conversion."""
    return cohort(spark, data_dir)


TRIAL_COHORT_SQL = f"""WITH {COHORT_SQL}
SELECT user_uid, id, create_time, trial_length_days, trial_end, success, segment FROM cohort"""


def early_watch(c: DataFrame, views: DataFrame) -> DataFrame:
    """Per cohort user, watch seconds on elapsed trial days 1 to 3 (0 without views)."""
    cv = cohort_views(c, views).withColumn("day", elapsed_days("create_time", "view_date"))
    per_user = (cv.where(F.col("day").between(1, 3)).groupBy("user_uid")
                .agg(F.sum("sum").alias("_w")))
    return (c.join(per_user, "user_uid", "left")
            .withColumn("w", F.coalesce(F.col("_w"), F.lit(0.0))).drop("_w"))


def early_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of week and month trials by minutes watched on elapsed days 1-3."""
    c = cohort(spark, data_dir)
    w = early_watch(c, table(spark, data_dir, "video_views"))
    return conversion_by_bucket(w, "w", by=["trial_length_days"])


EARLY_WATCH_SQL = """
early AS (
  SELECT c.*, coalesce(e.w, 0) AS w FROM cohort c LEFT JOIN (
    SELECT c.user_uid, sum(v.sum) AS w
    FROM video_views v JOIN cohort c ON v.uid = c.user_uid
    WHERE floor(date_diff('microsecond', c.create_time, v.view_date) / 86400000000) BETWEEN 1 AND 3
    GROUP BY 1) e USING (user_uid)
)"""

BUCKET_CASE_SQL = """CASE WHEN {x} = 0 THEN '0' WHEN {x} < 60 THEN '0-1' WHEN {x} < 300 THEN '1-5'
  WHEN {x} < 900 THEN '5-15' WHEN {x} < 1800 THEN '15-30' WHEN {x} < 3600 THEN '30-60'
  WHEN {x} < 7200 THEN '60-120' ELSE '120+' END"""

EDGE_CASE_SQL = """CASE {b} WHEN '0' THEN 0 WHEN '0-1' THEN 0 WHEN '1-5' THEN 1 WHEN '5-15' THEN 5
  WHEN '15-30' THEN 15 WHEN '30-60' THEN 30 WHEN '60-120' THEN 60 ELSE 120 END"""

EARLY_WATCH_CONVERSION_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}
SELECT trial_length_days, bucket, {EDGE_CASE_SQL.format(b='bucket')} AS lower_edge_min,
       count(*) AS trials, sum(success) AS conversions, sum(success) / count(*) AS rate
FROM (SELECT *, {BUCKET_CASE_SQL.format(x='w')} AS bucket FROM early)
GROUP BY 1, 2"""


def cancellation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort user: cancelled during the trial, and whole days to the cancellation."""
    c = cohort(spark, data_dir, extra=["original_trial_end", "cancellation_time"])
    return cancellation_features(c).select("user_uid", "is_cancel_during_trial",
                                           "days_to_cancel")


CANCELLATION_FLAGS_SQL = f"""WITH {COHORT_SQL}
SELECT user_uid,
  CASE WHEN cancellation_time IS NOT NULL AND cancellation_time <= original_trial_end
       THEN 1 ELSE 0 END AS is_cancel_during_trial,
  floor(date_diff('microsecond', create_time, cancellation_time) / 86400000000)::BIGINT
    AS days_to_cancel
FROM cohort"""


def start_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts and whole-day differences of every subscription start."""
    s = table(spark, data_dir, "starts")
    return s.select(
        "id", F.to_date("create_time").alias("create_date"),
        F.year("create_time").alias("create_year"),
        F.to_date("original_trial_end").alias("trial_end_date"),
        elapsed_days("create_time", "first_payment_time").alias("days_to_payment"),
        elapsed_days("create_time", "cancellation_time").alias("days_to_cancel"))


START_DATE_PARTS_SQL = """
SELECT id, create_time::DATE AS create_date, year(create_time)::INTEGER AS create_year,
  original_trial_end::DATE AS trial_end_date,
  floor(date_diff('microsecond', create_time, first_payment_time) / 86400000000)::BIGINT
    AS days_to_payment,
  floor(date_diff('microsecond', create_time, cancellation_time) / 86400000000)::BIGINT
    AS days_to_cancel
FROM starts"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train / test assignment of cohort users by an md5 prefix."""
    c = cohort(spark, data_dir)
    return train_test_split(c).select("user_uid", "segment", "success", "split")


HOLDOUT_SQL = """
split AS (
  SELECT c.*, CASE WHEN ('0x' || substr(md5(user_uid::VARCHAR), 1, 8))::UBIGINT < 858993459
              THEN 'test' ELSE 'train' END AS split
  FROM cohort c
)"""

HOLDOUT_SPLIT_SQL = f"""WITH {COHORT_SQL}, {HOLDOUT_SQL}
SELECT user_uid, segment, success, split FROM split"""


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 10% sample of cohort users, independent of layout."""
    c = cohort(spark, data_dir)
    return sample_by_hash(c, "user_uid", 0.1).select("user_uid", "success", "segment")


USER_SAMPLE_SQL = f"""WITH {COHORT_SQL}
SELECT user_uid, success, segment FROM cohort
WHERE ('0x' || substr(md5(user_uid::VARCHAR), 1, 8))::UBIGINT < 429496730"""


def cohort_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of channel, offer and outcome in the cohort, with shares."""
    c = cohort(spark, data_dir, extra=["sub_utm_channel", "trial_length_offer"])
    return value_counts(c, {"sub_utm_channel": F.col("sub_utm_channel"),
                            "trial_length_offer": F.col("trial_length_offer"),
                            "success": F.col("success")})


COHORT_VALUE_COUNTS_SQL = f"""WITH {COHORT_SQL},
long AS (
  SELECT 'sub_utm_channel' AS column_name, coalesce(sub_utm_channel, '(null)') AS value FROM cohort
  UNION ALL SELECT 'trial_length_offer', coalesce(trial_length_offer, '(null)') FROM cohort
  UNION ALL SELECT 'success', success::VARCHAR FROM cohort
)
SELECT column_name, value, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM long GROUP BY 1, 2"""


def offer_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of offer and of channel against the outcome, zero-filled, nulls as a group."""
    c = cohort(spark, data_dir, extra=["sub_utm_channel", "trial_length_offer"])
    return crosstab(c, {"offer": F.col("trial_length_offer"),
                        "channel": F.col("sub_utm_channel")})


OFFER_OUTCOME_CROSSTAB_SQL = f"""WITH {COHORT_SQL},
long AS (
  SELECT 'offer' AS dimension, coalesce(trial_length_offer, '(null)') AS group_value, success
  FROM cohort
  UNION ALL SELECT 'channel', coalesce(sub_utm_channel, '(null)'), success FROM cohort
)
SELECT dimension, group_value, count(*) FILTER (WHERE success = 0) AS not_converted,
  count(*) FILTER (WHERE success = 1) AS converted, count(*) AS total
FROM long GROUP BY 1, 2"""


def top_referral_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 referrers with the most eligible starts (every start counts), with outcome stats."""
    from trialscope.operators.cohort import eligible_trials, label_conversion
    s = label_conversion(eligible_trials(table(spark, data_dir, "starts")))
    return top_sources(s, "referral_source", k=20)


TOP_REFERRAL_SOURCES_SQL = """
WITH e AS (
  SELECT referral_source,
    CASE WHEN first_payment_time IS NOT NULL AND NOT coalesce(is_refunded, false)
         THEN 1 ELSE 0 END AS success
  FROM starts
  WHERE plan_length = 12 AND trial_length_days IN (7, 31) AND had_trial
    AND NOT is_team AND NOT is_scholarship AND NOT is_direct_to_paid AND NOT was_upgraded
    AND referral_source IS NOT NULL
), g AS (
  SELECT referral_source, count(*) AS size, avg(success) AS mean,
    CASE WHEN count(*) > 1 THEN stddev_samp(success) END AS std
  FROM e GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY size DESC, referral_source COLLATE "C" ASC))::INTEGER AS rank,
  referral_source, size, mean, std, mean - std / 2 AS band_low, mean + std / 2 AS band_high
FROM g ORDER BY size DESC, referral_source COLLATE "C" ASC LIMIT 20"""


def offer_name(length_col: str = "trial_length_days"):
    expr = None
    for days, name in OFFER_NAMES.items():
        expr = (F.when(F.col(length_col) == days, F.lit(name)) if expr is None
                else expr.when(F.col(length_col) == days, F.lit(name)))
    return expr


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users per segment with the copies that balance the two outcome classes."""
    from trialscope.operators.sampling import oversample
    train = train_test_split(cohort(spark, data_dir)).where(F.col("split") == "train")
    return oversample(train, ["segment"]).select("user_uid", "segment", "success", "copies")


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (2 n_class) of the training users of each segment."""
    from trialscope.models.training import class_weight_table
    train = train_test_split(cohort(spark, data_dir)).where(F.col("split") == "train")
    return class_weight_table(train, ["segment"])


CLASS_BALANCE_WEIGHTS_SQL = f"""WITH {COHORT_SQL}, {HOLDOUT_SQL},
t AS (SELECT * FROM split WHERE split = 'train')
SELECT segment, success, count(*) AS n_class,
  (SELECT count(*) FROM t x WHERE x.segment = t.segment) / (2.0 * count(*)) AS weight
FROM t GROUP BY segment, success"""


def one_hot_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per channel seen among cohort users (exact values); null gives all zeros."""
    from trialscope.operators.encoding import one_hot_long, vocabulary
    c = cohort(spark, data_dir, extra=["sub_utm_channel"]).persist()
    return one_hot_long(c, "user_uid", "sub_utm_channel", vocabulary(c, "sub_utm_channel"))


ONE_HOT_CHANNELS_SQL = f"""WITH {COHORT_SQL}
SELECT c.user_uid, v.value, CASE WHEN c.sub_utm_channel = v.value THEN 1 ELSE 0 END AS flag
FROM cohort c CROSS JOIN (SELECT DISTINCT sub_utm_channel AS value FROM cohort
                          WHERE sub_utm_channel IS NOT NULL) v"""


def channel_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of the five largest channels and the four kept countries, each with a rest
    flag that also catches nulls."""
    from trialscope.operators.encoding import KEPT_COUNTRIES, group_flags, top_values
    c = cohort(spark, data_dir, extra=["sub_utm_channel"]).persist()
    top = top_values(c, "sub_utm_channel", 5)
    meta = table(spark, data_dir, "subs_meta").groupBy("user_uid").agg(
        F.max("signup_country_name").alias("country"))
    users = c.join(meta, "user_uid", "left")
    return (group_flags(users, "user_uid", "sub_utm_channel", top, "channel")
            .unionByName(group_flags(users, "user_uid", "country", KEPT_COUNTRIES, "country")))


CHANNEL_GROUP_FLAGS_SQL = f"""WITH {COHORT_SQL},
top AS (
  SELECT sub_utm_channel AS v FROM cohort WHERE sub_utm_channel IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, v COLLATE "C" LIMIT 5
), meta AS (SELECT user_uid, max(signup_country_name) AS country FROM subs_meta GROUP BY 1),
u AS (SELECT c.user_uid, c.sub_utm_channel AS ch, m.country FROM cohort c LEFT JOIN meta m
      USING (user_uid)),
k AS (SELECT * FROM (VALUES ('United States'), ('United Kingdom'), ('Canada'), ('India')) k(v))
SELECT u.user_uid, 'channel=' || top.v AS flag_name, CASE WHEN u.ch = top.v THEN 1 ELSE 0 END AS flag
FROM u, top
UNION ALL SELECT user_uid, 'channel_other',
  CASE WHEN ch IS NOT NULL AND ch IN (SELECT v FROM top) THEN 0 ELSE 1 END FROM u
UNION ALL SELECT u.user_uid, 'country=' || k.v, CASE WHEN u.country = k.v THEN 1 ELSE 0 END
FROM u, k
UNION ALL SELECT user_uid, 'country_other',
  CASE WHEN country IS NOT NULL AND country IN (SELECT v FROM k) THEN 0 ELSE 1 END FROM u"""


def weekly_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users, conversions and rate per marketing channel and signup week (weeks start
    on Monday; every week from the channel's first to its last signup is present), with the
    trailing four-week mean of the rate, null unless all four weeks have a rate."""
    from pyspark.sql import Window
    c = cohort(spark, data_dir, extra=["sub_utm_channel"]).where(
        F.col("sub_utm_channel").isNotNull())
    weekly = (c.withColumn("week", F.to_date(F.date_trunc("week", "create_time")))
              .groupBy(F.col("sub_utm_channel").alias("channel"), "week")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.sum("success").cast("long").alias("conversions")))
    bounds = weekly.groupBy("channel").agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    spine = bounds.select("channel", F.explode(F.sequence(
        "_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    out = spine.join(weekly, ["channel", "week"], "left").select(
        "channel", "week", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"))
    out = out.withColumn("rate", F.try_divide(F.col("conversions").cast("double"),
                                              F.col("users").cast("double")))
    w = Window.partitionBy("channel").orderBy("week").rowsBetween(-3, 0)
    return out.withColumn("rate_mean4", F.when(F.count("rate").over(w) == 4,
                                               F.avg("rate").over(w)))


WEEKLY_CHANNEL_CONVERSION_SQL = f"""WITH {COHORT_SQL},
wk AS (
  SELECT sub_utm_channel AS channel, date_trunc('week', create_time)::DATE AS week,
    count(*) AS users, sum(success)::BIGINT AS conversions
  FROM cohort WHERE sub_utm_channel IS NOT NULL GROUP BY 1, 2
), b AS (SELECT channel, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
spine AS (SELECT channel, unnest(range(lo, hi + 1, INTERVAL 7 DAY))::DATE AS week FROM b),
g AS (
  SELECT s.channel, s.week, coalesce(wk.users, 0) AS users,
    coalesce(wk.conversions, 0) AS conversions,
    CASE WHEN coalesce(wk.users, 0) > 0 THEN wk.conversions / wk.users END AS rate
  FROM spine s LEFT JOIN wk USING (channel, week)
)
SELECT *, CASE WHEN count(rate) OVER w = 4 THEN avg(rate) OVER w END AS rate_mean4
FROM g WINDOW w AS (PARTITION BY channel ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
