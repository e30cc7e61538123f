"""Watch-time jobs: trial-day matrices, cumulative watch, buckets, profiles and class features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.columns import WATCH_BUCKETS
from trialscope.operators import features as fe
from trialscope.operators.encoding import bucket_flags_long, fit_scaler, minmax_scale, \
    standard_scale
from trialscope.operators.reports import (bucket_correlation, conversion_by_bucket,
                                          conversion_by_dimensions, duplicate_keys,
                                          group_profile, histogram, profile)
from trialscope.plans.common import CAL_DAILY_SQL, COHORT_SQL, cohort, cohort_and_daily, table
from trialscope.plans.cohort_reports import BUCKET_CASE_SQL, EDGE_CASE_SQL

# Horizons of the reports: every calendar trial day, and the ranges of the range flags.
BUCKET_HORIZONS = list(range(1, 31))
RANGE_FLAG_HORIZONS = [1, 3, 7, 30]
SCALED_HORIZONS = [3, 7, 14, 31]


def watch_by_trial_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, watch and video seconds per cohort user and elapsed trial day 1..30."""
    c = cohort(spark, data_dir)
    return fe.watch_by_trial_day(c, table(spark, data_dir, "video_views"))


WATCH_BY_TRIAL_DAY_SQL = f"""WITH {COHORT_SQL}
SELECT * FROM (
  SELECT c.user_uid,
    floor(date_diff('microsecond', c.create_time, v.view_date) / 86400000000)::INTEGER AS day,
    count(*) AS views, coalesce(sum(v.sum), 0) AS watch_seconds,
    coalesce(sum(v.video_duration), 0) AS video_seconds
  FROM video_views v JOIN cohort c ON v.uid = c.user_uid GROUP BY 1, 2)
WHERE day BETWEEN 1 AND 30"""


def calendar_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort user, watch seconds on calendar trial days 1..31, zero-filled."""
    c = cohort(spark, data_dir)
    return fe.calendar_day_matrix(c, table(spark, data_dir, "video_views"))


CALENDAR_DAY_MATRIX_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL}
SELECT c.user_uid, d.day::INTEGER AS day, coalesce(cd.watch_seconds, 0) AS watch_seconds
FROM cohort c CROSS JOIN range(1, 32) d(day)
LEFT JOIN cal_daily cd ON cd.user_uid = c.user_uid AND cd.day = d.day"""


def cumulative_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort user, watch through calendar days 3, 7, 14, 30 and 31 (long form)."""
    c, daily = cohort_and_daily(spark, data_dir)
    return fe.cumulative_by_horizon(c, daily, fe.CUMULATIVE_HORIZONS).withColumnRenamed(
        "x", "watch_seconds")


CUMULATIVE_WATCH_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL}
SELECT c.user_uid, h.horizon::INTEGER AS horizon,
  coalesce((SELECT sum(watch_seconds) FROM cal_daily cd
            WHERE cd.user_uid = c.user_uid AND cd.day <= h.horizon), 0) AS watch_seconds
FROM cohort c CROSS JOIN (VALUES (3), (7), (14), (30), (31)) h(horizon)"""


def early_late_watch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily watch over the first and the last three calendar days of each trial."""
    c, daily = cohort_and_daily(spark, data_dir)
    return fe.early_late_means(c, daily)


EARLY_LATE_WATCH_MEANS_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL}
SELECT c.user_uid, c.success,
  coalesce(sum(cd.watch_seconds) FILTER (WHERE cd.day <= 3), 0) / 3.0 AS early_mean,
  coalesce(sum(cd.watch_seconds) FILTER (
    WHERE cd.day BETWEEN c.trial_length_days - 2 AND c.trial_length_days), 0) / 3.0 AS late_mean
FROM cohort c LEFT JOIN cal_daily cd USING (user_uid) GROUP BY c.user_uid, c.success"""


def view_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view, the fraction of the lesson watched (may exceed 1)."""
    return fe.view_completion(table(spark, data_dir, "video_views"))


VIEW_COMPLETION_SQL = """
SELECT uid, class_id, lesson_id, view_date,
  CASE WHEN video_duration <> 0 THEN sum / video_duration END AS completion
FROM video_views"""


def lesson_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the mean share of each watched class's lessons opened."""
    return fe.lesson_completion(table(spark, data_dir, "video_views"),
                                table(spark, data_dir, "classes"))


LESSON_COMPLETION_SQL = """
SELECT uid, count(*) AS classes, avg(l / n_lessons) AS lesson_completion FROM (
  SELECT v.uid, v.class_id, count(DISTINCT v.lesson_id) AS l, any_value(c.n_lessons) AS n_lessons
  FROM video_views v JOIN classes c ON v.class_id = c.class_id
  WHERE v.uid IS NOT NULL AND c.n_lessons > 0 GROUP BY 1, 2)
GROUP BY 1"""


def class_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, distinct classes watched and view rows."""
    return fe.class_breadth(table(spark, data_dir, "video_views"))


CLASS_BREADTH_SQL = """
SELECT uid, count(DISTINCT class_id) AS distinct_classes, count(*) AS views
FROM video_views WHERE uid IS NOT NULL GROUP BY 1"""


def category_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """User x category and user x subcategory counts of distinct classes watched."""
    return fe.category_matrix(table(spark, data_dir, "video_views"),
                              table(spark, data_dir, "classes"))


PAIRS_SQL = """
pairs AS (
  SELECT DISTINCT v.uid, v.class_id, c.category, c.subcategory
  FROM video_views v JOIN classes c ON v.class_id = c.class_id
  WHERE v.uid IS NOT NULL
)"""

CATEGORY_CLASS_MATRIX_SQL = f"""WITH {PAIRS_SQL}
SELECT uid, 'category' AS level, category AS name, count(*) AS classes
FROM pairs WHERE category IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT uid, 'subcategory', subcategory, count(*) FROM pairs
WHERE subcategory IS NOT NULL GROUP BY 1, 3"""


def preferred_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the category and the subcategory with the most distinct classes."""
    counts = fe.category_matrix(table(spark, data_dir, "video_views"),
                                table(spark, data_dir, "classes"))
    cat = fe.preferred_name(counts.where(F.col("level") == "category")).select(
        "uid", F.col("name").alias("preferred_category"),
        F.col("classes").alias("category_classes"))
    sub = fe.preferred_name(counts.where(F.col("level") == "subcategory")).select(
        "uid", F.col("name").alias("preferred_subcategory"),
        F.col("classes").alias("subcategory_classes"))
    return cat.join(sub, "uid", "full").select("uid", "preferred_category", "category_classes",
                                               "preferred_subcategory", "subcategory_classes")


PREFERRED_SUBCATEGORY_SQL = f"""WITH {PAIRS_SQL},
cat AS (
  SELECT uid, category AS name, count(*) AS n FROM pairs WHERE category IS NOT NULL GROUP BY 1, 2
), sub AS (
  SELECT uid, subcategory AS name, count(*) AS n FROM pairs
  WHERE subcategory IS NOT NULL GROUP BY 1, 2
), bc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid
      ORDER BY n DESC, name COLLATE "C") AS rn FROM cat) WHERE rn = 1
), bs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid
      ORDER BY n DESC, name COLLATE "C") AS rn FROM sub) WHERE rn = 1
)
SELECT coalesce(bc.uid, bs.uid) AS uid, bc.name AS preferred_category, bc.n AS category_classes,
  bs.name AS preferred_subcategory, bs.n AS subcategory_classes
FROM bc FULL JOIN bs ON bc.uid = bs.uid"""


def first_class_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's first class with the class's grade, review, level, lessons and trailer."""
    return fe.first_class(table(spark, data_dir, "video_views"), table(spark, data_dir, "classes"))


FIRST_CLASS_WATCHED_SQL = """
SELECT f.uid, f.class_id, c.quality_grade, c.review_avg, c.level_id, c.n_lessons,
  c.trailer_duration
FROM (
  SELECT uid, class_id FROM (
    SELECT uid, class_id, row_number() OVER (PARTITION BY uid ORDER BY view_date, class_id,
      CASE WHEN is_trailer THEN 0 ELSE 1 END) AS rn
    FROM video_views WHERE uid IS NOT NULL AND class_id IS NOT NULL) WHERE rn = 1
) f LEFT JOIN classes c ON f.class_id = c.class_id"""


def subcategory_watch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subcategory's share of a viewer's total watch over all views."""
    return fe.watch_share(table(spark, data_dir, "video_views"), table(spark, data_dir, "classes"),
                          rename={"Other": "other_subcategory"})


SUBCATEGORY_WATCH_SHARE_SQL = """
WITH per AS (
  SELECT v.uid, c.subcategory, coalesce(sum(v.sum), 0) AS w
  FROM video_views v JOIN classes c ON v.class_id = c.class_id
  WHERE v.uid IS NOT NULL AND c.subcategory IS NOT NULL GROUP BY 1, 2
)
SELECT uid, CASE WHEN subcategory = 'Other' THEN 'other_subcategory' ELSE subcategory END
    AS subcategory,
  coalesce(w / nullif(sum(w) OVER (PARTITION BY uid), 0), 0) AS share
FROM per"""


def engagement_profile(c: DataFrame, views: DataFrame, classes: DataFrame) -> DataFrame:
    """Class engagement profile of cohort users with at least one view with a class id."""
    users = c.select(F.col("user_uid").alias("uid"))
    v = fe.spread_by_user(views).join(users, "uid", "left_semi")
    base = fe.engagement_scores(v)
    prof = fe.class_profile(v, classes)
    out = (c.select("user_uid", "success").join(base, c["user_uid"] == base["uid"], "inner")
           .drop("uid"))
    out = out.join(prof, out["user_uid"] == prof["uid"], "left").drop("uid")
    return out.select(
        "user_uid", "success", "n_classes", "n_views", "mean_completion", "mean_review",
        "mean_grade", "mean_level",
        F.coalesce(F.col("top_teacher_classes"), F.lit(0)).cast("long").alias(
            "top_teacher_classes"),
        F.coalesce(F.col("top_teacher_classes") > 0, F.lit(False)).alias("any_top_teacher"),
        "preferred_category")


def class_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort viewer: breadth, completion, class quality, top-teacher exposure, category."""
    return engagement_profile(cohort(spark, data_dir), table(spark, data_dir, "video_views"),
                              table(spark, data_dir, "classes"))


ENGAGEMENT_PROFILE_SQL = """
vv AS (
  SELECT v.* FROM video_views v JOIN cohort c ON v.uid = c.user_uid WHERE v.class_id IS NOT NULL
), base AS (
  SELECT uid, count(DISTINCT class_id) AS n_classes, count(*) AS n_views,
    avg(CASE WHEN video_duration <> 0 AND sum IS NOT NULL THEN sum / video_duration END)
      AS mean_completion
  FROM vv GROUP BY 1
), pc AS (
  SELECT DISTINCT vv.uid, cl.* FROM vv JOIN classes cl ON vv.class_id = cl.class_id
), prof AS (
  SELECT uid, avg(review_avg) AS mean_review, avg(quality_grade) AS mean_grade,
    avg(level_id) AS mean_level,
    count(*) FILTER (WHERE coalesce(is_top_teacher, false)) AS top_teacher_classes
  FROM pc GROUP BY 1
), cat AS (
  SELECT uid, category, row_number() OVER (PARTITION BY uid
    ORDER BY count(*) DESC, category COLLATE "C") AS rn
  FROM pc WHERE category IS NOT NULL GROUP BY uid, category
), profile AS (
  SELECT c.user_uid, c.success, b.n_classes, b.n_views, b.mean_completion, p.mean_review,
    p.mean_grade, p.mean_level, coalesce(p.top_teacher_classes, 0) AS top_teacher_classes,
    coalesce(p.top_teacher_classes, 0) > 0 AS any_top_teacher, k.category AS preferred_category
  FROM cohort c JOIN base b ON b.uid = c.user_uid
  LEFT JOIN prof p ON p.uid = c.user_uid
  LEFT JOIN (SELECT uid, category FROM cat WHERE rn = 1) k ON k.uid = c.user_uid
)"""

CLASS_ENGAGEMENT_PROFILE_SQL = f"""WITH {COHORT_SQL}, {ENGAGEMENT_PROFILE_SQL}
SELECT * FROM profile"""


def outcome_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of key per-user measures for converters and non-converters."""
    prof = class_engagement_profile(spark, data_dir)
    return group_profile(prof, ["success"], ["n_classes", "n_views", "mean_completion",
                                             "mean_review"])


OUTCOME_GROUP_PROFILE_SQL = f"""WITH {COHORT_SQL}, {ENGAGEMENT_PROFILE_SQL},
long AS (
  SELECT success, 'n_classes' AS measure, n_classes::DOUBLE AS x FROM profile
  UNION ALL SELECT success, 'n_views', n_views::DOUBLE FROM profile
  UNION ALL SELECT success, 'mean_completion', mean_completion FROM profile
  UNION ALL SELECT success, 'mean_review', mean_review FROM profile
)
SELECT success, measure, count(x) AS count, avg(x) AS mean,
  CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
  max(x) AS max
FROM long WHERE x IS NOT NULL GROUP BY 1, 2"""


def approx_watch_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000
                           ) -> DataFrame:
    """Approximate quartiles and deciles of 31-day watch per outcome (mergeable sketches)."""
    c, daily = cohort_and_daily(spark, data_dir)
    x = fe.cumulative_watch(c, daily, [31]).join(c.select("user_uid", "success"), "user_uid")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = x.groupBy("success").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("watch_31", probs, accuracy).alias("_q"))
    return agg.select("success", F.posexplode("_q").alias("_i", "value"), "users").select(
        "success", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "users", "value")


def daily_watch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean watch per calendar trial day for each trial length and outcome (long form)."""
    c, daily = cohort_and_daily(spark, data_dir)
    sums = (daily.join(c.select("user_uid", "trial_length_days", "success"), "user_uid")
            .groupBy("trial_length_days", "success", "day")
            .agg(F.sum("watch_seconds").alias("_w")))
    groups = c.groupBy("trial_length_days", "success").agg(F.count(F.lit(1)).alias("users"))
    grid = groups.select("trial_length_days", "success", "users",
                         F.explode(F.sequence(F.lit(1), F.lit(31))).alias("day"))
    return (grid.join(sums, ["trial_length_days", "success", "day"], "left")
            .select("trial_length_days", "success", "day", "users",
                    (F.coalesce(F.col("_w"), F.lit(0.0)) / F.col("users")).alias("mean_watch")))


DAILY_WATCH_CURVE_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL},
grid AS (
  SELECT trial_length_days, success, count(*) AS users FROM cohort GROUP BY 1, 2
)
SELECT g.trial_length_days, g.success, d.day::INTEGER AS day, g.users,
  coalesce((SELECT sum(cd.watch_seconds) FROM cal_daily cd JOIN cohort c USING (user_uid)
            WHERE c.trial_length_days = g.trial_length_days AND c.success = g.success
              AND cd.day = d.day), 0) / g.users AS mean_watch
FROM grid g CROSS JOIN range(1, 32) d(day)"""


def bucket_rows(c: DataFrame, daily: DataFrame) -> DataFrame:
    x = fe.cumulative_by_horizon(c, daily, BUCKET_HORIZONS).join(
        c.select("user_uid", "success"), "user_uid")
    return conversion_by_bucket(x, "x", by=["horizon"])


def watch_bucket_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials, conversions and rate per watch bucket, for watch through each day 1..30."""
    c, daily = cohort_and_daily(spark, data_dir)
    return bucket_rows(c, daily)


CUMULATIVE_SQL = """
cum AS (
  SELECT c.user_uid, c.success, h.horizon::INTEGER AS horizon,
    coalesce((SELECT sum(watch_seconds) FROM cal_daily cd
              WHERE cd.user_uid = c.user_uid AND cd.day <= h.horizon), 0) AS x
  FROM cohort c CROSS JOIN range(1, 31) h(horizon)
), buckets AS (
  SELECT horizon, bucket, {edge} AS lower_edge_min, count(*) AS trials,
    sum(success) AS conversions, sum(success) / count(*) AS rate
  FROM (SELECT *, {case} AS bucket FROM cum) GROUP BY 1, 2
)""".format(edge=EDGE_CASE_SQL.format(b="bucket"), case=BUCKET_CASE_SQL.format(x="x"))

WATCH_BUCKET_CONVERSION_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL}, {CUMULATIVE_SQL}
SELECT * FROM buckets"""


def bucket_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the correlation across buckets of lower watch edge and conversion rate."""
    c, daily = cohort_and_daily(spark, data_dir)
    return bucket_correlation(bucket_rows(c, daily))


BUCKET_RATE_CORRELATION_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL}, {CUMULATIVE_SQL}
SELECT horizon, count(*) AS buckets,
  CASE WHEN count(*) >= 2 AND stddev_pop(lower_edge_min) > 0 AND stddev_pop(rate) > 0
       THEN corr(lower_edge_min, rate) END AS correlation
FROM buckets GROUP BY 1"""


def watch_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint watch-range indicator flags at calendar days 1, 3, 7 and 30."""
    c, daily = cohort_and_daily(spark, data_dir)
    x = fe.cumulative_by_horizon(c, daily, RANGE_FLAG_HORIZONS)
    return bucket_flags_long(x, ["user_uid", "horizon"], "x")


WATCH_RANGE_FLAGS_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL},
cum AS (
  SELECT c.user_uid, h.horizon::INTEGER AS horizon,
    coalesce((SELECT sum(watch_seconds) FROM cal_daily cd
              WHERE cd.user_uid = c.user_uid AND cd.day <= h.horizon), 0) AS x
  FROM cohort c CROSS JOIN (VALUES (1), (3), (7), (30)) h(horizon)
)
SELECT user_uid, horizon, b.bucket,
  CASE WHEN {BUCKET_CASE_SQL.format(x='x')} = b.bucket THEN 1 ELSE 0 END AS flag
FROM cum CROSS JOIN (VALUES {', '.join(f"('{b[0]}')" for b in WATCH_BUCKETS)}) b(bucket)"""


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and min-max scaling of cumulative watch at 3, 7, 14 and 31 days."""
    c, daily = cohort_and_daily(spark, data_dir)
    cw = fe.cumulative_watch(c, daily, SCALED_HORIZONS)
    cols = [f"watch_{h}" for h in SCALED_HORIZONS]
    stats = fit_scaler(cw, cols)
    return cw.select("user_uid", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                 standard_scale(F.col(m), stats[m]).alias("z"),
                 minmax_scale(F.col(m), stats[m]).alias("minmax")) for m in cols])).alias("s")
    ).select("user_uid", "s.*")


FEATURE_SCALING_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL},
cum AS (
  SELECT c.user_uid, 'watch_' || h.horizon AS measure,
    coalesce((SELECT sum(watch_seconds) FROM cal_daily cd
              WHERE cd.user_uid = c.user_uid AND cd.day <= h.horizon), 0) AS value
  FROM cohort c CROSS JOIN (VALUES (3), (7), (14), (31)) h(horizon)
), st AS (
  SELECT measure, avg(value) AS m, stddev_pop(value) AS s, min(value) AS lo, max(value) AS hi
  FROM cum GROUP BY 1
)
SELECT user_uid, measure, value,
  CASE WHEN s > 0 THEN (value - m) / s ELSE 0 END AS z,
  CASE WHEN hi > lo THEN (value - lo) / (hi - lo) ELSE 0 END AS minmax
FROM cum JOIN st USING (measure)"""


def watch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of 31-day watch per outcome, on a shared range."""
    c, daily = cohort_and_daily(spark, data_dir)
    x = fe.cumulative_watch(c, daily, [31]).join(c.select("user_uid", "success"), "user_uid")
    return histogram(x, "watch_31", 20, "success")


WATCH_HISTOGRAM_SQL = f"""WITH {COHORT_SQL}, {CAL_DAILY_SQL},
x AS (
  SELECT c.user_uid, c.success, coalesce(sum(cd.watch_seconds), 0) AS x
  FROM cohort c LEFT JOIN cal_daily cd USING (user_uid) GROUP BY 1, 2
), r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM x),
b AS (
  SELECT success, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / w), 19) END::INTEGER AS bin
  FROM x, r
)
SELECT g.success, k.bin::INTEGER AS bin, r.lo + k.bin * r.w AS bin_low,
  r.lo + k.bin * r.w + r.w AS bin_high,
  (SELECT count(*) FROM b WHERE b.success = g.success AND b.bin = k.bin) AS users
FROM (SELECT DISTINCT success FROM x) g CROSS JOIN range(0, 20) k(bin) CROSS JOIN r"""


def view_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the view table's id and measure columns."""
    return profile(table(spark, data_dir, "video_views"),
                   ["uid", "class_id", "lesson_id", "video_duration", "sum"])


VIEW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count("{c}") AS nulls,
  count(DISTINCT "{c}") AS distinct, min("{c}")::DOUBLE AS min, max("{c}")::DOUBLE AS max,
  avg("{c}"::DOUBLE) AS mean, stddev_samp("{c}"::DOUBLE) AS std,
  quantile_cont("{c}"::DOUBLE, 0.25) AS q1, quantile_cont("{c}"::DOUBLE, 0.5) AS median,
  quantile_cont("{c}"::DOUBLE, 0.75) AS q3 FROM video_views"""
    for c in ["uid", "class_id", "lesson_id", "video_duration", "sum"])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness checks of the user-keyed and edge tables."""
    starts = table(spark, data_dir, "starts")
    return (duplicate_keys(starts, ["user_uid"], "starts")
            .unionByName(duplicate_keys(starts, ["id"], "starts"))
            .unionByName(duplicate_keys(table(spark, data_dir, "subs_meta"), ["user_uid"],
                                        "subs_meta"))
            .unionByName(duplicate_keys(table(spark, data_dir, "follows"),
                                        ["follower_uid", "target_uid"], "follows")))


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_columns,
  (SELECT count(*) FROM {t}) AS rows,
  count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
  coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT {k}, count(*) AS n FROM {t} WHERE {' AND '.join(p + ' IS NOT NULL'
                                                              for p in k.split(','))}
      GROUP BY {k})"""
    for t, k in [("starts", "user_uid"), ("starts", "id"), ("subs_meta", "user_uid"),
                 ("follows", "follower_uid,target_uid")])


def conversion_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users and conversion rate overall and per channel, country, platform, trial
    length and preferred category, ranked by rate within each dimension."""
    c = cohort(spark, data_dir, extra=["sub_utm_channel"])
    meta = (table(spark, data_dir, "subs_meta")
            .groupBy("user_uid")
            .agg(F.max("signup_country_name").alias("country"),
                 F.max("signup_platform").alias("platform")))
    prof = fe.class_profile(table(spark, data_dir, "video_views"),
                         table(spark, data_dir, "classes")).select(
        F.col("uid").alias("user_uid"), "preferred_category")
    users = c.join(meta, "user_uid", "left").join(prof, "user_uid", "left")
    return conversion_by_dimensions(users, {
        "all": F.lit("all"),
        "channel": F.col("sub_utm_channel"),
        "country": F.col("country"),
        "platform": F.col("platform"),
        "trial_length": F.col("trial_length_days"),
        "preferred_category": F.col("preferred_category"),
    })


CONVERSION_RATE_BY_GROUP_SQL = f"""WITH {COHORT_SQL}, {ENGAGEMENT_PROFILE_SQL},
meta AS (
  SELECT user_uid, max(signup_country_name) AS country, max(signup_platform) AS platform
  FROM subs_meta GROUP BY 1
), u AS (
  SELECT c.*, m.country, m.platform, p.preferred_category
  FROM cohort c LEFT JOIN meta m USING (user_uid) LEFT JOIN profile p USING (user_uid)
), long AS (
  SELECT 'all' AS dimension, 'all' AS group_value, success FROM u
  UNION ALL SELECT 'channel', sub_utm_channel, success FROM u
  UNION ALL SELECT 'country', country, success FROM u
  UNION ALL SELECT 'platform', platform, success FROM u
  UNION ALL SELECT 'trial_length', trial_length_days::VARCHAR, success FROM u
  UNION ALL SELECT 'preferred_category', preferred_category, success FROM u
), g AS (
  SELECT dimension, group_value, count(*) AS users, sum(success) AS conversions,
    sum(success) / count(*) AS rate
  FROM long WHERE group_value IS NOT NULL GROUP BY 1, 2
)
SELECT *, (dense_rank() OVER (PARTITION BY dimension ORDER BY rate DESC))::INTEGER AS rank FROM g"""
