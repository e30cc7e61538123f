"""What goes with conversion: classes watched, usage goals, and how long converters keep paying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.cohort import trial_cohort
from trialscope.operators.features import spread_by_user
from trialscope.plans.common import COHORT_SQL, cohort, table
from trialscope.session import cut_lineage

WEEK_MICROSECONDS = 7 * 86_400_000_000
# The usage goals: different lessons in the first days, and seconds of watch time in the first month.
GOAL_LESSONS, GOAL_LESSON_DAYS = 3, 3
GOAL_SECONDS, GOAL_WATCH_DAYS = 3600, 30


def watched_classes(trials: DataFrame, views: DataFrame, *keep: str) -> DataFrame:
    """(user_uid, class_id) and the trial columns in ``keep``: each class a user watched during the trial, once."""
    counted = views.where("sum > 0 and class_id is not null").select("uid", "class_id", "view_date")
    during = (F.col("uid") == F.col("user_uid")) & (F.col("view_date") >= F.col("create_time")) & (
        F.col("view_date") < F.col("trial_end"))
    return counted.join(trials.select("user_uid", "create_time", "trial_end", *keep), during).select(
        "user_uid", *keep, "class_id").distinct()


def class_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, conversion rate and lift of every class watched during a trial."""
    watched = cut_lineage(watched_classes(cohort(spark, data_dir), table(spark, data_dir, "video_views"), "success"))
    base = watched.select("user_uid", "success").distinct().agg(F.avg("success")).first()[0]
    per_class = watched.groupBy("class_id").agg(F.count(F.lit(1)).alias("viewers"), F.sum("success").alias("conversions"))
    rate = F.col("conversions") / F.col("viewers")
    subcategories = table(spark, data_dir, "classes").select("class_id", "subcategory")
    return per_class.join(subcategories, "class_id", "left").select(
        "class_id", "subcategory", "viewers", "conversions", rate.alias("rate"),
        F.try_divide(rate, F.lit(base).cast("double")).alias("lift"))


CLASS_CONVERSION_LIFT_SQL = f"""WITH {COHORT_SQL},
watched AS (
  SELECT DISTINCT c.user_uid, c.success, v.class_id FROM video_views v JOIN cohort c ON v.uid = c.user_uid
  WHERE v.sum > 0 AND v.class_id IS NOT NULL AND v.view_date >= c.create_time AND v.view_date < c.trial_end),
base AS (SELECT avg(success) AS base FROM (SELECT DISTINCT user_uid, success FROM watched))
SELECT w.class_id, any_value(k.subcategory) AS subcategory, count(*) AS viewers, sum(success)::BIGINT AS conversions,
  avg(success) AS rate, avg(success) / nullif(any_value(base), 0) AS lift
FROM watched w CROSS JOIN base LEFT JOIN classes k ON k.class_id = w.class_id GROUP BY w.class_id"""


def surrogate_goal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two usage goals, three videos in three days and an hour in a month, stand in for conversion."""
    trials = cohort(spark, data_dir).select("user_uid", "segment", "success", "create_time")

    def within(days: int) -> Column:
        return F.col("view_date") < F.col("create_time") + F.make_dt_interval(F.lit(days))
    counted = (F.col("uid") == F.col("user_uid")) & (F.col("view_date") >= F.col("create_time")) & within(GOAL_WATCH_DAYS)
    # One row per lesson first: repeated views add time but no further lesson.
    views = spread_by_user(table(spark, data_dir, "video_views"))
    lessons = views.select("uid", "lesson_id", "view_date", "sum").join(trials, counted).groupBy("user_uid", "lesson_id").agg(
        F.sum("sum").alias("seconds"), F.max(F.when((F.col("sum") > 0) & within(GOAL_LESSON_DAYS), 1)).alias("early"))
    usage = lessons.groupBy("user_uid").agg(
        F.sum("seconds").alias("seconds"), F.sum(F.when(F.col("lesson_id").isNotNull(), F.col("early"))).alias("lessons"))
    met = F.array(
        F.struct(F.lit("three_in_three"), F.col("lessons") >= GOAL_LESSONS),
        F.struct(F.lit("sixty_minutes"), F.round("seconds", 3) >= GOAL_SECONDS))
    users = trials.join(usage, "user_uid", "left").select(
        "success", F.explode(F.array("segment", F.lit("all"))).alias("segment"), met.alias("_goals")).select(
        "success", "segment", F.inline("_goals").alias("goal", "met"))
    counts = users.groupBy("segment", "goal").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("met").alias("reached"), F.sum("success").alias("conversions"),
        F.count_if(F.col("met") & (F.col("success") == 1)).alias("conversions_reached"))
    return counts.withColumns({
        "precision": F.try_divide("conversions_reached", "reached"),
        "recall": F.try_divide("conversions_reached", "conversions"),
        "rate_not_reached": F.try_divide(F.col("conversions") - F.col("conversions_reached"),
                                         F.col("users") - F.col("reached"))})


SURROGATE_GOAL_REPORT_SQL = f"""WITH {COHORT_SQL},
usage AS (
  SELECT c.user_uid, round(sum(v.sum), 3) AS seconds,
    count(DISTINCT v.lesson_id) FILTER (WHERE v.sum > 0 AND v.view_date < c.create_time + INTERVAL 72 HOUR) AS lessons
  FROM video_views v JOIN cohort c ON v.uid = c.user_uid
  WHERE v.view_date >= c.create_time AND v.view_date < c.create_time + INTERVAL 720 HOUR GROUP BY 1),
goals AS (
  SELECT segment, success, 'three_in_three' AS goal, coalesce(lessons >= 3, false) AS met FROM cohort LEFT JOIN usage USING (user_uid)
  UNION ALL
  SELECT segment, success, 'sixty_minutes', coalesce(seconds >= 3600, false) FROM cohort LEFT JOIN usage USING (user_uid)),
both_levels AS (SELECT * FROM goals UNION ALL SELECT 'all', success, goal, met FROM goals)
SELECT segment, goal, count(*) AS users, count(*) FILTER (WHERE met) AS reached, sum(success)::BIGINT AS conversions,
  count(*) FILTER (WHERE met AND success = 1) AS conversions_reached, avg(success) FILTER (WHERE met) AS precision,
  avg(met::INTEGER) FILTER (WHERE success = 1) AS recall, avg(success) FILTER (WHERE NOT met) AS rate_not_reached
FROM both_levels GROUP BY segment, goal"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup week's converters who still pay n weeks after their first payment."""
    converters = trial_cohort(table(spark, data_dir, "starts"), extra=["first_payment_time"]).where("success = 1").select(
        "id", F.to_date(F.date_trunc("week", "create_time")).alias("week"), F.col("first_payment_time").alias("paid"))
    payments = spark.read.parquet(f"{data_dir}/payments.parquet")
    last_charge = payments.agg(F.max("charge_time")).first()[0]

    def weeks(start: Column, end: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", start, end) / WEEK_MICROSECONDS
    span = F.floor(weeks(F.max("paid"), F.lit(last_charge).cast("timestamp_ntz"))).cast("int")
    known = converters.groupBy("week").agg(F.count(F.lit(1)).alias("converters"), span.alias("last")).where("last >= 0")
    # A charge covers the weeks from its own time until it runs out or is refunded.
    covered = payments.where("succeeded and charge_time is not null and paid_until is not null").select(
        F.col("start_id").alias("id"), "charge_time", F.least("paid_until", "refund_time").alias("until")).join(
        converters, "id").join(known.select("week", "last"), "week").select(
        "id", "week", F.greatest(F.ceil(weeks(F.col("paid"), F.col("charge_time"))), F.lit(0)).cast("int").alias("first"),
        F.least(F.ceil(weeks(F.col("paid"), F.col("until"))) - 1, F.col("last")).cast("int").alias("end"))
    paying = covered.where("first <= end").select("id", "week", F.explode(F.sequence("first", "end")).alias("n")).distinct() \
        .groupBy("week", "n").agg(F.count(F.lit(1)).alias("paying"))
    grid = known.select("week", F.explode(F.sequence(F.lit(0), "last")).alias("n"), "converters")
    return grid.join(paying, ["week", "n"], "left").select(
        "week", "n", "converters", F.coalesce("paying", F.lit(0)).alias("paying"),
        (F.coalesce("paying", F.lit(0)) / F.col("converters")).alias("share"))


WEEKLY_COHORT_RETENTION_SQL = f"""WITH {COHORT_SQL},
converters AS (
  SELECT c.id, date_trunc('week', c.create_time)::DATE AS week, s.first_payment_time AS paid
  FROM cohort c JOIN (SELECT DISTINCT id, first_payment_time FROM starts) s ON s.id = c.id WHERE c.success = 1),
weeks AS (SELECT week, max(paid) AS latest, count(*) AS converters FROM converters GROUP BY week),
grid AS (
  SELECT week, n::INTEGER AS n, converters FROM weeks CROSS JOIN range(0, 1000) r(n)
  WHERE latest + n * INTERVAL 168 HOUR <= (SELECT max(charge_time) FROM payments))
SELECT g.week, g.n, g.converters, count(DISTINCT p.start_id) AS paying, count(DISTINCT p.start_id) / g.converters AS share
FROM grid g JOIN converters c ON c.week = g.week LEFT JOIN payments p ON p.start_id = c.id AND p.succeeded
  AND p.charge_time <= c.paid + g.n * INTERVAL 168 HOUR AND p.paid_until > c.paid + g.n * INTERVAL 168 HOUR
  AND (p.refund_time IS NULL OR p.refund_time > c.paid + g.n * INTERVAL 168 HOUR)
GROUP BY g.week, g.n, g.converters"""


def conversion_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial users whose conversion label and payment log disagree, with the first thing that is wrong.

    Repeated payment rows change nothing, as only the first successful charge counts.
    """
    trials = trial_cohort(table(spark, data_dir, "starts"), extra=["first_payment_time", "is_refunded"])
    charge = F.struct(F.col("charge_time").isNull(), "charge_time", "payment_id", "refund_time")
    charges = spark.read.parquet(f"{data_dir}/payments.parquet").where("succeeded").groupBy(
        F.col("start_id").alias("id")).agg(F.min(charge).alias("_first"))
    paid, charged = F.col("first_payment_time").isNotNull(), F.col("_first").isNotNull()
    flagged, logged = F.coalesce("is_refunded", F.lit(False)), F.col("_first.refund_time").isNotNull()
    issue = (F.when(paid & ~charged, "paid_not_charged").when(~paid & charged, "charged_not_paid")
             .when(logged & ~flagged, "refund_not_flagged").when(flagged & charged & ~logged, "refund_not_logged")
             .when(flagged & ~paid & ~charged, "refund_without_payment"))
    return trials.join(charges, "id", "left").select(
        "user_uid", "id", issue.alias("issue"), "success", (charged & ~logged).cast("int").alias("log_success")).where(
        "issue is not null")


CONVERSION_LABEL_AUDIT_SQL = f"""WITH {COHORT_SQL},
firsts AS (
  SELECT start_id, refund_time FROM payments WHERE succeeded
  QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY charge_time NULLS LAST, payment_id) = 1),
facts AS (
  SELECT c.user_uid, c.id, c.success, s.first_payment_time IS NOT NULL AS paid, coalesce(s.is_refunded, false) AS flagged,
    f.start_id IS NOT NULL AS charged, f.refund_time IS NOT NULL AS logged
  FROM cohort c JOIN (SELECT DISTINCT id, first_payment_time, is_refunded FROM starts) s ON s.id = c.id
  LEFT JOIN firsts f ON f.start_id = c.id),
issues AS (
  SELECT *, CASE WHEN paid AND NOT charged THEN 'paid_not_charged' WHEN charged AND NOT paid THEN 'charged_not_paid'
    WHEN logged AND NOT flagged THEN 'refund_not_flagged' WHEN flagged AND charged AND NOT logged THEN 'refund_not_logged'
    WHEN flagged AND NOT charged THEN 'refund_without_payment' END AS issue FROM facts)
SELECT user_uid, id, issue, success, (charged AND NOT logged)::INTEGER AS log_success FROM issues WHERE issue IS NOT NULL"""
