"""Inputs shared by the jobs: table scans and the labelled trial cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators.cohort import trial_cohort
from trialscope.operators.features import calendar_daily
from trialscope.sources.readers import load_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def cohort(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """The labelled trial cohort of the start table under ``data_dir``."""
    return trial_cohort(table(spark, data_dir, "starts"), extra=list(extra))


def cohort_and_daily(spark: SparkSession, data_dir: str, extra=()):
    """Cohort plus its sparse calendar-day watch (user_uid, day, watch_seconds)."""
    c = cohort(spark, data_dir, extra)
    return c, calendar_daily(c, table(spark, data_dir, "video_views"))


# DuckDB text of the trial cohort, shared by the reference SQL of the jobs.
COHORT_SQL = """
cohort AS (
  SELECT user_uid, id, create_time, trial_length_days,
         create_time + trial_length_days * INTERVAL 1 DAY AS trial_end,
         CASE WHEN first_payment_time IS NOT NULL AND NOT coalesce(is_refunded, false)
              THEN 1 ELSE 0 END AS success,
         CASE trial_length_days WHEN 7 THEN 'week' WHEN 31 THEN 'month' END AS segment,
         sub_utm_channel, trial_length_offer, original_trial_end, cancellation_time,
         payment_ux, payment_provider, sub_utm_source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_uid ORDER BY create_time DESC, id DESC) AS rn
    FROM starts
    WHERE plan_length = 12 AND trial_length_days IN (7, 31) AND had_trial
      AND NOT is_team AND NOT is_scholarship AND NOT is_direct_to_paid AND NOT was_upgraded
  ) WHERE rn = 1
)"""

# DuckDB text of the calendar-day watch per cohort user (days with counted views).
CAL_DAILY_SQL = """
cal_daily AS (
  SELECT c.user_uid, date_diff('day', c.create_time::DATE, v.view_date::DATE) + 1 AS day,
         coalesce(sum(v.sum), 0) AS watch_seconds
  FROM video_views v JOIN cohort c ON v.uid = c.user_uid
  WHERE date_diff('day', c.create_time::DATE, v.view_date::DATE) + 1 > 0
    AND v.view_date::DATE < c.trial_end::DATE
  GROUP BY 1, 2
)"""
