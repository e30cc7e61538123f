"""Time-series jobs: daily conversion trends, rolling rates, weekly decomposition and
site-visit signup series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.columns import safe_ratio
from trialscope.operators.timeseries import (moving_mean_rows, moving_stats, resample_daily,
                                             rolling_rate, seasonal_decompose)
from trialscope.plans.common import COHORT_SQL, cohort, table


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cohort(spark, data_dir)
    daily = resample_daily(c, "create_time",
                           [F.count(F.lit(1)).alias("signups"),
                            F.sum("success").cast("long").alias("conversions")],
                           fill={"signups": 0, "conversions": 0})
    return daily.withColumn("rate", safe_ratio("conversions", "signups"))


def daily_conversion_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cohort signups and conversion rate with trailing five-day mean and std bands."""
    d = moving_stats(daily_conversion(spark, data_dir), "rate", 5, mean_name="rate_mean5",
                     std_name="rate_std5")
    return d.select("day", "signups", "conversions", "rate", "rate_mean5", "rate_std5",
                    (F.col("rate_mean5") - F.col("rate_std5")).alias("band_low"),
                    (F.col("rate_mean5") + F.col("rate_std5")).alias("band_high"))


DAILY_SQL = """
spine AS (
  SELECT unnest(range((SELECT min(create_time)::DATE FROM cohort),
                      (SELECT max(create_time)::DATE FROM cohort) + 1, INTERVAL 1 DAY))::DATE AS day
), daily AS (
  SELECT s.day, count(c.user_uid) AS signups, coalesce(sum(c.success), 0)::BIGINT AS conversions,
    CASE WHEN count(c.user_uid) > 0 THEN sum(c.success) / count(c.user_uid) END AS rate
  FROM spine s LEFT JOIN cohort c ON c.create_time::DATE = s.day GROUP BY 1
)"""

DAILY_CONVERSION_TRENDS_SQL = f"""WITH {COHORT_SQL}, {DAILY_SQL},
m AS (
  SELECT *,
    CASE WHEN count(rate) OVER w = 5 THEN avg(rate) OVER w END AS rate_mean5,
    CASE WHEN count(rate) OVER w = 5 THEN stddev_pop(rate) OVER w END AS rate_std5
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT day, signups, conversions, rate, rate_mean5, rate_std5,
  rate_mean5 - rate_std5 AS band_low, rate_mean5 + rate_std5 AS band_high FROM m"""


def rolling_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day time-window conversion rate around each signup, averaged per day."""
    return rolling_rate(cohort(spark, data_dir), "create_time", "success", days=5)


ROLLING_CONVERSION_RATE_SQL = f"""WITH {COHORT_SQL},
r AS (
  SELECT create_time::DATE AS day,
    avg(success) OVER w AS m, stddev_pop(success) OVER w AS s
  FROM cohort
  WINDOW w AS (ORDER BY create_time RANGE BETWEEN INTERVAL '4 days 23:59:59.999999' PRECEDING
               AND CURRENT ROW)
)
SELECT day, avg(m) AS mean_rate, avg(s) AS mean_std, avg(m) - avg(s) AS band_low,
  avg(m) + avg(s) AS band_high
FROM r GROUP BY 1"""


def conversion_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive weekly decomposition of the daily conversion rate."""
    d = daily_conversion(spark, data_dir)
    return seasonal_decompose(d, "rate", 7)


CONVERSION_SEASONAL_DECOMPOSITION_SQL = f"""WITH {COHORT_SQL}, {DAILY_SQL},
t AS (
  SELECT day, rate, row_number() OVER (ORDER BY day) - 1 AS i,
    CASE WHEN count(rate) OVER w = 7 THEN avg(rate) OVER w END AS trend
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), p AS (
  SELECT i % 7 AS phase, avg(rate - trend) AS pm FROM t GROUP BY 1
), s AS (SELECT phase, pm - avg(pm) OVER () AS seasonal FROM p)
SELECT t.day, t.rate, t.trend, s.seasonal, t.rate - t.trend - s.seasonal AS residual
FROM t LEFT JOIN s ON t.i % 7 = s.phase"""


def visit_signup_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of visits that sign up, with its trailing four-day moving average."""
    v = table(spark, data_dir, "visits").where(F.col("visit_date").isNotNull())
    daily = resample_daily(v, "visit_date",
                           [F.count(F.lit(1)).alias("visits"),
                            F.sum("has_signup").cast("long").alias("signups"),
                            F.avg("has_signup").alias("signup_rate")],
                           fill={"visits": 0, "signups": 0})
    d = moving_stats(daily, "signup_rate", 4, mean_name="moving_avg4")
    return d.select("day", "visits", "signups", "signup_rate", "moving_avg4")


VISIT_SIGNUP_TRENDS_SQL = """
WITH v AS (SELECT * FROM visits WHERE visit_date IS NOT NULL),
spine AS (
  SELECT unnest(range((SELECT min(visit_date)::DATE FROM v),
                      (SELECT max(visit_date)::DATE FROM v) + 1, INTERVAL 1 DAY))::DATE AS day
), daily AS (
  SELECT s.day, count(v.visit_date) AS visits, coalesce(sum(v.has_signup), 0)::BIGINT AS signups,
    avg(v.has_signup) AS signup_rate
  FROM spine s LEFT JOIN v ON v.visit_date::DATE = s.day GROUP BY 1
)
SELECT day, visits, signups, signup_rate,
  CASE WHEN count(signup_rate) OVER w = 4 THEN avg(signup_rate) OVER w END AS moving_avg4
FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""


def platform_signup_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily signups per visit platform and their five-day moving mean, per platform."""
    v = table(spark, data_dir, "visits").where(
        F.col("visit_date").isNotNull() & F.col("platform").isNotNull())
    daily = resample_daily(v, "visit_date", [F.sum("has_signup").cast("long").alias("signups")],
                           by=["platform"], fill={"signups": 0})
    d = moving_mean_rows(daily, "signups", 5, ["platform"], name="moving_mean5")
    return d.select("platform", "day", "signups", "moving_mean5")


PLATFORM_SIGNUP_MOVING_MEAN_SQL = """
WITH v AS (SELECT * FROM visits WHERE visit_date IS NOT NULL AND platform IS NOT NULL),
b AS (SELECT platform, min(visit_date)::DATE AS lo, max(visit_date)::DATE AS hi FROM v GROUP BY 1),
spine AS (
  SELECT platform, unnest(range(lo, hi + 1, INTERVAL 1 DAY))::DATE AS day FROM b
), daily AS (
  SELECT s.platform, s.day, coalesce(sum(v.has_signup), 0)::BIGINT AS signups
  FROM spine s LEFT JOIN v ON v.platform = s.platform AND v.visit_date::DATE = s.day
  GROUP BY 1, 2
)
SELECT platform, day, signups,
  CASE WHEN row_number() OVER (PARTITION BY platform ORDER BY day) >= 5
       THEN avg(signups) OVER (PARTITION BY platform ORDER BY day
                               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS moving_mean5
FROM daily"""
