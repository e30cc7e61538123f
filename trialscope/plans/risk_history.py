"""Weekly churn-risk runs of all open trials, kept as one history.

Every Monday, each user in a trial gets a churn probability from what they have watched so far. A
run is stored with one 0/1 flag per marketing channel among its users, as models take it; the
flags differ from run to run. Reading the runs back restores each user's channel from the flags.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.encoding import vocabulary
from trialscope.plans.common import COHORT_SQL, cohort, table
from trialscope.session import cut_lineage, new_run_dir

#: Seconds watched at which the churn probability is one half, and the probability from which a user counts as churning.
HALF_RISK_SECONDS, CHURN_FROM = 1800.0, 0.65
FLAG = "channel_"


def next_monday(moment, strictly: bool) -> Column:
    """The first Monday, 00:00, from ``moment`` on, or after it."""
    monday = F.next_day(F.to_date(moment), "MON").cast("timestamp_ntz")
    midnight = F.to_date(moment).cast("timestamp_ntz")
    on_it = (F.dayofweek(F.to_date(moment)) == 2) & (midnight == F.col(moment))
    return monday if strictly else F.when(on_it, midnight).otherwise(monday)


def weekly_risk(users: DataFrame, views: DataFrame) -> DataFrame:
    """(run_ts, user_uid, sub_utm_channel, churn_prob) for every Monday of every trial."""
    week = F.make_dt_interval(F.lit(7))
    open_on = F.filter(F.sequence(next_monday("create_time", strictly=False), F.col("trial_end") + week, week),
                       lambda monday: monday < F.col("trial_end"))
    runs = users.select("user_uid", "sub_utm_channel", F.explode(open_on).alias("run_ts"))
    # A view counts from the first Monday after it; so each user brings one row per week to the join.
    during = views.join(users.select("user_uid", "create_time", "trial_end"), F.col("uid") == F.col("user_uid")).where(
        "view_date >= create_time and view_date < trial_end")
    weekly = during.groupBy("user_uid", next_monday("view_date", strictly=True).alias("_from")).agg(F.sum("sum").alias("_seconds"))
    watched = F.round(F.coalesce(F.sum(F.when(F.col("_from") <= F.col("run_ts"), F.col("_seconds"))), F.lit(0.0)), 3)
    return runs.join(weekly, "user_uid", "left").groupBy("run_ts", "user_uid", "sub_utm_channel").agg(
        (HALF_RISK_SECONDS / (watched + HALF_RISK_SECONDS)).alias("churn_prob"))


def store_run(rows: DataFrame, folder: str) -> None:
    """Writes one run with a flag for each channel of its users. A flag's name holds the channel's bytes in
    hexadecimal, so names that differ only in case or white space keep flags of their own."""
    flags = [F.coalesce((F.col("sub_utm_channel") == F.lit(value)).cast("int"), F.lit(0)).alias(FLAG + value.encode().hex())
             for value in vocabulary(rows, "sub_utm_channel")]
    rows.select("user_uid", "churn_prob", *flags).write.mode("overwrite").parquet(folder)


def restored_channel(columns: list[str]) -> Column:
    """The channel whose flag is 1; null if none is."""
    named = [F.when(F.col(c) == 1, F.lit(bytes.fromhex(c[len(FLAG):]).decode())) for c in columns if c.startswith(FLAG)]
    return F.coalesce(*named, F.lit(None).cast("string"))


def risk_run_history(spark: SparkSession, data_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Each user's churn risk in every weekly run, with their channel and their status in the run before."""
    runs_dir = runs_dir or new_run_dir(spark, "risk_runs")
    risk = cut_lineage(weekly_risk(cohort(spark, data_dir, extra=["sub_utm_channel"]), table(spark, data_dir, "video_views")))
    mondays = sorted(r[0] for r in risk.select("run_ts").distinct().collect())
    if not mondays:
        return spark.createDataFrame([], HISTORY_COLUMNS)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda run: store_run(risk.where(F.col("run_ts") == F.lit(run).cast("timestamp_ntz")),
                                            f"{runs_dir}/run_ts={run:%Y-%m-%d}"), mondays))
    stored = spark.read.option("mergeSchema", True).parquet(runs_dir)
    status = F.when(F.col("churn_prob") < CHURN_FROM, "Convert").otherwise("Churn")
    return stored.select(F.col("run_ts").cast("timestamp_ntz").alias("run_ts"), "user_uid", restored_channel(stored.columns).alias("channel"),
                         "churn_prob", status.alias("status")).withColumn(
        "previous_status", F.lag("status").over(Window.partitionBy("user_uid").orderBy("run_ts")))


HISTORY_COLUMNS = ("run_ts timestamp_ntz, user_uid long, channel string, churn_prob double, status string, "
                   "previous_status string")

RISK_RUN_HISTORY_SQL = f"""
WITH {COHORT_SQL},
mondays AS (
  SELECT unnest(generate_series(date_trunc('week', min(create_time)), max(trial_end), INTERVAL 7 DAY)) AS run_ts FROM cohort
),
runs AS (
  SELECT run_ts, user_uid, sub_utm_channel AS channel, create_time
  FROM cohort JOIN mondays ON create_time <= run_ts AND run_ts < trial_end
),
risk AS (
  SELECT run_ts, user_uid, any_value(channel) AS channel,
    {HALF_RISK_SECONDS} / (round(coalesce(sum(sum), 0), 3) + {HALF_RISK_SECONDS}) AS churn_prob
  FROM runs LEFT JOIN video_views ON uid = user_uid AND view_date >= create_time AND view_date < run_ts GROUP BY 1, 2
)
SELECT *, lag(status) OVER (PARTITION BY user_uid ORDER BY run_ts) AS previous_status
FROM (SELECT *, CASE WHEN churn_prob < {CHURN_FROM} THEN 'Convert' ELSE 'Churn' END AS status FROM risk)"""
