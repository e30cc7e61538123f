"""Alerts when trial users reach the watch-time goal, corrected as late views arrive.

The stream keeps for each user the seconds watched at each moment of the trial, up to the moment
at which the goal was reached. Watching never takes seconds away, so a late view can
only bring that moment forward, and what comes after it is not needed again. A user's state thus
holds at most one goal's worth of views, however much they watch later.

A user's alert is sent again when it moves. The sink keeps alerts in versions by the day on which
the trial started, one row per user with the earliest moment sent. A batch that runs again after
a failure replaces its own version, so a stop neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialscope.functions.columns import micros_between
from trialscope.plans.common import COHORT_SQL, cohort
from trialscope.session import new_run_dir
from trialscope.sources.specs import TABLE_SCHEMAS
from trialscope.streaming.feeds import feed_glob
from trialscope.streaming.upsert import TotalsSpec, apply_batch, prepare_totals, read_totals

GOAL_SECONDS, GOAL_DAYS = 3600.0, 30
#: Users share a state with others: each call of the update costs milliseconds, however few views it gets.
USER_GROUPS = 4096
WATCHED = ["user_uid", "micros", "sum"]
ALERTS = "user_uid long, create_time timestamp_ntz, trial_end timestamp_ntz, micros long"


def reach_moments(watched: pd.DataFrame, goal: float) -> pd.Series:
    """The earliest moment by which each user watched ``goal`` seconds, to the nearest millisecond of watching.

    ``watched`` is sorted by user and moment. Users who did not get so far are left out.
    """
    total = watched.groupby("user_uid")["sum"].cumsum()
    return watched[total.round(3) >= goal].groupby("user_uid")["micros"].first()


def goal_moments(views: DataFrame, users: DataFrame, goal: float = GOAL_SECONDS, days: int = GOAL_DAYS) -> DataFrame:
    """A stream of (user_uid, create_time, trial_end, micros): when users reach the goal, counted from their start.

    ``users`` has one row per user. Only views in the first ``days`` x 24 hours of the trial count.
    A user is sent again when a late view brings the moment forward.
    """
    micros = micros_between("create_time", "view_date")
    counted = views.where(F.col("sum") > 0).join(users.select("user_uid", "create_time", "trial_end"),
                                                 F.col("uid") == F.col("user_uid")).withColumn("micros", micros)
    counted = counted.where((F.col("micros") >= 0) & (F.col("micros") < days * 86_400_000_000))

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(batches)
        known = pd.DataFrame(dict(zip(WATCHED, state.get if state.exists else ([], [], []))))
        known = known.astype({"user_uid": "int64", "micros": "int64", "sum": "float64"})
        watched = pd.concat([known, new[WATCHED]]).groupby(["user_uid", "micros"], as_index=False)["sum"].sum()
        before, reached = reach_moments(known, goal), reach_moments(watched, goal)
        kept = watched[~(watched["micros"] > watched["user_uid"].map(reached))]
        state.update(tuple(kept[c].tolist() for c in WATCHED))
        moved = reached[reached != before.reindex(reached.index)]
        if len(moved):
            trials = new.drop_duplicates("user_uid").set_index("user_uid")[["create_time", "trial_end"]]
            yield trials.loc[moved.index].assign(micros=moved).reset_index()

    group = F.pmod(F.xxhash64("user_uid"), F.lit(USER_GROUPS)).alias("users")
    return counted.select(group, "user_uid", "create_time", "trial_end", "micros", "sum").groupBy("users").applyInPandasWithState(
        update, ALERTS, "user_uid array<long>, moments array<long>, seconds array<double>", "update", GroupStateTimeout.NoTimeout)


def alert_table() -> TotalsSpec:
    """One row per user, by the day on which the trial started."""
    columns = {"micros": F.min("micros"), "create_time": F.max("create_time"), "trial_end": F.max("trial_end")}
    return TotalsSpec(keys={"user_uid": F.col("user_uid"), "day": F.to_date("create_time")}, partial=columns, merge=columns)


def run_goal_alerts(spark: SparkSession, source: str, users: DataFrame, work_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Takes in all views that have arrived in ``source`` since the last call and returns the alerts.

    State, progress and alerts are kept in ``work_dir``. ``users`` must stay the same between calls.
    """
    sink, spec = f"{work_dir}/sink", alert_table()
    prepare_totals(spark, ALERTS, spec, sink)
    views = spark.readStream.schema(TABLE_SCHEMAS["video_views"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (goal_moments(views, users).writeStream.outputMode("update")
             .foreachBatch(lambda alerts, batch: apply_batch(alerts, batch, spec, f"{sink}/totals"))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    seconds = (F.col("micros") / 1_000_000).cast("decimal(18,6)")
    reached = F.col("create_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return read_totals(spark, sink).select("user_uid", reached.alias("reached_at"), (reached < F.col("trial_end")).alias("in_trial"))


def watch_goal_alert_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """When each trial user reached an hour of watching within 30 days, from the view feed."""
    work_dir = work_dir or new_run_dir(spark, "goal_alerts")
    # Stored with the stream's progress: it must not change between batches or restarts.
    cohort(spark, data_dir).write.mode("ignore").parquet(f"{work_dir}/users")
    return run_goal_alerts(spark, feed_glob(data_dir, "video_views"), spark.read.parquet(f"{work_dir}/users"), work_dir)


WATCH_GOAL_ALERT_STREAM_SQL = f"""
WITH {COHORT_SQL},
moments AS (
  SELECT user_uid, trial_end, view_date, sum(coalesce(sum, 0)) AS seconds
  FROM video_views JOIN cohort ON uid = user_uid
  WHERE view_date >= create_time AND view_date < create_time + INTERVAL 720 HOUR GROUP BY 1, 2, 3
),
running AS (
  SELECT *, round(sum(seconds) OVER (PARTITION BY user_uid ORDER BY view_date), 3) AS watched FROM moments
)
SELECT user_uid, min(view_date) AS reached_at, min(view_date) < any_value(trial_end) AS in_trial
FROM running WHERE watched >= {GOAL_SECONDS} GROUP BY user_uid"""
