"""Scoring jobs on a stand-in score: risk table, evaluation reports, tiers and run storage.

The stand-in score replaces a trained model so that the evaluation and
dashboard code can be checked exactly: w = watch seconds on elapsed trial days
1-3, churn_prob = 1800 / (w + 1800), probs = w / (w + 1800) = P(convert).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import evaluation as ev
from trialscope.operators.cohort import cancellation_features
from trialscope.plans.cohort_reports import EARLY_WATCH_SQL, early_watch, offer_name
from trialscope.plans.common import COHORT_SQL, cohort, table
from trialscope.session import new_run_dir
from trialscope.sources.stages import latest_run, write_run

# Half-saturation of the stand-in score: watch seconds at which P(convert) = 0.5.
STAND_IN_SCALE = 1800.0
RISK_THRESHOLD = 0.65


def stand_in_scores(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Cohort users with w, churn_prob, probs and predict (probs >= 0.5)."""
    c = cohort(spark, data_dir, extra=list(extra))
    w = early_watch(c, table(spark, data_dir, "video_views"))
    return (w.withColumn("churn_prob", F.lit(STAND_IN_SCALE) / (F.col("w") + STAND_IN_SCALE))
            .withColumn("probs", F.col("w") / (F.col("w") + STAND_IN_SCALE))
            .withColumn("predict", F.when(F.col("probs") >= 0.5, 1).otherwise(0)))


SCORES_SQL = """
scores AS (
  SELECT *, 1800.0 / (w + 1800.0) AS churn_prob, w / (w + 1800.0) AS probs,
    CASE WHEN w / (w + 1800.0) >= 0.5 THEN 1 ELSE 0 END AS predict
  FROM early
), seg AS (
  SELECT segment, success, probs, predict FROM scores
  UNION ALL SELECT 'all', success, probs, predict FROM scores
)"""


def risk_table(runs: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Dashboard rows: trial length name, channel, rounded churn probability and the
    Convert / Churn call on the unrounded probability."""
    return runs.select(
        "user_uid", offer_name().alias("trial_length"), F.col("sub_utm_channel").alias("channel"),
        F.bround("churn_prob", 2).alias("churn_prob_rounded"),
        ev.risk_status("churn_prob", threshold).alias("status"))


def churn_risk_table(spark: SparkSession, data_dir: str, runs_root: str | None = None
                     ) -> DataFrame:
    """Dashboard table from the newest scoring run."""
    runs_root = runs_root or new_run_dir(spark, "scoring_runs")
    s = stand_in_scores(spark, data_dir, extra=["sub_utm_channel"])
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    write_run(s.select("user_uid", "trial_length_days", "sub_utm_channel", "churn_prob"),
              runs_root, run_ts)
    return risk_table(latest_run(spark, runs_root))


CHURN_RISK_TABLE_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL}
SELECT user_uid, CASE trial_length_days WHEN 7 THEN 'One Week' ELSE 'One Month' END
    AS trial_length,
  sub_utm_channel AS channel, round_even(churn_prob, 2) AS churn_prob_rounded,
  CASE WHEN churn_prob < 0.65 THEN 'Convert' ELSE 'Churn' END AS status
FROM scores"""


def latest_prediction_run(spark: SparkSession, data_dir: str, runs_root: str | None = None
                          ) -> DataFrame:
    """Writes two scoring runs (a halved one before midnight, the plain one after) and
    reads back only the newest, chosen by timestamp."""
    runs_root = runs_root or new_run_dir(spark, "prediction_runs")
    s = stand_in_scores(spark, data_dir).select("user_uid", "churn_prob")
    write_run(s.withColumn("churn_prob", F.col("churn_prob") * 0.5), runs_root,
              dt.datetime(2023, 12, 31, 23, 0, 0))
    write_run(s, runs_root, dt.datetime(2024, 1, 1, 1, 0, 0))
    return latest_run(spark, runs_root).select("run_ts", "user_uid", "churn_prob")


LATEST_PREDICTION_RUN_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL}
SELECT TIMESTAMP '2024-01-01 01:00:00' AS run_ts, user_uid, churn_prob FROM scores"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and per-class precision, recall and F1 per segment."""
    return ev.classification_metrics(stand_in_scores(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL},
c AS (
  SELECT segment, count(*) FILTER (WHERE success = 1 AND predict = 1) AS tp1,
    count(*) FILTER (WHERE success = 0 AND predict = 1) AS fp1,
    count(*) FILTER (WHERE success = 1 AND predict = 0) AS fn1,
    count(*) FILTER (WHERE success = 0 AND predict = 0) AS tn1, count(*) AS n
  FROM seg GROUP BY 1
), l AS (
  SELECT segment, 1 AS label, tp1 AS tp, fp1 AS fp, fn1 AS fn, n, tp1 + tn1 AS correct FROM c
  UNION ALL SELECT segment, 0, tn1, fn1, fp1, n, tp1 + tn1 FROM c
), m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM l
)
SELECT segment, label, tp, fp, fn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END
    AS f1,
  tp + fn AS support, correct / n AS accuracy
FROM m"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the score per segment, one per distinct score plus the start point."""
    return ev.roc_curve(stand_in_scores(spark, data_dir))


ROC_SQL = """
tot AS (
  SELECT segment, count(*) FILTER (WHERE success = 1) AS p, count(*) FILTER (WHERE success = 0) AS n
  FROM seg GROUP BY 1
), pts AS (
  SELECT s.segment, t.threshold,
    (SELECT count(*) FROM seg x WHERE x.segment = s.segment AND x.success = 1
       AND x.probs >= t.threshold) AS cp,
    (SELECT count(*) FROM seg x WHERE x.segment = s.segment AND x.success = 0
       AND x.probs >= t.threshold) AS cn
  FROM (SELECT DISTINCT segment FROM seg) s,
       (SELECT DISTINCT segment, probs AS threshold FROM seg
        UNION SELECT DISTINCT segment, 2.0 FROM seg) t
  WHERE t.segment = s.segment
), curve AS (
  SELECT pts.segment, threshold, coalesce(cn / nullif(n, 0), 0) AS fpr,
    coalesce(cp / nullif(p, 0), 0) AS tpr
  FROM pts JOIN tot USING (segment)
)"""

ROC_CURVE_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL}, {ROC_SQL}
SELECT segment, threshold, fpr, tpr FROM curve"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the score per segment."""
    return ev.roc_auc(stand_in_scores(spark, data_dir))


ROC_AUC_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL},
tot AS (
  SELECT segment, count(*) FILTER (WHERE success = 1) AS positives,
    count(*) FILTER (WHERE success = 0) AS negatives FROM seg GROUP BY 1
), pairs AS (
  SELECT a.segment, sum(CASE WHEN a.probs > b.probs THEN 1.0 WHEN a.probs = b.probs THEN 0.5
                         ELSE 0 END) AS wins
  FROM seg a JOIN seg b ON a.segment = b.segment AND a.success = 1 AND b.success = 0
  GROUP BY 1
)
SELECT t.segment, t.positives, t.negatives,
  CASE WHEN t.positives > 0 AND t.negatives > 0 THEN p.wins / (t.positives * t.negatives) END
    AS auc
FROM tot t LEFT JOIN pairs p USING (segment)"""


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the score at cut-offs 0.05 to 1.00."""
    return ev.cutoff_sweep(stand_in_scores(spark, data_dir))


CUTOFF_SWEEP_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL},
k AS (SELECT round(i * 0.05, 2)::DOUBLE AS cutoff FROM range(1, 21) r(i)),
c AS (
  SELECT segment, cutoff, count(*) FILTER (WHERE success = 1) AS p,
    count(*) FILTER (WHERE success = 0) AS n,
    count(*) FILTER (WHERE success = 1 AND probs >= cutoff) AS tp,
    count(*) FILTER (WHERE success = 0 AND probs >= cutoff) AS fp
  FROM seg, k GROUP BY 1, 2
), m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(p, 0), 0) AS rc,
    coalesce((n - fp) / nullif(n, 0), 0) AS tnr FROM c
)
SELECT segment, cutoff, (tp + n - fp) / (p + n) AS accuracy, pr AS precision_1, rc AS recall_1,
  CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1_1, tnr,
  (rc + tnr) / 2 AS balanced
FROM m"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials and conversions per score rounded to two decimals."""
    return ev.calibration(stand_in_scores(spark, data_dir))


PROBABILITY_CALIBRATION_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL}
SELECT segment, round_even(probs, 2) AS bin, count(*) AS trials,
  count(*) FILTER (WHERE success = 1) AS conversions,
  count(*) FILTER (WHERE success = 1) / count(*) AS yes_share,
  1 - count(*) FILTER (WHERE success = 1) / count(*) AS no_share
FROM seg GROUP BY 1, 2"""


def intervention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and intervention group per cohort user from cancellation and probability."""
    s = cancellation_features(stand_in_scores(
        spark, data_dir, extra=["original_trial_end", "cancellation_time"]))
    return ev.intervention_tiers(s, offer_name()).select("user_uid", "status", "intervention")


INTERVENTION_TIERS_SQL = f"""WITH {COHORT_SQL}, {EARLY_WATCH_SQL}, {SCORES_SQL},
t AS (
  SELECT user_uid, CASE trial_length_days WHEN 7 THEN 'One Week' ELSE 'One Month' END AS l,
    CASE WHEN cancellation_time IS NOT NULL AND cancellation_time <= original_trial_end
         THEN 'cancel' WHEN probs < 0.25 THEN 'low' WHEN probs < 0.60 THEN 'medium'
         ELSE 'high' END AS tier
  FROM scores
)
SELECT user_uid,
  l || CASE tier WHEN 'cancel' THEN ' Trial - Immediate Cancel'
    WHEN 'low' THEN ' Trial - Low P1 Probability' WHEN 'medium' THEN ' Trial - Medium P1 Probability'
    ELSE ' Trial - High P1 Probability' END AS status,
  CASE tier WHEN 'low' THEN 'Low Probability P1: Dormant' WHEN 'medium' THEN 'Medium Probability P1'
    WHEN 'high' THEN 'High Probability P1: 60 Min Usage' END AS intervention
FROM t"""
