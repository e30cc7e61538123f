"""The main batch job: raw tables to the per-user model feature table, and the stage
hand-off it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.models.feature_table import build_feature_table, to_long
from trialscope.operators.encoding import KEPT_COUNTRIES
from trialscope.plans.common import COHORT_SQL, table
from trialscope.session import new_run_dir
from trialscope.sources.stages import read_json, read_stage, write_json, write_stage


def build_and_write_features(spark: SparkSession, data_dir: str, out_dir: str,
                             vocab: dict | None = None):
    """Builds the cleaned and the final feature tables from the raw tables under
    ``data_dir`` and writes them to ``out_dir`` (overwriting), with the ordered feature
    list and vocabularies. Returns (wide table read back, features, vocab)."""
    vocab = vocab or {}
    cleaned, wide, features, vocab = build_feature_table(
        table(spark, data_dir, "starts"), table(spark, data_dir, "video_views"),
        table(spark, data_dir, "classes"), table(spark, data_dir, "subs_meta"),
        channels=vocab.get("channels"), subcategories=vocab.get("subcategories"))
    write_stage(cleaned, f"{out_dir}/cleaned")
    write_stage(wide, f"{out_dir}/features")
    write_json(spark, {"features": list(features.items()), **vocab}, f"{out_dir}/meta")
    cleaned.unpersist()
    meta = read_json(spark, f"{out_dir}/meta")
    return read_stage(spark, f"{out_dir}/features"), dict(meta["features"]), vocab


def trial_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Per-user model features in long form (user_uid, success, feature, value), after
    writing the cleaned table, the wide feature table and its vocabularies."""
    out_dir = out_dir or new_run_dir(spark, "trial_feature_table")
    wide, features, _ = build_and_write_features(spark, data_dir, out_dir)
    return to_long(wide, features)


def stage_handoff_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Writes the feature rows to a stage folder (overwriting earlier content) and returns
    them read back by path: the same rows, names and types; rerunning over the same
    folder replaces the rows instead of adding to them."""
    out_dir = out_dir or new_run_dir(spark, "stage_handoff")
    rows = trial_feature_table(spark, data_dir, f"{out_dir}/features")
    stage = f"{out_dir}/stage"
    write_stage(rows, stage)
    return read_stage(spark, stage)


FEATURE_TABLE_SQL = f"""WITH {COHORT_SQL},
wd AS (
  SELECT c.user_uid,
    floor(date_diff('microsecond', c.create_time, v.view_date) / 86400000000)::INTEGER AS day,
    coalesce(sum(v.sum), 0) AS w, coalesce(sum(v.video_duration), 0) AS l
  FROM video_views v JOIN cohort c ON v.uid = c.user_uid GROUP BY 1, 2
), wd30 AS (SELECT * FROM wd WHERE day BETWEEN 1 AND 30),
kept AS (SELECT * FROM cohort WHERE user_uid IN (SELECT user_uid FROM wd30)),
chan AS (SELECT DISTINCT sub_utm_channel AS ch FROM kept WHERE sub_utm_channel IS NOT NULL),
subs AS (SELECT DISTINCT subcategory AS s FROM classes WHERE subcategory IS NOT NULL),
edge AS (
  SELECT k.user_uid, k.success, d.d,
    coalesce((SELECT sum(w) FROM wd30 WHERE wd30.user_uid = k.user_uid AND wd30.day =
      CASE WHEN d.d > 0 THEN d.d ELSE k.trial_length_days + d.d END), 0) AS w,
    coalesce((SELECT sum(l) FROM wd30 WHERE wd30.user_uid = k.user_uid AND wd30.day =
      CASE WHEN d.d > 0 THEN d.d ELSE k.trial_length_days + d.d END), 0) AS l
  FROM kept k CROSS JOIN (VALUES (1), (2), (3), (-3), (-2), (-1)) d(d)
), sw AS (
  SELECT v.uid, c.subcategory, coalesce(sum(v.sum), 0) AS w
  FROM video_views v JOIN classes c ON v.class_id = c.class_id
  WHERE c.subcategory IS NOT NULL AND v.uid IN (SELECT user_uid FROM kept) GROUP BY 1, 2
), tot AS (SELECT uid, sum(w) AS t FROM sw GROUP BY 1),
share AS (SELECT sw.uid, sw.subcategory, coalesce(sw.w / nullif(t.t, 0), 0) AS share
          FROM sw JOIN tot t USING (uid)),
meta AS (SELECT user_uid, max(signup_country_name) AS country FROM subs_meta GROUP BY 1)
SELECT user_uid, success, 'trial_length_days' AS feature, trial_length_days::DOUBLE AS value
FROM kept
UNION ALL SELECT k.user_uid, k.success, 'channel=' || ch,
  CASE WHEN k.sub_utm_channel = ch THEN 1.0 ELSE 0.0 END FROM kept k, chan
UNION ALL SELECT user_uid, success, 'watch_day_' || d, w FROM edge
UNION ALL SELECT user_uid, success, 'length_day_' || d, l FROM edge
UNION ALL SELECT k.user_uid, k.success, 'share=' || subs.s, coalesce(sh.share, 0)
  FROM kept k CROSS JOIN subs LEFT JOIN share sh ON sh.uid = k.user_uid AND sh.subcategory = subs.s
UNION ALL SELECT k.user_uid, k.success, 'country=' || c.n,
  CASE WHEN m.country = c.n THEN 1.0 ELSE 0.0 END
  FROM kept k LEFT JOIN meta m USING (user_uid)
  CROSS JOIN (VALUES {', '.join(f"('{n}')" for n in KEPT_COUNTRIES)}) c(n)"""

TRIAL_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL
STAGE_HANDOFF_ROUNDTRIP_SQL = FEATURE_TABLE_SQL
