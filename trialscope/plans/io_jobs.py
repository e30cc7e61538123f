"""Validated scans: the start reader by its column spec and the view reader over all
view files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.sources.readers import read_shards, read_table, table_path
from trialscope.sources.specs import STARTS_SPEC, VIEWS_SPEC


def starts_validated_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts by the declared spec: declared columns cast at read time, rows with a null
    integer field dropped, the spec's filters ANDed; no de-duplication."""
    return read_table(spark, table_path(data_dir, "starts"), STARTS_SPEC)


STARTS_VALIDATED_READ_SQL = """
SELECT id, user_uid, create_time, is_active, plan_length, is_team, is_scholarship,
  trial_length_days, is_direct_to_paid, had_trial, was_upgraded, is_refunded,
  first_payment_time, sub_utm_channel
FROM starts
WHERE id IS NOT NULL AND user_uid IS NOT NULL AND plan_length IS NOT NULL
  AND trial_length_days IS NOT NULL AND plan_length = 12 AND NOT is_team AND NOT is_scholarship
  AND NOT is_direct_to_paid AND NOT was_upgraded AND had_trial AND trial_length_days IN (7, 31)"""


def view_scan_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view file as one table by the declared spec; rows with a null user or class
    id dropped, all other rows (repeats included) kept."""
    return read_shards(spark, f"{data_dir.rstrip('/')}/video_views*", VIEWS_SPEC)


VIEW_SCAN_VALIDATED_SQL = """
SELECT uid, class_id, video_duration, view_date, sum FROM video_views
WHERE uid IS NOT NULL AND class_id IS NOT NULL"""
