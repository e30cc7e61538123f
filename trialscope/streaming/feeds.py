"""Streaming jobs over the view and visit feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import new_run_dir
from trialscope.sources.readers import table_path
from trialscope.sources.specs import TABLE_SCHEMAS
from trialscope.streaming.upsert import TotalsSpec, read_totals, run_totals_stream


def view_totals() -> TotalsSpec:
    """Per viewer and calendar day: views, watch seconds and the latest view."""
    return TotalsSpec(
        keys={"uid": F.col("uid"), "day": F.to_date("view_date")},
        partial={"views": F.count(F.lit(1)),
                 "watch_seconds": F.coalesce(F.sum("sum"), F.lit(0.0)),
                 "last_view": F.max("view_date")},
        merge={"views": F.sum("views"), "watch_seconds": F.sum("watch_seconds"),
               "last_view": F.max("last_view")},
        where=F.col("uid").isNotNull() & F.col("view_date").isNotNull())


def visit_totals() -> TotalsSpec:
    """Per calendar day and platform (exactly as stored): visits and signups."""
    return TotalsSpec(
        keys={"day": F.to_date("visit_date"), "platform": F.col("platform")},
        partial={"visits": F.count(F.lit(1)),
                 "signups": F.coalesce(F.sum("has_signup"), F.lit(0)).cast("long")},
        merge={"visits": F.sum("visits"), "signups": F.sum("signups")},
        where=F.col("visit_date").isNotNull() & F.col("platform").isNotNull())


def feed_glob(data_dir: str, name: str) -> str:
    """Glob of a feed's files: the table file itself or every file of its folder."""
    return table_path(data_dir, name) + "*"


def stream_totals(spark: SparkSession, source: str, schema: str, spec: TotalsSpec,
                  work_dir: str) -> DataFrame:
    """Runs the feed to the end and returns the totals table; an empty feed gives no rows."""
    run_totals_stream(spark, source, schema, spec, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    return read_totals(spark, f"{work_dir}/sink")


def view_stream_daily_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None
                             ) -> DataFrame:
    """Running per-viewer daily watch totals from the view feed."""
    work_dir = work_dir or new_run_dir(spark, "view_stream")
    out = stream_totals(spark, feed_glob(data_dir, "video_views"),
                        TABLE_SCHEMAS["video_views"], view_totals(), work_dir)
    return out.select("uid", "day", F.col("views").cast("long"), "watch_seconds", "last_view")


def visit_stream_daily_signups(spark: SparkSession, data_dir: str, work_dir: str | None = None
                               ) -> DataFrame:
    """Daily visits and signups per platform from the visit feed."""
    work_dir = work_dir or new_run_dir(spark, "visit_stream")
    out = stream_totals(spark, feed_glob(data_dir, "visits"), TABLE_SCHEMAS["visits"],
                        visit_totals(), work_dir)
    return out.select("day", "platform", F.col("visits").cast("long"),
                      F.col("signups").cast("long"))


VIEW_STREAM_DAILY_TOTALS_SQL = """
SELECT uid, view_date::DATE AS day, count(*) AS views, coalesce(sum(sum), 0) AS watch_seconds,
  max(view_date) AS last_view
FROM video_views WHERE uid IS NOT NULL AND view_date IS NOT NULL GROUP BY 1, 2"""

VISIT_STREAM_DAILY_SIGNUPS_SQL = """
SELECT visit_date::DATE AS day, platform, count(*) AS visits,
  coalesce(sum(has_signup), 0)::BIGINT AS signups
FROM visits WHERE visit_date IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2"""
