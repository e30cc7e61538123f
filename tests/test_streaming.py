import datetime as dt
import os
import tempfile

from tables import assert_same_rows, sf_dir
from trialscope.sources.specs import TABLE_SCHEMAS
from trialscope.streaming import feeds
from trialscope.streaming.upsert import read_totals, run_totals_stream


def test_view_stream_equals_batch_aggregate(spark):
    d = sf_dir("sf0.01")
    out = feeds.view_stream_daily_totals(spark, d, tempfile.mkdtemp(prefix="vs-"))
    assert_same_rows(out, feeds.VIEW_STREAM_DAILY_TOTALS_SQL, d)


def test_visit_stream_equals_batch_aggregate(spark):
    d = sf_dir("odd")
    out = feeds.visit_stream_daily_signups(spark, d, tempfile.mkdtemp(prefix="vi-"))
    assert_same_rows(out, feeds.VISIT_STREAM_DAILY_SIGNUPS_SQL, d)


def test_late_repeated_rows_and_restart_count_once(spark):
    # Made-up view rows arriving in three files; the last file brings a row weeks late
    # for an old day and an exact repeat of an earlier row.
    root = tempfile.mkdtemp(prefix="feed-")
    src = os.path.join(root, "src")
    t = dt.datetime
    files = [
        [(1, 10, 100, False, 600.0, t(2023, 1, 1, 10), 30.0),
         (1, 10, 101, False, 600.0, t(2023, 1, 1, 11), None)],
        [(2, 11, 100, None, 300.0, t(2023, 1, 2, 9), 5.0)],
        [(1, 10, 100, False, 600.0, t(2023, 1, 1, 10), 30.0),
         (1, 12, 102, True, 60.0, t(2023, 1, 1, 23, 59), 60.0)],
    ]
    schema = TABLE_SCHEMAS["video_views"]
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(src, f"part{i}"))
        run_totals_stream(spark, os.path.join(src, "*"), schema, feeds.view_totals(), sink, ckpt)
    run_totals_stream(spark, os.path.join(src, "*"), schema, feeds.view_totals(), sink, ckpt)
    got = {(r["uid"], str(r["day"])): (r["views"], r["watch_seconds"], r["last_view"])
           for r in read_totals(spark, sink).collect()}
    assert got[(1, "2023-01-01")] == (4, 120.0, t(2023, 1, 1, 23, 59))
    assert got[(2, "2023-01-02")] == (1, 5.0, t(2023, 1, 2, 9))
    assert len(got) == 2


def test_empty_feed_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    spark.createDataFrame([], TABLE_SCHEMAS["visits"]).write.parquet(os.path.join(root, "visits.parquet"))
    out = feeds.visit_stream_daily_signups(spark, root, os.path.join(root, "work"))
    assert out.columns == ["day", "platform", "visits", "signups"] and out.count() == 0
