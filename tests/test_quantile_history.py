import tempfile
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tables import duck, sf_dir
from trialscope.streaming import quantile_history as qh


def check_against_all_views(rows, con):
    """Every value must be one of the window's, at a rank within a hundredth of the asked one."""
    values = {}
    for measure, day, value in con.sql("""
            SELECT measure, day, value FROM (
              SELECT 'watch_seconds' AS measure, view_date::DATE AS day, sum AS value FROM video_views
              UNION ALL SELECT 'completion', view_date::DATE, CASE WHEN video_duration <> 0 THEN sum / video_duration END FROM video_views)
            WHERE value IS NOT NULL AND isfinite(value) AND day IS NOT NULL""").fetchall():
        values.setdefault((measure, day), []).append(value)
    assert len(rows) == len(values) * 15 == len({r[:4] for r in rows})
    windows = {}
    for r in rows:
        key = r[:3]
        if key not in windows:
            windows[key] = sorted(v for back in range(r.window_days) for v in values.get((r.measure, r.day - timedelta(days=back)), ()))
        window = windows[key]
        below, upto = bisect_left(window, r.value), bisect_right(window, r.value)
        assert r.views == len(window) and below < upto
        assert below < (r.p + 0.01) * len(window) and upto >= (r.p - 0.01) * len(window)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_keep_the_stated_error(spark, scale):
    d = sf_dir(scale)
    check_against_all_views(qh.watch_quantile_history(spark, d).collect(), duck(d))


def test_late_views_only_extend_the_summaries(spark):
    d, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="quantiles-")
    views = spark.read.parquet(f"{d}/video_views.parquet")
    for part in range(3):
        views.where(f"pmod(hash(*), 3) = {part}").write.parquet(f"{root}/src/{part}")
        summaries = qh.update_summaries(spark, f"{root}/src/*", root)
    check_against_all_views(qh.trailing_quantiles(summaries).collect(), duck(d))
