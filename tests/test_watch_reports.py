import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import watch_reports as wr

CASES = [
    (wr.watch_by_trial_day, wr.WATCH_BY_TRIAL_DAY_SQL),
    (wr.calendar_day_matrix, wr.CALENDAR_DAY_MATRIX_SQL),
    (wr.cumulative_watch, wr.CUMULATIVE_WATCH_SQL),
    (wr.early_late_watch_means, wr.EARLY_LATE_WATCH_MEANS_SQL),
    (wr.view_completion, wr.VIEW_COMPLETION_SQL),
    (wr.lesson_completion, wr.LESSON_COMPLETION_SQL),
    (wr.class_breadth, wr.CLASS_BREADTH_SQL),
    (wr.category_class_matrix, wr.CATEGORY_CLASS_MATRIX_SQL),
    (wr.preferred_subcategory, wr.PREFERRED_SUBCATEGORY_SQL),
    (wr.first_class_watched, wr.FIRST_CLASS_WATCHED_SQL),
    (wr.subcategory_watch_share, wr.SUBCATEGORY_WATCH_SHARE_SQL),
    (wr.class_engagement_profile, wr.CLASS_ENGAGEMENT_PROFILE_SQL),
    (wr.outcome_group_profile, wr.OUTCOME_GROUP_PROFILE_SQL),
    (wr.daily_watch_curve, wr.DAILY_WATCH_CURVE_SQL),
    (wr.watch_bucket_conversion, wr.WATCH_BUCKET_CONVERSION_SQL),
    (wr.bucket_rate_correlation, wr.BUCKET_RATE_CORRELATION_SQL),
    (wr.watch_range_flags, wr.WATCH_RANGE_FLAGS_SQL),
    (wr.feature_scaling, wr.FEATURE_SCALING_SQL),
    (wr.watch_histogram, wr.WATCH_HISTOGRAM_SQL),
    (wr.view_column_profile, wr.VIEW_COLUMN_PROFILE_SQL),
    (wr.duplicate_key_report, wr.DUPLICATE_KEY_REPORT_SQL),
    (wr.conversion_rate_by_group, wr.CONVERSION_RATE_BY_GROUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def test_approx_quantiles_rank_guarantee(spark):
    d = sf_dir("sf0.01")
    got = wr.approx_watch_quantiles(spark, d).collect()
    from trialscope.plans.common import cohort
    x = wr.cumulative_watch(spark, d).where("horizon = 31").join(
        cohort(spark, d).select("user_uid", "success"), "user_uid").toPandas()
    for r in got:
        vals = x[x.success == r["success"]].watch_seconds
        n = len(vals)
        assert r["users"] == n
        below = (vals < r["value"]).sum()
        at_or_below = (vals <= r["value"]).sum()
        assert below < (r["p"] + 0.01) * n
        assert at_or_below >= (r["p"] - 0.01) * n
