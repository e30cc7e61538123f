import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import conversion_reports as vr

CASES = [
    (vr.class_conversion_lift, vr.CLASS_CONVERSION_LIFT_SQL),
    (vr.surrogate_goal_report, vr.SURROGATE_GOAL_REPORT_SQL),
    (vr.weekly_cohort_retention, vr.WEEKLY_COHORT_RETENTION_SQL),
    (vr.conversion_label_audit, vr.CONVERSION_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)
