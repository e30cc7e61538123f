import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import timeseries_reports as tr

CASES = [
    (tr.daily_conversion_trends, tr.DAILY_CONVERSION_TRENDS_SQL),
    (tr.rolling_conversion_rate, tr.ROLLING_CONVERSION_RATE_SQL),
    (tr.conversion_seasonal_decomposition, tr.CONVERSION_SEASONAL_DECOMPOSITION_SQL),
    (tr.visit_signup_trends, tr.VISIT_SIGNUP_TRENDS_SQL),
    (tr.platform_signup_moving_mean, tr.PLATFORM_SIGNUP_MOVING_MEAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d, rel=1e-6, abs_=1e-7)
