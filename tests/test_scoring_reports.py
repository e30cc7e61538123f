import pytest

from tables import assert_same_rows, sf_dir
from trialscope.plans import scoring_reports as sr

CASES = [
    (sr.churn_risk_table, sr.CHURN_RISK_TABLE_SQL),
    (sr.latest_prediction_run, sr.LATEST_PREDICTION_RUN_SQL),
    (sr.classification_metrics, sr.CLASSIFICATION_METRICS_SQL),
    (sr.roc_curve, sr.ROC_CURVE_SQL),
    (sr.roc_auc, sr.ROC_AUC_SQL),
    (sr.cutoff_sweep, sr.CUTOFF_SWEEP_SQL),
    (sr.probability_calibration, sr.PROBABILITY_CALIBRATION_SQL),
    (sr.intervention_tiers, sr.INTERVENTION_TIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d, rel=1e-9, abs_=1e-12)
