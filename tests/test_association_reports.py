import numpy as np
import pytest
from pyspark.sql import functions as F

from tables import assert_same_rows, sf_dir
from trialscope.models.sparse import feature_vocabulary, fit_l1_logistic
from trialscope.plans import association_reports as ar


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_related_classes_match_reference_sql(spark, scale):
    assert_same_rows(ar.related_classes(spark, sf_dir(scale)), ar.RELATED_CLASSES_SQL, sf_dir(scale), abs_=2e-6)


def _least_loss(x, y, penalty, steps=20000):
    """Proximal gradient descent with momentum, in one process."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    rate = 4 * len(x) / np.linalg.norm(x1, 2) ** 2
    w = ahead = np.zeros(x1.shape[1])
    for k in range(steps):
        new = ahead - rate * x1.T @ (1 / (1 + np.exp(-x1 @ ahead)) - y) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        ahead, w = new + k / (k + 3) * (new - w), new
    return _loss(x, y, w[:-1], w[-1], penalty)


def _loss(x, y, w, b, penalty):
    z = x @ w + b
    return np.mean(np.logaddexp(0, z) - y * z) + penalty * np.abs(w).sum()


def test_drivers_reach_the_least_loss(spark):
    d = sf_dir("sf0.001")
    got = ar.conversion_drivers(spark, d, penalties=(0.003, 0.03)).collect()
    users = [r for r in ar.driver_items(spark, d).collect() if r.split == "train" and r.segment == "month"]
    y = np.array([r.success for r in users], dtype=float)
    for penalty in (0.003, 0.03):
        rows = {r.feature: r for r in got if r.segment == "month" and r.penalty == penalty}
        assert set(rows) == {i for r in users for i in r["items"]}
        names = sorted(rows)
        x = np.array([[n in r["items"] for n in names] for r in users], dtype=float)
        assert x.sum(0).tolist() == [rows[n].users for n in names]
        w, best = np.array([rows[n].weight for n in names]), _least_loss(x, y, penalty)
        least = min(_loss(x, y, w, b, penalty) for b in np.linspace(-4, 2, 6001))  # the intercept is not in the report
        assert least <= best * 1.001
    assert all(r.holdout_auc is None for r in got if r.segment == "month")  # its hold-out users share one outcome
    assert all(0 <= r.holdout_auc <= 1 for r in got if r.segment == "week")


def test_fifty_thousand_features_train_a_model(spark):
    rows = spark.range(100_000).select(
        (F.col("id") % 2).cast("int").alias("success"),
        F.array(F.concat(F.lit("channel="), F.col("id") % 50_000), F.concat(F.lit("side="), F.col("id") % 2)).alias("items"))
    vocabulary = feature_vocabulary(rows)
    assert len(vocabulary.vocabulary) == 50_002
    weights = fit_l1_logistic(vocabulary.transform(rows), 0.01).coefficients.toArray()
    assert {vocabulary.vocabulary[i] for i in np.flatnonzero(np.abs(weights) > 1e-3)} <= {"side=0", "side=1"}
    assert np.abs(weights).max() > 1
