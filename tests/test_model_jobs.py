import os
import tempfile
from threading import Barrier

import pytest

from tables import sf_dir
from trialscope.plans import model_jobs as mj

SMALL_GRID = {"numTrees": [5, 10], "maxDepth": [2, 3]}


def test_segments_are_fitted_at_the_same_time(spark):
    both = Barrier(2, timeout=20)
    rows = spark.createDataFrame([(1, "week", "train"), (2, "month", "train"), (3, "month", "test")],
                                 "user_uid long, segment string, split string")

    def fit(segment, train, test):
        both.wait()
        return test

    assert [r["user_uid"] for r in mj.per_segment(rows, fit).collect()] == [3]


def test_training_tables_get_few_partitions(spark):
    rows = spark.range(150_000).withColumnRenamed("id", "user_uid")
    stored = mj.fixed_layout(rows)
    assert stored.rdd.getNumPartitions() == 8 and stored.count() == 150_000


def test_search_and_summary(spark):
    d = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="search-")
    rows = mj.hyperparameter_search(spark, d, SMALL_GRID, out_dir=out)
    got = rows.collect()
    assert len(got) == 8
    for seg in ("week", "month"):
        seg_rows = [r for r in got if r["segment"] == seg]
        assert [r["candidate"] for r in seg_rows] == [
            "numTrees=5,maxDepth=2", "numTrees=5,maxDepth=3", "numTrees=10,maxDepth=2",
            "numTrees=10,maxDepth=3"]
        assert sum(r["is_best"] for r in seg_rows) == 1
        best = max(range(4), key=lambda i: (seg_rows[i]["mean_score"], -i))
        assert seg_rows[best]["is_best"]
        assert all(0 <= r["mean_score"] <= 1 and r["std_score"] >= 0 for r in seg_rows)
    assert os.path.isdir(os.path.join(out, "candidates"))
    summary = mj.summarize_search(rows).collect()
    for r in summary:
        vals = [x["mean_score"] for x in got if x["segment"] == r["segment"]
                and f"{r['parameter']}={r['value']}" in x["candidate"].split(",")]
        assert r["candidates"] == len(vals) == 2
        assert r["mean_score"] == pytest.approx(sum(vals) / len(vals))


def test_cross_validation_and_importances(spark):
    d = sf_dir("sf0.001")
    for r in mj.cross_validation_report(spark, d, {"numTrees": 5, "maxDepth": 3}).collect():
        vals = [r["cv_auc_min"], r["cv_auc_mean"], r["cv_auc_max"]]
        if None not in vals:
            assert vals[0] <= vals[1] <= vals[2]
            assert all(0 <= v <= 1 for v in vals) and r["cv_auc_std"] >= 0
    imp = mj.feature_importance_ranking(spark, d, {"numTrees": 5, "maxDepth": 3}).collect()
    for seg in ("week", "month"):
        seg_rows = [r for r in imp if r["segment"] == seg]
        assert sum(r["importance"] for r in seg_rows) == pytest.approx(1.0)
        assert all(r["importance"] >= 0 for r in seg_rows)
        names = [r["feature"] for r in seg_rows]
        assert len(names) == len(set(names))
        assert "user_uid" not in names and "success" not in names
        assert sorted(r["rank"] for r in seg_rows) == list(range(1, len(seg_rows) + 1))


def test_training_scoring_and_reload(spark):
    d = sf_dir("sf0.001")
    models = tempfile.mkdtemp(prefix="models-")
    metrics = mj.train_segments(spark, d, models, SMALL_GRID).collect()
    assert len(metrics) == 4
    for r in metrics:
        for k in ("precision", "recall", "f1", "accuracy"):
            assert 0 <= r[k] <= 1
    assert spark.read.parquet(os.path.join(models, "metrics_log")).count() == 2
    runs = tempfile.mkdtemp(prefix="runs-")
    import datetime as dt
    first = mj.new_trial_scoring(spark, d, models, runs, dt.datetime(2024, 1, 1)).collect()
    again = mj.new_trial_scoring(spark, d, models, runs, dt.datetime(2024, 1, 2)).collect()
    assert {(r["user_uid"], r["churn_prob"]) for r in first} == {
        (r["user_uid"], r["churn_prob"]) for r in again}
    for r in first:
        assert 0 <= r["churn_prob"] <= 1
        assert (r["prediction"] == 0) == (r["churn_prob"] >= 0.5)
        assert r["segment"] in ("week", "month")
    rows = mj.model_save_reload(spark, d, tempfile.mkdtemp(prefix="saved-"),
                                {"numTrees": 5, "maxDepth": 3}).collect()
    assert rows and all(r["prob_before"] == r["prob_after"] for r in rows)


def test_cancel_rule_and_comparison(spark):
    d = sf_dir("sf0.001")
    rows = mj.cancel_rule_plus_model(spark, d).collect()
    for r in rows:
        assert 0 <= r["probs"] <= 1
        assert r["predict"] == int(r["probs"] >= 0.5)
        if r["group"].endswith("-cancel"):
            assert r["predict"] == 0 and r["probs"] == 0
    comp = mj.model_comparison(spark, d).collect()
    assert {r["model"] for r in comp} == {"forest", "boosted", "logistic", "tree",
                                          "gaussian_nb", "knn", "mlp"}
    for seg in ("week", "month"):
        assert len({r["test_users"] for r in comp if r["segment"] == seg}) == 1
    for r in comp:
        assert 0 <= r["accuracy"] <= 1
        assert r["auc"] is None or 0 <= r["auc"] <= 1
