import datetime as dt
import json
import os
import tempfile

from tables import sf_dir
from trialscope.models.feature_table import watch_table
from trialscope.plans import model_jobs as mj
from trialscope.plans import model_reviews as mr
from trialscope.plans.common import table


def copy_tables(spark, starts, views):
    """A data folder with changed starts and views."""
    folder = tempfile.mkdtemp(prefix="changed-")
    starts.write.parquet(f"{folder}/starts.parquet")
    views.write.parquet(f"{folder}/video_views.parquet")
    return folder


def test_tuning_marks_the_best_candidate_for_each_goal(spark):
    out = tempfile.mkdtemp(prefix="tuning-")
    grids = {"numTrees": [3, 5], "maxDepth": [2]}, {"trees": [2, 4], "depth": [2], "l1": [0.1, 0.6]}
    rows = mr.model_tuning_by_metric(spark, sf_dir("sf0.01"), *grids, out_dir=out).collect()
    assert len(rows) == 2 * 2 * (2 + 4) and len({r[:4] for r in rows}) == len(rows)
    for segment in ("week", "month"):
        for model in ("forest", "boosted"):
            assert spark.read.csv(f"{out}/{model}_{segment}", header=True).count() == (4 if model == "forest" else 8)
            for metric in ("precision", "auc"):
                part = [r for r in rows if (r.segment, r.model, r.metric) == (segment, model, metric)]
                scores = [r.mean_score for r in part]
                assert [r.is_best for r in part] == [i == scores.index(max(scores)) for i in range(len(part))]
                assert all(0 <= r.mean_score <= 1 and 0 <= r.std_score <= 1 for r in part)
    assert [r.candidate for r in rows if r[:2] == ("week", "boosted")][:4] == [
        "trees=2,depth=2,l1=0.1", "trees=2,depth=2,l1=0.6", "trees=4,depth=2,l1=0.1", "trees=4,depth=2,l1=0.6"]
    assert max(r.mean_score for r in rows if r.metric == "auc") > 0.6


def test_cancelled_users_take_no_part_in_training(spark, monkeypatch):
    trained = []
    fit = mj.clf.fit_pipeline
    monkeypatch.setattr(mj.clf, "fit_pipeline", lambda kind, train, *args, **kw: (trained.append(train), fit(kind, train, *args, **kw))[1])
    assert mj.cancel_rule_plus_model(spark, sf_dir("sf0.01")).where("group like '%-cancel'").count() > 0
    assert len(trained) == 2 and all(t.where("is_cancel_during_trial <> 0").count() == 0 < t.count() for t in trained)


def test_saved_model_logs_its_scores(spark):
    out = tempfile.mkdtemp(prefix="saved-")
    mj.model_save_reload(spark, sf_dir("sf0.01"), out, {"numTrees": 5, "maxDepth": 3}).collect()
    log = spark.read.parquet(os.path.join(out, "metrics_log")).collect()
    assert [set(json.loads(r.scores)) for r in log] == [{"precision", "auc"}]


def test_watch_table_equals_the_feature_table(spark):
    d = sf_dir("sf0.01")
    wide, _, _, watch, _ = mj.model_inputs(spark, d)
    alone, features = watch_table(table(spark, d, "starts"), table(spark, d, "video_views"))
    assert list(features.values()) == watch
    columns = ["user_uid", "success", "segment", *watch]
    rounded = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.select(columns).collect())
    assert rounded(alone) == rounded(wide)


def test_boosted_trees_tell_converters_apart(spark):
    auc = mj.auc_of(mj.boosted_classifier(spark, sf_dir("sf0.1"), rounds=8))
    assert auc["month"] > 0.6 and auc["week"] > 0.6
