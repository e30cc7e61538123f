import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from tables import sf_dir
from trialscope.models import classifiers as clf
from trialscope.plans import model_jobs as mj


@pytest.fixture(scope="module")
def inputs(spark):
    d = sf_dir("sf0.01")
    wide, features, cols, watch, vocab = mj.model_inputs(spark, d)
    pdf = wide.toPandas()
    return d, pdf, features, cols, watch


def split_frames(pdf, seg):
    s = pdf[pdf.segment == seg]
    return s[s.split == "train"], s[s.split == "test"]


def numpy_logistic(x, y, l2=1.0, iters=100):
    n, d = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(d + 1)
    reg = np.diag([0.0] + [l2] * d)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ theta))
        g = xb.T @ (p - y) + reg @ theta
        h = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def standardize(train, test, cols):
    mu = train[cols].mean()
    sd = train[cols].std(ddof=0)
    tr = train[cols].copy()
    te = test[cols].copy()
    for c in cols:
        if sd[c] > 0:
            tr[c] = (tr[c] - mu[c]) / sd[c]
            te[c] = (te[c] - mu[c]) / sd[c]
        else:
            tr[c] = 0.0
            te[c] = 0.0
    return tr.values, te.values


def test_logistic_matches_newton_optimum(spark, inputs):
    d, pdf, _, _, watch = inputs
    got = {r["user_uid"]: r for r in mj.logistic_classifier(spark, d).collect()}
    for seg in ("week", "month"):
        train, test = split_frames(pdf, seg)
        xtr, xte = standardize(train, test, watch)
        theta = numpy_logistic(xtr, train.success.values.astype(float))
        p = 1 / (1 + np.exp(-(theta[0] + xte @ theta[1:])))
        for uid, prob in zip(test.user_uid, p):
            assert abs(got[uid]["probability"] - prob) < 1e-4
            if abs(prob - 0.5) > 1e-4:
                assert got[uid]["prediction"] == int(prob >= 0.5)


def numpy_lasso(x, y, alpha, sweeps=20000):
    n, d = x.shape
    mx, my = x.mean(0), y.mean()
    xc, yc = x - mx, y - my
    w = np.zeros(d)
    g = xc.T @ xc / n
    c = xc.T @ yc / n
    for _ in range(sweeps):
        old = w.copy()
        for j in range(d):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / g[j, j]
        if np.abs(w - old).max() < 1e-14:
            break
    return w, my - mx @ w


def lasso_objective(x, y, w, b, alpha):
    return ((y - b - x @ w) ** 2).sum() / (2 * len(y)) + alpha * np.abs(w).sum()


def test_lasso_reaches_the_optimum(spark, inputs):
    d, pdf, features, _, watch = inputs
    names = {c: n for n, c in features.items()}
    got = {(r["segment"], r["term"]): r["value"] for r in mj.lasso_regression(spark, d).collect()}
    for seg in ("week", "month"):
        train, test = split_frames(pdf, seg)
        x, y = train[watch].values, train.success.values.astype(float)
        w, b = numpy_lasso(x, y, 0.1)
        gw = np.array([got[(seg, names[c])] for c in watch])
        gb = got[(seg, "intercept")]
        assert lasso_objective(x, y, gw, gb, 0.1) <= lasso_objective(x, y, w, b, 0.1) + 1e-9
        for a, e in zip(gw, w):
            assert a == pytest.approx(e, rel=1e-3, abs=1e-6)
        xt, yt = test[watch].values, test.success.values.astype(float)
        resid = ((yt - gb - xt @ gw) ** 2).sum()
        tss = ((yt - yt.mean()) ** 2).sum()
        assert got[(seg, "r2_holdout")] == pytest.approx(1 - resid / tss, rel=1e-6)


def test_gaussian_nb_matches_numpy(spark, inputs):
    d, pdf, _, _, watch = inputs
    got = {r["user_uid"]: r for r in mj.gaussian_nb_classifier(spark, d).collect()}
    for seg in ("week", "month"):
        train, test = split_frames(pdf, seg)
        x, y = train[watch].values, train.success.values
        eps = 1e-9 * x.var(axis=0).max()
        logp = []
        for cls in (0, 1):
            xc = x[y == cls]
            prior = len(xc) / len(x)
            mu, var = xc.mean(0), xc.var(0) + eps
            xt = test[watch].values
            ll = -0.5 * (np.log(2 * math.pi * var) + (xt - mu) ** 2 / var).sum(1)
            logp.append(np.log(prior) + ll)
        logp = np.array(logp)
        m = logp.max(0)
        p1 = np.exp(logp[1] - m) / np.exp(logp - m).sum(0)
        for uid, p in zip(test.user_uid, p1):
            assert got[uid]["probability"] == pytest.approx(p, abs=1e-6)


def test_knn_matches_brute_force(spark, inputs):
    d, pdf, _, _, watch = inputs
    got = {r["user_uid"]: r for r in mj.knn_classifier(spark, d).collect()}
    n_test = 0
    for seg in ("week", "month"):
        train, test = split_frames(pdf, seg)
        xtr = train[watch].values
        uids = train.user_uid.values
        ys = train.success.values
        for uid, xq in zip(test.user_uid, test[watch].values):
            d2 = ((xtr - xq) ** 2).sum(1)
            order = np.lexsort((uids, d2))[:5]
            votes = int(ys[order].sum())
            assert got[uid]["votes"] == votes
            assert got[uid]["prediction"] == int(votes >= 3)
            n_test += 1
    assert len(got) == n_test


def check_classifier_laws(rows):
    assert rows
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == int(r["probability"] >= 0.5)


@pytest.mark.parametrize("job", ["forest_classifier", "boosted_classifier", "mlp_classifier",
                                 "decision_tree_classifier"])
def test_classifier_laws_and_determinism(spark, job):
    d = sf_dir("sf0.001")
    first = sorted((r["user_uid"], r["probability"]) for r in getattr(mj, job)(spark, d).collect())
    rows = getattr(mj, job)(spark, d).collect()
    check_classifier_laws(rows)
    assert sorted((r["user_uid"], r["probability"]) for r in rows) == first


def test_tree_has_few_leaves(spark):
    rows = mj.decision_tree_classifier(spark, sf_dir("sf0.01"), max_depth=3).collect()
    for seg in ("week", "month"):
        assert len({r["probability"] for r in rows if r["segment"] == seg}) <= 8


def test_forest_stores_node_ids_and_keeps_its_trees(spark):
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.range(400, numPartitions=3).selectExpr(
        "double(id % 17) as a", "double(id % 23) as b", "int((id % 17) * (id % 23) % 5 > 2) as success"))
    forest = clf.estimator("forest", {"numTrees": 5, "maxDepth": 6}, 2, None)
    assert forest.getCacheNodeIds()
    walked = forest.copy().setCacheNodeIds(False).fit(rows)
    assert [t.toDebugString.split("\n", 1)[1] for t in forest.fit(rows).trees] == [
        t.toDebugString.split("\n", 1)[1] for t in walked.trees]


def test_forest_beats_chance_on_the_month_hold_out(spark):
    d = sf_dir("sf0.1")
    preds = mj.forest_classifier(spark, d, num_trees=50, max_depth=8)
    aucs = mj.auc_of(preds)
    assert aucs["month"] >= 0.6
    assert aucs["week"] >= 0.6
