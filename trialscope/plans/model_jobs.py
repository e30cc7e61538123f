"""Model jobs: per-segment classifiers, tuning, cross-validation, training with saved
models, scoring runs and the cancellation rule plus model."""

from __future__ import annotations

import datetime as dt
import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.models import classifiers as clf
from trialscope.models.boosting import BoostParams, fit_boosters, score_rows
from trialscope.models.feature_table import align, bin_edges, build_feature_table, watch_table
from trialscope.models.store import append_metrics, load_segment_model, save_segment_model
from trialscope.operators import evaluation as ev
from trialscope.operators import features as fe
from trialscope.operators.cohort import SEGMENTS, drop_contradictory
from trialscope.operators.sampling import stratified_folds, train_test_split
from trialscope.functions.columns import md5_prefix
from trialscope.plans.common import cohort, table
from trialscope.plans.engagement_reports import activities, engagement_table
from trialscope.session import cut_lineage, new_run_dir
from trialscope.sources.stages import export_csv, latest_run, write_run

SEGMENT_NAMES = list(SEGMENTS.values())
# Forest grid searched by default: the corners of the lower range, so that it can run on
# every refresh; pass more values (trees to 250, ...) for a complete search.
DEFAULT_GRID = {"numTrees": [50, 100], "maxDepth": [5, 7]}
# The project's forest: the default model, its report and its importances.
FOREST = {"numTrees": 150, "maxDepth": 13}
# Partitions of a training table: so many, and one more for each so many rows. Forests shuffle sums of every
# node from every partition, and nodes grow with the rows, so partitions are few and large.
LEAST_PARTITIONS, ROWS_PER_PARTITION = 8, 500_000
SEARCH_COLUMNS = "segment string, candidate string, mean_score double, std_score double, is_best boolean"
ENGAGEMENT_FEATURES = ["comment_count", "comment_score", "discussion_count", "discussion_score",
                       "follow_count", "project_count", "project_upvotes", "review_count",
                       "review_rating_mean", "is_cancel_during_trial"]
DAY_FEATURES = [f"day_{d}" for d in range(1, 32)]


def fixed_layout(rows: DataFrame) -> DataFrame:
    """Stores ``rows`` in an order that depends on the users alone.

    MLlib samples rows by partition, so fits repeat whatever the session's shuffle partitions are.
    """
    stored = cut_lineage(rows)
    partitions = LEAST_PARTITIONS + stored.count() // ROWS_PER_PARTITION
    return cut_lineage(stored.repartition(partitions, "user_uid").sortWithinPartitions("user_uid"))


def model_inputs(spark: SparkSession, data_dir: str, vocab: dict | None = None):
    """(wide table with split, features, model columns, watch columns, vocab)."""
    vocab = vocab or {}
    _, wide, features, vocab = build_feature_table(
        table(spark, data_dir, "starts"), table(spark, data_dir, "video_views"),
        table(spark, data_dir, "classes"), table(spark, data_dir, "subs_meta"),
        channels=vocab.get("channels"), subcategories=vocab.get("subcategories"))
    # Cut the lineage before iterative fitting: tasks then ship a short plan, and a
    # lost executor recomputes from the checkpoint instead of from the raw tables.
    wide = fixed_layout(train_test_split(wide))
    cols = [c for n, c in features.items() if n != "trial_length_days"]
    watch = [c for n, c in features.items() if n.startswith(("watch_day_", "length_day_"))]
    return wide, features, cols, watch, vocab


def watch_inputs(spark: SparkSession, data_dir: str):
    """(users with their edge-day watch measures and split, features), for models that use no others."""
    rows, features = watch_table(table(spark, data_dir, "starts"), table(spark, data_dir, "video_views"))
    return fixed_layout(train_test_split(rows)), features


def parts(wide: DataFrame, segment: str):
    seg = wide.where(F.col("segment") == segment)
    return seg.where(F.col("split") == "train"), seg.where(F.col("split") == "test")


def side_by_side(fn) -> list:
    """``fn`` of every segment. The segments are fitted at the same time, so one fills the cores that another leaves idle."""
    with ThreadPoolExecutor(max_workers=len(SEGMENT_NAMES)) as pool:
        return list(pool.map(fn, SEGMENT_NAMES))


def per_segment(wide: DataFrame, fn) -> DataFrame:
    scored = side_by_side(lambda seg: fn(seg, *parts(wide, seg)))
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out


def classifier_job(spark: SparkSession, data_dir: str, kind: str, params: dict | None = None,
                   weighted: bool = False, watch_only: bool = False) -> DataFrame:
    if watch_only:
        wide, features = watch_inputs(spark, data_dir)
        use = list(features.values())
    else:
        wide, _, use, _, _ = model_inputs(spark, data_dir)
    return per_segment(wide, lambda seg, tr, te: clf.fit_and_score(kind, tr, te, use, params,
                                                                   weighted)).select(
        "user_uid", "segment", "success", "prediction", "probability")


def forest_classifier(spark: SparkSession, data_dir: str, num_trees: int = FOREST["numTrees"],
                      max_depth: int = FOREST["maxDepth"]) -> DataFrame:
    """Class-weighted random forest per segment, scored on the hold-out users."""
    return classifier_job(spark, data_dir, "forest",
                          {"numTrees": num_trees, "maxDepth": max_depth}, weighted=True)


def boosted_scores(wide: DataFrame, features: dict, params: BoostParams) -> DataFrame:
    """Hold-out users scored by boosted trees of their segment; both segments are fitted together."""
    edges = bin_edges({n: c for n, c in features.items() if n != "trial_length_days"})
    of = [F.col("segment") == seg for seg in SEGMENT_NAMES]
    boosters = fit_boosters(wide, edges, [params] * len(of), [seg & (F.col("split") == "train") for seg in of])
    scored = score_rows(wide.where(F.col("split") == "test"), edges, boosters, of)
    return scored.select("user_uid", "segment", "success", (F.col("probability") >= 0.5).cast("int").alias("prediction"),
                         "probability")


def boosted_classifier(spark: SparkSession, data_dir: str, rounds: int = 20, depth: int = 4,
                       learning_rate: float = 0.2, l1: float = 0.1) -> DataFrame:
    """Gradient-boosted trees per segment with penalised leaves, scored on the hold-out users."""
    wide, features, _, _, _ = model_inputs(spark, data_dir)
    return boosted_scores(wide, features, BoostParams(rounds, depth, learning_rate, l1))


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on standardised early and late trial-day watch."""
    return classifier_job(spark, data_dir, "logistic", watch_only=True)


def gaussian_nb_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the early and late trial-day watch measures."""
    return classifier_job(spark, data_dir, "gaussian_nb", watch_only=True)


def mlp_classifier(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """One hidden layer of 100 units on min-max-scaled features."""
    return classifier_job(spark, data_dir, "mlp", {"maxIter": max_iter})


def tree_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort users with engagement counts and scores (null as 0), the cancellation flag and
    the calendar-day watch matrix, with their hold-out split."""
    c = cohort(spark, data_dir, extra=["original_trial_end", "cancellation_time"])
    eng = engagement_table(c, activities(spark, data_dir))
    daily = fe.calendar_daily(c, table(spark, data_dir, "video_views"))
    matrix = fe.calendar_day_wide(c, daily)
    rows = eng.join(matrix, "user_uid", "left").select(
        "user_uid", "segment", "success",
        *[F.coalesce(F.col(x), F.lit(0)).cast("double").alias(x) for x in ENGAGEMENT_FEATURES],
        *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in DAY_FEATURES])
    return fixed_layout(train_test_split(rows))


def decision_tree_classifier(spark: SparkSession, data_dir: str, max_depth: int | None = 5,
                             min_leaf: int | None = 10) -> DataFrame:
    """Shallow decision tree per segment on engagement and calendar-day watch."""
    rows = tree_inputs(spark, data_dir)
    params = {"maxDepth": max_depth, "minInstancesPerNode": min_leaf or 1}
    return per_segment(rows, lambda seg, tr, te: clf.fit_and_score(
        "tree", tr, te, ENGAGEMENT_FEATURES + DAY_FEATURES, params)).select(
        "user_uid", "segment", "success", "prediction", "probability")


def lasso_regression(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """L1 linear regression of the label on the twelve watch measures per segment, with
    its hold-out R squared."""
    wide, features = watch_inputs(spark, data_dir)
    watch, names = list(features.values()), {c: n for n, c in features.items()}
    rows = []
    for seg in SEGMENT_NAMES:
        train, test = parts(wide, seg)
        w, b = clf.fit_lasso(train, watch, alpha)
        for col, coef in zip(watch, w.tolist()):
            rows.append((seg, names[col], float(coef)))
        rows.append((seg, "intercept", float(b)))
        rows.append((seg, "r2_holdout", clf.r_squared(test, watch, w, b)))
    return spark.createDataFrame(rows, "segment string, term string, value double")


def feature_importance_ranking(spark: SparkSession, data_dir: str,
                               params: dict | None = None) -> DataFrame:
    """Impurity importances of the segment forests, ranked, with feature names."""
    wide, features, cols, _, _ = model_inputs(spark, data_dir)
    names = {c: n for n, c in features.items()}
    models = side_by_side(lambda seg: clf.fit_pipeline("forest", parts(wide, seg)[0], cols, params or FOREST, weighted=True))
    rows = []
    for seg, model in zip(SEGMENT_NAMES, models):
        imp = model.stages[-1].featureImportances.toArray().tolist()
        ranked = sorted(zip(cols, imp), key=lambda t: (-t[1], names[t[0]]))
        for r, (c, v) in enumerate(ranked, start=1):
            rows.append((seg, names[c], float(v), r))
    return spark.createDataFrame(rows, "segment string, feature string, importance double, "
                                       "rank int")


def auc_of(scored: DataFrame, key: str = "segment") -> dict:
    """AUC per value of ``key`` from (key, success, probability) rows."""
    res = ev.roc_auc(scored.select(F.col(key).alias("segment"), "success",
                                   F.col("probability").alias("probs")))
    return {r["segment"]: r["auc"] for r in res.collect() if r["segment"] != "all"}


def cross_validation_report(spark: SparkSession, data_dir: str, params: dict | None = None,
                            folds: int = 5) -> DataFrame:
    """Training fit and k-fold (md5 mod k) cross-validated AUC of the forest per segment."""
    wide, _, cols, _, _ = model_inputs(spark, data_dir)
    params = params or FOREST
    rows = []
    for seg in SEGMENT_NAMES:
        train, _ = parts(wide, seg)
        train = train.withColumn("fold", F.pmod(md5_prefix("user_uid"), F.lit(folds)))
        model = clf.fit_pipeline("forest", train, cols, params, weighted=True)
        fitted = cut_lineage(clf.score(model, train))
        acc = fitted.agg(F.avg((F.col("prediction") == F.col("success")).cast("double"))
                         ).collect()[0][0]
        train_auc = auc_of(fitted).get(seg)

        def fold_scores(k, train=train):
            m = clf.fit_pipeline("forest", train.where(F.col("fold") != k), cols, params,
                                 weighted=True)
            return clf.score(m, train.where(F.col("fold") == k)).withColumn(
                "segment", F.lit(f"fold{k}"))

        with ThreadPoolExecutor(max_workers=min(folds, 4)) as pool:
            scored = list(pool.map(fold_scores, range(folds)))
        allf = scored[0]
        for s in scored[1:]:
            allf = allf.unionByName(s)
        aucs = [v for v in auc_of(cut_lineage(allf)).values() if v is not None]
        mean = sum(aucs) / len(aucs) if aucs else None
        std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
        rows.append((seg, acc, train_auc, mean, std, min(aucs) if aucs else None,
                     max(aucs) if aucs else None))
    return spark.createDataFrame(rows, "segment string, train_accuracy double, train_auc double, "
                                       "cv_auc_mean double, cv_auc_std double, "
                                       "cv_auc_min double, cv_auc_max double")


def grid_candidates(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def candidate_name(params: dict) -> str:
    return ",".join(f"{k}={v}" for k, v in params.items())


def precision_one(scored: DataFrame) -> float:
    r = scored.agg(F.count_if(F.col("prediction") == 1).alias("p"),
                   F.count_if((F.col("prediction") == 1) & (F.col("success") == 1)).alias("tp")
                   ).collect()[0]
    return r["tp"] / r["p"] if r["p"] else 0.0


def search_segment(train: DataFrame, cols: list[str], grid: dict, folds: int = 5,
                   parallelism: int = 4) -> list[tuple]:
    """(candidate, mean_score, std_score) of every grid candidate: class-1 precision over
    stratified folds of the training rows, weighted fits."""
    folded = fixed_layout(stratified_folds(train, [], folds=folds))
    cands = grid_candidates(grid)
    jobs = [(i, k) for i in range(len(cands)) for k in range(folds)]

    def run(job):
        i, k = job
        m = clf.fit_pipeline("forest", folded.where(F.col("fold") != k), cols, cands[i],
                             weighted=True)
        return i, precision_one(clf.score(m, folded.where(F.col("fold") == k)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    out = []
    for i, cand in enumerate(cands):
        s = [v for j, v in results if j == i]
        mean = sum(s) / len(s)
        std = (sum((x - mean) ** 2 for x in s) / len(s)) ** 0.5
        out.append((candidate_name(cand), mean, std))
    return out


def search_rows(spark: SparkSession, wide: DataFrame, cols: list[str], grid: dict) -> DataFrame:
    rows = []
    for seg in SEGMENT_NAMES:
        train, _ = parts(wide, seg)
        res = search_segment(train, cols, grid)
        best = max(range(len(res)), key=lambda i: (res[i][1], -i))
        rows += [(seg, name, mean, std, i == best) for i, (name, mean, std) in enumerate(res)]
    return spark.createDataFrame(rows, SEARCH_COLUMNS)


def hyperparameter_search(spark: SparkSession, data_dir: str, grid: dict | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Stratified five-fold grid search of forest parameters per segment on class-1
    precision; every candidate's scores are also written as a results table."""
    out_dir = out_dir or new_run_dir(spark, "hyperparameter_search")
    wide, _, cols, _, _ = model_inputs(spark, data_dir)
    rows = search_rows(spark, wide, cols, grid or DEFAULT_GRID)
    export_csv(rows, f"{out_dir}/candidates")
    return rows


def summarize_search(rows: DataFrame) -> DataFrame:
    """Mean score and candidate count for each value of each tuned parameter."""
    pairs = rows.select("segment", "mean_score",
                        F.explode(F.split("candidate", ",")).alias("_kv"))
    kv = pairs.select("segment", "mean_score",
                      F.split_part("_kv", F.lit("="), F.lit(1)).alias("parameter"),
                      F.split_part("_kv", F.lit("="), F.lit(2)).alias("value"))
    return kv.groupBy("segment", "parameter", "value").agg(
        F.count(F.lit(1)).alias("candidates"), F.avg("mean_score").alias("mean_score"))


def tuning_summary(spark: SparkSession, data_dir: str, grid: dict | None = None,
                   results_dir: str | None = None) -> DataFrame:
    """Mean cross-validation score per value of each tuned hyperparameter.

    Reads the results of an earlier search in ``results_dir``, or searches first.
    """
    if results_dir is None:
        results_dir = new_run_dir(spark, "hyperparameter_search")
        hyperparameter_search(spark, data_dir, grid, results_dir)
    return summarize_search(spark.read.csv(f"{results_dir}/candidates", SEARCH_COLUMNS, header=True))


def train_segments(spark: SparkSession, data_dir: str, model_dir: str, grid: dict | None = None,
                   segments=None) -> DataFrame:
    """Per segment: tune on training users, refit the best with class weights (standard
    scaling inside the pipeline), evaluate on the hold-out and save the model, its
    feature list and vocabularies; appends to the metrics log."""
    wide, features, cols, _, vocab = model_inputs(spark, data_dir)
    grid = grid or DEFAULT_GRID
    model_features = {n: c for n, c in features.items() if n != "trial_length_days"}
    metric_rows = []
    search = []
    for seg in segments or SEGMENT_NAMES:
        train, test = parts(wide, seg)
        res = search_segment(train, cols, grid)
        search += [(seg, name, mean, std) for name, mean, std in res]
        best_i = max(range(len(res)), key=lambda i: (res[i][1], -i))
        best = grid_candidates(grid)[best_i]
        model = clf.fit_pipeline("forest", train, cols, best, weighted=True, scale="standard")
        scored = clf.score(model, test).withColumnRenamed("prediction", "predict").checkpoint(
            eager=True)
        m = ev.classification_metrics(scored.withColumn("segment", F.lit(seg))).where(
            F.col("segment") == seg).collect()
        n_test = scored.count()
        for r in m:
            metric_rows.append((seg, int(r["label"]), r["precision"], r["recall"], r["f1"],
                                r["accuracy"], n_test))
        save_segment_model(spark, model, model_features, vocab, f"{model_dir}/{seg}")
        append_metrics(spark, f"{model_dir}/metrics_log", seg, "forest", best,
                       {f"{k}_{r['label']}": r[k] for r in m
                        for k in ("precision", "recall", "f1")} | {"accuracy": m[0]["accuracy"]})
    export_csv(spark.createDataFrame(search, "segment string, candidate string, "
                                             "mean_score double, std_score double"),
               f"{model_dir}/tuning_results")
    return spark.createDataFrame(metric_rows, "segment string, label int, precision double, "
                                              "recall double, f1 double, accuracy double, "
                                              "n_test long")


def segment_model_training(spark: SparkSession, data_dir: str, grid: dict | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Train, tune, evaluate and save one conversion forest per segment."""
    model_dir = model_dir or new_run_dir(spark, "segment_models")
    return train_segments(spark, data_dir, model_dir, grid)


def score_users(spark: SparkSession, wide: DataFrame, model_dir: str) -> DataFrame:
    """Sends each user to its segment's saved model: prediction and churn_prob = P(class 0)."""
    out = None
    for seg in SEGMENT_NAMES:
        model, feats, _ = load_segment_model(spark, f"{model_dir}/{seg}")
        rows = align(wide.where(F.col("segment") == seg), feats)
        scored = model.transform(rows).withColumn("p1", clf.prob_one())
        part = scored.select("user_uid", "segment", (1.0 - F.col("p1")).alias("churn_prob"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("prediction", F.when(F.col("churn_prob") >= 0.5, 0).otherwise(1))


def new_trial_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      runs_root: str | None = None, run_ts=None) -> DataFrame:
    """Scores the trial users of ``data_dir`` with saved segment models (trained first when
    ``model_dir`` is not given) and stores the run under its run timestamp."""
    if model_dir is None:
        model_dir = new_run_dir(spark, "segment_models")
        train_segments(spark, data_dir, model_dir)
    runs_root = runs_root or new_run_dir(spark, "scoring_runs")
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    _, _, vocab = load_segment_model(spark, f"{model_dir}/{SEGMENT_NAMES[0]}")
    wide, _, _, _, _ = model_inputs(spark, data_dir, vocab)
    write_run(score_users(spark, wide, model_dir), runs_root, run_ts)
    return latest_run(spark, runs_root).select("run_ts", "user_uid", "segment", "prediction",
                                               "churn_prob")


def model_save_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      params: dict | None = None) -> DataFrame:
    """Tuned month forest saved with its feature list, reloaded in a new session; both copies
    score the month hold-out users."""
    model_dir = model_dir or new_run_dir(spark, "saved_month_model")
    wide, features, cols, _, vocab = model_inputs(spark, data_dir)
    train, test = parts(wide, "month")
    if params is None:
        scores = [score for _, score, _ in search_segment(train, cols, DEFAULT_GRID)]
        params = grid_candidates(DEFAULT_GRID)[scores.index(max(scores))]
    model = clf.fit_pipeline("forest", train, cols, params, weighted=True, scale="standard")
    model_features = {n: c for n, c in features.items() if n != "trial_length_days"}
    save_segment_model(spark, model, model_features, vocab, f"{model_dir}/month")
    scored = cut_lineage(clf.score(model, test))
    append_metrics(spark, f"{model_dir}/metrics_log", "month", "forest", params,
                   {"precision": precision_one(scored), "auc": auc_of(scored).get("month")})
    before = scored.select("user_uid", F.col("probability").alias("prob_before"))
    other = spark.newSession()
    loaded, feats, _ = load_segment_model(other, f"{model_dir}/month")
    after = clf.score(loaded, align(test, feats)).select(
        "user_uid", F.col("probability").alias("prob_after"))
    return before.join(after, "user_uid")


def cancel_rule_plus_model(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Cancelled users get 0; the others get their segment's decision tree, trained on users
    who did not cancel; every group is scored on the same hold-out users."""
    rows = drop_contradictory(tree_inputs(spark, data_dir))
    names = {"week": "weekly", "month": "monthly"}
    out = None
    for seg in SEGMENT_NAMES:
        seg_rows = rows.where(F.col("segment") == seg)
        test = seg_rows.where(F.col("split") == "test")
        train = seg_rows.where((F.col("split") == "train") & (F.col("is_cancel_during_trial") == 0))
        model = clf.fit_pipeline("tree", train, ENGAGEMENT_FEATURES + DAY_FEATURES,
                                 {"maxDepth": max_depth, "minInstancesPerNode": 10})
        elig = clf.score(model, test.where(F.col("is_cancel_during_trial") == 0)).select(
            "user_uid", "success", F.col("prediction").alias("predict"),
            F.col("probability").alias("probs"), F.lit(f"{names[seg]}-eligible").alias("group"))
        canc = test.where(F.col("is_cancel_during_trial") == 1).select(
            "user_uid", "success", F.lit(0).alias("predict"), F.lit(0.0).alias("probs"),
            F.lit(f"{names[seg]}-cancel").alias("group"))
        part = elig.unionByName(canc)
        out = part if out is None else out.unionByName(part)
    return out


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy and AUC of every classifier family on the same hold-out users."""
    from trialscope.models.neighbors import knn_votes
    wide, features, cols, watch, _ = model_inputs(spark, data_dir)
    # The tree learns from all its training users, but is compared on the shared hold-out.
    trees = tree_inputs(spark, data_dir)
    shared = wide.where(F.col("split") == "test").select("user_uid")
    trees = trees.where(F.col("split") == "train").unionByName(
        trees.where(F.col("split") == "test").join(shared, "user_uid", "left_semi"))
    specs = {
        "forest": ("forest", cols, FOREST, True, wide),
        "logistic": ("logistic", watch, {}, False, wide),
        "tree": ("tree", ENGAGEMENT_FEATURES + DAY_FEATURES,
                 {"maxDepth": 5, "minInstancesPerNode": 10}, False, trees),
        "gaussian_nb": ("gaussian_nb", watch, {}, False, wide),
        "mlp": ("mlp", cols, {}, False, wide),
    }
    scored = [boosted_scores(wide, features, BoostParams(20, 4, 0.2, 0.1)).withColumn("model", F.lit("boosted"))]
    for name, (kind, use, params, weighted, data) in specs.items():
        part = per_segment(data, lambda seg, tr, te: clf.fit_and_score(
            kind, tr, te, use, params, weighted))
        scored.append(part.select("user_uid", "segment", "success", "prediction",
                                  "probability", F.lit(name).alias("model")))
    knn = knn_votes(wide, watch).select(
        "user_uid", "segment", "success", "prediction",
        (F.col("votes") / 5.0).alias("probability"), F.lit("knn").alias("model"))
    allp = scored[0]
    for s in scored[1:] + [knn]:
        allp = allp.unionByName(s)
    # Score every model once; the accuracy and AUC passes then read the stored scores.
    allp = cut_lineage(allp.withColumn("key", F.concat_ws("|", "segment", "model")))
    acc = allp.groupBy("segment", "model", "key").agg(
        F.count(F.lit(1)).alias("test_users"),
        F.avg((F.col("prediction") == F.col("success")).cast("double")).alias("accuracy"))
    auc = ev.roc_auc(allp.select(F.col("key").alias("segment"), "success",
                                 F.col("probability").alias("probs"))).select(
        F.col("segment").alias("key"), "auc")
    return acc.join(auc, "key", "left").select("segment", "model", "test_users", "accuracy",
                                               "auc")


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact five-nearest-neighbour vote on the twelve watch measures, per segment."""
    from trialscope.models.neighbors import knn_votes
    wide, features = watch_inputs(spark, data_dir)
    return knn_votes(wide, list(features.values()), k)
