"""How good the conversion models are: by goal and settings, by calendar month, and part-way through a trial.

The boosted trees of a job are fitted together, so a job makes one set of passes over its rows,
however many folds, months or cut-offs it compares.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.models import classifiers as clf
from trialscope.models.boosting import BoostParams, fit_boosters, score_rows
from trialscope.models.feature_table import FLAG_EDGES, SECONDS_EDGES, bin_edges
from trialscope.operators import evaluation as ev
from trialscope.operators import features as fe
from trialscope.operators.encoding import vocabulary
from trialscope.operators.sampling import stratified_folds, train_test_split
from trialscope.plans.common import cohort, cohort_and_daily, table
from trialscope.plans.model_jobs import SEGMENT_NAMES, candidate_name, fixed_layout, grid_candidates, model_inputs
from trialscope.session import cut_lineage, new_run_dir
from trialscope.sources.stages import export_csv

#: Settings compared by default: the low end of the usual ranges, so that the search can run on every refresh.
FOREST_GRID = {"numTrees": [50], "maxDepth": [5, 7]}
BOOSTED_GRID = {"trees": [50], "depth": [5], "learning_rate": [0.1, 0.3], "l1": [0.1, 0.6]}
#: The trees of the backtest and of the predictions during a trial.
REVIEW_PARAMS = BoostParams(trees=30, depth=4, learning_rate=0.15, l1=0.1)
#: Days after which a running trial is judged.
DAYS_KNOWN = {"week": [1, 3, 7], "month": [1, 3, 7, 14, 30]}


def review(scored: DataFrame, key: str) -> DataFrame:
    """(key, test_users, conversions, precision, accuracy, auc) of (key, success, probability) rows.

    A score of one half or more predicts a conversion. Precision is 0 if nothing is predicted,
    auc null if an outcome is missing.
    """
    hit = F.col("probability") >= 0.5
    counts = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("test_users"), F.count_if(F.col("success") == 1).alias("conversions"),
        F.coalesce(F.avg(F.when(hit, F.col("success"))), F.lit(0.0)).alias("precision"),
        F.avg((hit == (F.col("success") == 1)).cast("double")).alias("accuracy"))
    auc = ev.roc_auc(scored.select(F.col(key).cast("string").alias("segment"), "success", F.col("probability").alias("probs")))
    auc = auc.select(F.col("segment").alias("_key"), "auc")
    return counts.join(auc, F.col(key).cast("string") == F.col("_key"), "left").drop("_key")


def _forest_scores(folded: DataFrame, columns: list[str], candidates: list[dict], folds: int, folder: str,
                   parallelism: int = 4) -> DataFrame:
    """(run, success, probability): each candidate's scores of each segment's folds, fitted on the other folds."""
    def run(job: tuple[str, int, int]) -> str:
        segment, number, fold = job
        rows = folded.where(F.col("segment") == segment)
        model = clf.fit_pipeline("forest", rows.where(F.col("fold") != fold), columns, candidates[number], weighted=True)
        path = f"{folder}/{segment}_{number}_{fold}"
        clf.score(model, rows.where(F.col("fold") == fold)).select(
            F.lit(f"{segment}|forest|{number}|{fold}").alias("run"), "success", "probability").write.parquet(path)
        return path

    jobs = [(segment, number, fold) for segment in SEGMENT_NAMES for number in range(len(candidates)) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        paths = list(pool.map(run, jobs))
    return folded.sparkSession.read.parquet(*paths)


def _boosted_scores(folded: DataFrame, edges: dict, candidates: list[dict], folds: int) -> DataFrame:
    """The same for boosted trees. Candidates that differ only in the number of trees share their fits."""
    fits: dict[tuple, dict[int, list[int]]] = {}
    for number, candidate in enumerate(candidates):
        others = tuple((k, v) for k, v in candidate.items() if k != "trees")
        fits.setdefault(others, {}).setdefault(candidate["trees"], []).append(number)
    models = [(segment, fold, others) for segment in SEGMENT_NAMES for fold in range(folds) for others in fits]
    of = [F.col("segment") == segment for segment, _, _ in models]
    boosters = fit_boosters(folded, edges, [BoostParams(trees=max(fits[others]), **dict(others)) for _, _, others in models],
                            [seg & (F.col("fold") != fold) for seg, (_, fold, _) in zip(of, models)])
    scored = score_rows(folded.select("segment", "fold", "success", *edges), edges, boosters,
                        [seg & (F.col("fold") == fold) for seg, (_, fold, _) in zip(of, models)],
                        [sorted(fits[others]) for _, _, others in models])
    names = [(m, trees, f"{segment}|boosted|{number}|{fold}") for m, (segment, fold, others) in enumerate(models)
             for trees, numbers in fits[others].items() for number in numbers]
    # One row per fit and candidate.
    runs = F.broadcast(folded.sparkSession.createDataFrame(names, "model int, trees int, run string"))
    return scored.join(runs, ["model", "trees"]).select("run", "success", "probability")


def model_tuning_by_metric(spark: SparkSession, data_dir: str, forest_grid: dict | None = None,
                           boosted_grid: dict | None = None, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Forests and boosted trees per segment, compared over stratified folds on precision and on AUC.

    The best candidate is marked for each goal. Every candidate's scores are also written as a
    table per model and segment. Folds with a single outcome have no AUC and do not count for it.
    """
    out_dir = out_dir or new_run_dir(spark, "model_tuning")
    grids = {"forest": grid_candidates(forest_grid or FOREST_GRID), "boosted": grid_candidates(boosted_grid or BOOSTED_GRID)}
    wide, features, columns, _, _ = model_inputs(spark, data_dir)
    folded = fixed_layout(stratified_folds(wide.where(F.col("split") == "train"), ["segment"], folds=folds))
    edges = bin_edges({n: c for n, c in features.items() if c in columns})
    scored = _forest_scores(folded, columns, grids["forest"], folds, f"{out_dir}/forest_scores").unionByName(
        _boosted_scores(folded, edges, grids["boosted"], folds))
    found: dict[tuple, list] = {}
    for row in review(cut_lineage(scored), "run").orderBy("run").collect():
        segment, model, number, _ = row.run.split("|")
        found.setdefault((segment, model, int(number)), []).append(row)
    rows = []
    for segment in SEGMENT_NAMES:
        for model, candidates in grids.items():
            part = []
            for metric in ("precision", "auc"):
                scores = [[r[metric] for r in found.get((segment, model, n), []) if r[metric] is not None] or [0.0]
                          for n in range(len(candidates))]
                means = [fmean(s) for s in scores]
                part += [(segment, model, candidate_name(c), metric, means[n], pstdev(scores[n]), n == means.index(max(means)))
                         for n, c in enumerate(candidates)]
            export_csv(spark.createDataFrame(part, TUNING_COLUMNS), f"{out_dir}/{model}_{segment}")
            rows += part
    return spark.createDataFrame(rows, TUNING_COLUMNS)


TUNING_COLUMNS = ("segment string, model string, candidate string, metric string, mean_score double, std_score double, "
                  "is_best boolean")


def channel_flags(rows: DataFrame, known: DataFrame) -> dict[str, Column]:
    """One flag per marketing channel of ``known``, by column name."""
    return {f"channel_{i}": F.coalesce((F.col("sub_utm_channel") == F.lit(value)).cast("double"), F.lit(0.0))
            for i, value in enumerate(vocabulary(known, "sub_utm_channel"))}


def monthly_backtest(spark: SparkSession, data_dir: str, params: BoostParams = REVIEW_PARAMS) -> DataFrame:
    """Replay of live use: each month's new trials, judged by a model of the trials finished before it.

    A month has a row if it has new trials and both outcomes were seen before.
    """
    users, daily = cohort_and_daily(spark, data_dir, extra=["sub_utm_channel"])
    flags = channel_flags(users, users)
    days = fe.calendar_day_wide(users, daily)
    rows = cut_lineage(users.join(days, "user_uid").select(
        "user_uid", "segment", "success", "trial_end", F.trunc(F.to_date("create_time"), "month").alias("month"),
        *[c for c in days.columns if c != "user_uid"], *[flag.alias(name) for name, flag in flags.items()]))
    edges = {c: SECONDS_EDGES for c in days.columns if c != "user_uid"} | {c: FLAG_EDGES for c in flags}
    # One row per segment and calendar month.
    months = [(r.segment, r.month) for r in rows.select("segment", "month").distinct().orderBy("segment", "month").collect()]
    finished = [(F.col("segment") == segment) & (F.col("trial_end") <= F.lit(dt.datetime.combine(month, dt.time())).cast("timestamp_ntz"))
                for segment, month in months]
    new = [(F.col("segment") == segment) & (F.col("month") == F.lit(month)) for segment, month in months]
    if not months:
        return spark.createDataFrame([], BACKTEST_COLUMNS)
    seen = rows.agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(finished)],
                    *[F.count_if(c & (F.col("success") == 1)).alias(f"p{i}") for i, c in enumerate(finished)]).first()
    kept = [i for i in range(len(months)) if 0 < seen[f"p{i}"] < seen[f"n{i}"]]
    if not kept:
        return spark.createDataFrame([], BACKTEST_COLUMNS)
    boosters = fit_boosters(rows, edges, [params] * len(kept), [finished[i] for i in kept])
    scored = cut_lineage(score_rows(rows, edges, boosters, [new[i] for i in kept]).select("model", "success", "probability"))
    names = spark.createDataFrame([(m, *months[i], seen[f"n{i}"]) for m, i in enumerate(kept)],
                                  "model int, segment string, month date, train_users long")
    return review(scored, "model").join(F.broadcast(names), "model").select(
        "segment", "month", "train_users", "test_users", "conversions", "auc", "accuracy")


BACKTEST_COLUMNS = ("segment string, month date, train_users long, test_users long, conversions long, auc double, "
                    "accuracy double")


def trial_snapshots(users: DataFrame, views: DataFrame, days_known: dict[str, list[int]]) -> DataFrame:
    """Each user once for every number of days known of their segment, with what was watched until then.

    ``watched`` and ``views`` are totals so far, ``day_0`` to ``day_<n>`` the seconds watched
    in each 24 hours of the trial. The views are read and summed once for all snapshots.
    """
    cuts = sorted({days for those in days_known.values() for days in those})
    daily = fe.watch_by_trial_day(users, views, first=0, last=cuts[-1] - 1)
    so_far = lambda measure, days: F.sum(F.when(F.col("day") < days, F.col(measure)))
    per_user = daily.groupBy("user_uid").agg(
        *[F.sum(F.when(F.col("day") == day, F.col("watch_seconds"))).alias(f"day_{day}") for day in range(cuts[-1])],
        *[so_far("watch_seconds", days).alias(f"_watched_{days}") for days in cuts],
        *[so_far("views", days).cast("double").alias(f"_views_{days}") for days in cuts])
    stored = cut_lineage(users.join(per_user, "user_uid", "left"))
    snapshots = None
    for segment, those in days_known.items():
        for days in those:
            until = [F.coalesce(F.col(f"day_{day}") if day < days else F.lit(0.0), F.lit(0.0)).alias(f"day_{day}")
                     for day in range(cuts[-1])]
            part = stored.where(F.col("segment") == segment).select(
                *users.columns, F.lit(days).alias("days_known"), F.coalesce(f"_watched_{days}", F.lit(0.0)).alias("watched"),
                F.coalesce(f"_views_{days}", F.lit(0.0)).alias("views"), *until)
            snapshots = part if snapshots is None else snapshots.unionByName(part)
    return snapshots


def mid_trial_prediction(spark: SparkSession, data_dir: str, params: BoostParams = REVIEW_PARAMS) -> DataFrame:
    """How well conversions can be told part-way through a trial, to choose when to intervene."""
    users = train_test_split(cohort(spark, data_dir, extra=["sub_utm_channel"]))
    flags = channel_flags(users, users.where(F.col("split") == "train"))
    snapshots = trial_snapshots(users, table(spark, data_dir, "video_views"), DAYS_KNOWN)
    rows = cut_lineage(snapshots.withColumns(flags) if flags else snapshots)
    edges = {c: SECONDS_EDGES for c in rows.columns if c.startswith("day_") or c in ("watched", "views")} | {c: FLAG_EDGES for c in flags}
    cases = [(segment, days) for segment, those in DAYS_KNOWN.items() for days in those]
    of = [(F.col("segment") == segment) & (F.col("days_known") == days) for segment, days in cases]
    boosters = fit_boosters(rows, edges, [params] * len(cases), [case & (F.col("split") == "train") for case in of])
    scored = cut_lineage(score_rows(rows.where(F.col("split") == "test"), edges, boosters, of).select(
        "model", "success", "probability"))
    names = spark.createDataFrame([(m, *case) for m, case in enumerate(cases)], "model int, segment string, days_known int")
    return names.join(review(scored, "model"), "model", "left").select(
        "segment", "days_known", F.coalesce("test_users", F.lit(0)).alias("test_users"),
        F.coalesce("conversions", F.lit(0)).alias("conversions"), "auc", "accuracy")
