"""What goes together: classes watched by the same users, and what goes with conversion when all else is equal."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import watch_bucket
from trialscope.models.sparse import feature_vocabulary, fit_l1_logistic, linear_scores
from trialscope.operators.evaluation import roc_auc
from trialscope.operators.sampling import train_test_split
from trialscope.plans.cohort_reports import early_watch
from trialscope.plans.common import COHORT_SQL, cohort, table
from trialscope.plans.conversion_reports import watched_classes
from trialscope.plans.model_jobs import ROWS_PER_PARTITION, SEGMENT_NAMES
from trialscope.session import cut_lineage

RELATED = 10
PENALTIES = (0.001, 0.003, 0.01, 0.03)


def related_classes(spark: SparkSession, data_dir: str, related: int = RELATED) -> DataFrame:
    """For each class, those most clearly watched by the same trial users, by log-likelihood ratio.

    Pairs form within a user's own classes and are counted before the shuffle.
    """
    known = table(spark, data_dir, "classes").select("class_id").distinct()
    watched = cut_lineage(watched_classes(cohort(spark, data_dir), table(spark, data_dir, "video_views")).join(
        known, "class_id", "left_semi"))
    users = watched.select("user_uid").distinct().count()
    viewers = watched.groupBy("class_id").agg(F.count(F.lit(1)).alias("viewers"))
    first = watched.select("user_uid", F.col("class_id").alias("a"))
    second = watched.select("user_uid", F.col("class_id").alias("b"))
    pairs = first.join(second, "user_uid").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    for name in ("a", "b"):
        pairs = pairs.join(viewers.select(F.col("class_id").alias(name), F.col("viewers").alias(f"n_{name}")), name)
    n, both, n_a, n_b = F.lit(users), F.col("common"), F.col("n_a"), F.col("n_b")

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / n
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)
    score = 2 * (cell(both, n_a, n_b) + cell(n_a - both, n_a, n - n_b) + cell(n_b - both, n - n_a, n_b)
                 + cell(n - n_a - n_b + both, n - n_a, n - n_b))
    # The scored pair serves both of its classes, so its score is the same in both directions.
    scored = pairs.where(both * n > n_a * n_b).select("a", "b", "common", F.round(score, 6).alias("score"))
    sides = F.array(F.struct(F.col("a").alias("class_id"), F.col("b").alias("related_id")),
                    F.struct(F.col("b").alias("class_id"), F.col("a").alias("related_id")))
    best_first = Window.partitionBy("class_id").orderBy(F.desc("score"), "related_id")
    return scored.select(F.inline(sides), "common", "score").withColumn("rank", F.row_number().over(best_first)).where(
        F.col("rank") <= related).select("class_id", "rank", "related_id", "common", "score")


RELATED_CLASSES_SQL = f"""WITH {COHORT_SQL},
watched AS (
  SELECT DISTINCT c.user_uid, v.class_id FROM video_views v JOIN cohort c ON v.uid = c.user_uid
  WHERE v.sum > 0 AND v.view_date >= c.create_time AND v.view_date < c.trial_end
    AND v.class_id IN (SELECT class_id FROM classes)),
viewers AS (SELECT class_id, count(*)::DOUBLE AS n FROM watched GROUP BY 1),
pairs AS (
  SELECT x.class_id, y.class_id AS related_id, count(*) AS common, any_value(p.n) AS p, any_value(q.n) AS q,
    (SELECT count(DISTINCT user_uid) FROM watched)::DOUBLE AS n
  FROM watched x JOIN watched y ON x.user_uid = y.user_uid AND x.class_id <> y.class_id
  JOIN viewers p ON p.class_id = x.class_id JOIN viewers q ON q.class_id = y.class_id GROUP BY 1, 2),
cells AS (
  SELECT class_id, related_id, common, unnest([common, p - common, q - common, n - p - q + common]) AS o,
    unnest([p * q / n, p * (n - q) / n, (n - p) * q / n, (n - p) * (n - q) / n]) AS e
  FROM pairs WHERE common * n > p * q),
scores AS (
  SELECT class_id, related_id, any_value(common) AS common,
    round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 6) AS score FROM cells GROUP BY 1, 2)
SELECT class_id, row_number() OVER (PARTITION BY class_id ORDER BY score DESC, related_id)::INTEGER AS rank,
  related_id, common, score FROM scores QUALIFY rank <= 10"""


def driver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_uid, segment, success, split, items): classes watched, channel, referrer and early watching, as texts."""
    trials = cut_lineage(cohort(spark, data_dir, extra=["sub_utm_channel", "referral_source"]))
    views = table(spark, data_dir, "video_views")
    classes = watched_classes(trials, views).groupBy("user_uid").agg(
        F.collect_list(F.concat(F.lit("class="), "class_id")).alias("_classes"))
    single = F.array(F.concat(F.lit("channel="), "sub_utm_channel"), F.concat(F.lit("referrer="), "referral_source"),
                     F.concat(F.lit("watch="), watch_bucket("w")))
    items = F.concat(F.array_compact(single), F.coalesce("_classes", F.array().cast("array<string>")))
    users = early_watch(trials, views).join(classes, "user_uid", "left")
    return train_test_split(users.select("user_uid", "segment", "success", items.alias("items")))


def conversion_drivers(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Weight of every class, referrer, channel and level of watching in a logistic model of conversion.

    An L1 penalty leaves weight only where the data speak for it: the higher, the fewer. Each
    segment and penalty has its model, with its AUC on the hold-out users. A segment whose
    training users all have one outcome has no rows.
    """
    users = cut_lineage(driver_items(spark, data_dir))
    # Every step of a fit is a job of its own, so small tables are kept in few partitions.
    users = users.coalesce(1 + users.count() // ROWS_PER_PARTITION)
    train = users.where("split = 'train'")
    mixed = {r.segment for r in train.groupBy("segment").agg(F.countDistinct("success").alias("n")).where("n = 2").collect()}
    counts = train.select("segment", F.explode("items").alias("feature")).groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("users"))
    weights, scores = [], []
    for segment in [s for s in SEGMENT_NAMES if s in mixed]:
        own = users.where(F.col("segment") == segment)
        vocabulary = feature_vocabulary(own.where("split = 'train'"))
        rows = vocabulary.transform(own).select("success", "split", "features").persist()
        train_rows, test_rows = rows.where("split = 'train'"), rows.where("split = 'test'")
        with ThreadPool(len(penalties)) as pool:  # one fit alone leaves most of a cluster idle
            models = pool.map(inheritable_thread_target(spark)(lambda p: fit_l1_logistic(train_rows, p)), penalties)
        for i, (penalty, model) in enumerate(zip(penalties, models)):
            weights += [(segment, penalty, f, w) for f, w in zip(vocabulary.vocabulary, model.coefficients.toArray().tolist())]
            test_rows = linear_scores(model, test_rows, f"probs{i}")
        each = F.array(*[F.struct(F.lit(f"{segment} {p}").alias("segment"), F.col(f"probs{i}").alias("probs"))
                         for i, p in enumerate(penalties)])
        scores.append(cut_lineage(test_rows.select("success", F.inline(each))))
        rows.unpersist()
    weighted = spark.createDataFrame(weights, "segment string, penalty double, feature string, weight double")
    tested = reduce(DataFrame.unionByName, scores, spark.createDataFrame([], "success int, segment string, probs double"))
    aucs = {r.segment: r.auc for r in roc_auc(tested).collect()}
    by_model = spark.createDataFrame([(s, p, aucs.get(f"{s} {p}")) for s in SEGMENT_NAMES for p in penalties],
                                     "segment string, penalty double, holdout_auc double")
    return weighted.join(counts, ["segment", "feature"]).join(F.broadcast(by_model), ["segment", "penalty"]).select(
        "segment", "penalty", "feature", "users", "weight", "holdout_auc")
