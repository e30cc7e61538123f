"""Hand-made rows pinning the semantics decisions: labels, ties, day numbering, shares,
window bounds, codes, buckets, rolling windows, thresholds, metrics, graph and runs."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from trialscope.operators import evaluation as ev
from trialscope.operators import features as fe
from trialscope.operators.cohort import cancellation_features, trial_cohort
from trialscope.operators.encoding import bucket_flags_long, category_codes, code_lookup
from trialscope.operators.graph import degree_centrality
from trialscope.operators.reports import conversion_by_bucket, daily_curve
from trialscope.operators.timeseries import moving_mean_rows, resample_daily, rolling_rate
from trialscope.sources.specs import TABLE_SCHEMAS

T = dt.datetime
from tables import sf_dir


def start(uid, sid, ts, paid=None, refunded=None, length=7, **kw):
    row = dict(id=sid, user_uid=uid, create_time=ts, is_active=True, plan_length=12,
               is_team=False, is_scholarship=False, trial_length_days=length,
               trial_length_offer="One Week" if length == 7 else "One Month",
               is_direct_to_paid=False, had_trial=True, was_upgraded=False,
               original_trial_end=ts + dt.timedelta(days=length), is_cancelled=None,
               cancellation_time=None, first_payment_time=paid, is_refunded=refunded,
               payment_provider=None, payment_ux=None, sub_utm_channel=None,
               sub_utm_source=None, referral_source=None)
    row.update(kw)
    return row


def starts_df(spark, rows):
    cols = [c.split()[0] for c in TABLE_SCHEMAS["starts"].split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 TABLE_SCHEMAS["starts"])


def views_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["video_views"])


def test_conversion_label_and_refund_nulls(spark):
    t0 = T(2023, 3, 1)
    s = starts_df(spark, [start(1, 1, t0, paid=t0), start(2, 2, t0, paid=t0, refunded=True),
                          start(3, 3, t0), start(4, 4, t0, paid=t0, refunded=None)])
    got = {r["user_uid"]: r["success"] for r in trial_cohort(s).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 1}


def test_one_start_per_user_ties_to_larger_id(spark):
    t0 = T(2023, 3, 1)
    s = starts_df(spark, [start(1, 10, t0), start(1, 11, t0), start(1, 9, t0 - dt.timedelta(1)),
                          start(2, 5, t0, is_team=None)])
    rows = trial_cohort(s).collect()
    assert [(r["user_uid"], r["id"]) for r in rows] == [(1, 11)]


def test_elapsed_days_drop_the_first_24_hours(spark):
    t0 = T(2023, 3, 1, 12)
    c = trial_cohort(starts_df(spark, [start(1, 1, t0, length=31)]))
    v = views_df(spark, [(1, 5, 1, False, 100.0, t0 - dt.timedelta(hours=1), 10.0),
                         (1, 5, 1, False, 100.0, t0 + dt.timedelta(hours=23), 20.0),
                         (1, 5, 1, False, 100.0, t0 + dt.timedelta(hours=24), 40.0),
                         (1, 5, 1, False, 100.0, t0 + dt.timedelta(days=31), 80.0)])
    rows = fe.watch_by_trial_day(c, v).collect()
    assert [(r["day"], r["watch_seconds"]) for r in rows] == [(1, 40.0)]


def test_last_days_of_a_week_trial_are_4_5_6(spark):
    t0 = T(2023, 3, 1)
    c = trial_cohort(starts_df(spark, [start(1, 1, t0, length=7)]))
    v = views_df(spark, [(1, 5, 1, False, 10.0, t0 + dt.timedelta(days=d, hours=1), float(d))
                         for d in (4, 5, 6, 7)])
    edges = fe.edge_day_features(c, fe.watch_by_trial_day(c, v)).collect()[0]
    assert (edges["watch_day_-3"], edges["watch_day_-2"], edges["watch_day_-1"]) == (4.0, 5.0, 6.0)


def test_shares_skip_unknown_classes(spark):
    v = views_df(spark, [(1, 1, 1, False, 1.0, T(2023, 1, 1), 30.0),
                         (1, 2, 1, False, 1.0, T(2023, 1, 1), 10.0),
                         (1, 3, 1, False, 1.0, T(2023, 1, 1), 99.0)])
    classes = spark.createDataFrame([(1, "A"), (2, "B")], "class_id long, subcategory string")
    got = {r["subcategory"]: r["share"] for r in fe.watch_share(v, classes).collect()}
    assert got == {"A": 0.75, "B": 0.25}


def test_cancellation_exactly_at_the_end_counts(spark):
    t0 = T(2023, 3, 1)
    s = starts_df(spark, [start(1, 1, t0, cancellation_time=t0 + dt.timedelta(days=7)),
                          start(2, 2, t0, cancellation_time=t0 - dt.timedelta(hours=1))])
    c = trial_cohort(s, extra=["original_trial_end", "cancellation_time"])
    got = {r["user_uid"]: (r["is_cancel_during_trial"], r["days_to_cancel"])
           for r in cancellation_features(c).collect()}
    assert got == {1: (1, 7), 2: (1, -1)}


def test_category_codes_follow_code_points(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("Z",)], "v string")
    coded = {r["v"]: r["v_cat_codes"] for r in category_codes(df, ["v"]).collect()}
    assert coded == {"b": 2, None: -1, "a": 1, "Z": 0}
    assert code_lookup(df, "v").count() == 3


def test_each_watch_value_has_exactly_one_bucket(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 59, 60, 2000, 7200])],
                               "user_uid long, x double")
    flags = bucket_flags_long(df, ["user_uid"], "x").where("flag = 1").collect()
    got = {r["user_uid"]: r["bucket"] for r in flags}
    assert got == {0: "0", 1: "0-1", 2: "1-5", 3: "30-60", 4: "120+"}
    rows = conversion_by_bucket(df.withColumn("success", F.lit(1)), "x").collect()
    assert sum(r["trials"] for r in rows) == 5


def test_rolling_window_excludes_rows_exactly_five_days_back(spark):
    df = spark.createDataFrame([(T(2023, 1, 1), 1), (T(2023, 1, 6), 0)],
                               "create_time timestamp_ntz, success int")
    got = {str(r["day"]): r["mean_rate"] for r in rolling_rate(df, "create_time", "success")
           .collect()}
    assert got == {"2023-01-01": 1.0, "2023-01-06": 0.0}


def test_rolling_window_of_many_rows_is_summed_once(spark):
    # Invented signups, one every second; summing each one's range afresh would take 20 billion additions.
    df = spark.range(200_000).select(F.timestamp_seconds(F.col("id") + 1_672_531_200).cast("timestamp_ntz").alias("t"),
                                     (F.col("id") % 2).cast("int").alias("success"))
    began = time.monotonic()
    got = {str(r["day"]): r["mean_rate"] for r in rolling_rate(df, "t", "success").collect()}
    assert time.monotonic() - began < 60
    assert set(got) == {"2023-01-01", "2023-01-02", "2023-01-03"}
    # Row i, counted from 0, sees (i + 1) // 2 conversions among i + 1 rows.
    assert got["2023-01-02"] == pytest.approx(sum((i + 1) // 2 / (i + 1) for i in range(86_400, 172_800)) / 86_400)


def test_views_are_dealt_to_as_many_tasks_as_they_need(spark):
    views = spark.range(1_000).select((F.col("id") % 100).alias("uid"), F.col("id").alias("lesson_id"))
    dealt = fe.spread_by_user(views, most=50)
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 1_000
    assert dealt.select("uid", F.spark_partition_id().alias("task")).distinct().count() == 100
    assert fe.spread_by_user(views, most=500) is views


def test_daily_spine_and_platforms_do_not_mix(spark):
    v = spark.createDataFrame([(T(2023, 1, 1), "web", 1), (T(2023, 1, 3), "web", 1),
                               (T(2023, 1, 1), "ios", 0)],
                              "visit_date timestamp_ntz, platform string, has_signup int")
    daily = resample_daily(v, "visit_date", [F.sum("has_signup").alias("signups")],
                           by=["platform"], fill={"signups": 0})
    got = {(r["platform"], str(r["day"])): r["signups"] for r in daily.collect()}
    assert got == {("web", "2023-01-01"): 1, ("web", "2023-01-02"): 0,
                   ("web", "2023-01-03"): 1, ("ios", "2023-01-01"): 0}
    mm = moving_mean_rows(daily, "signups", 2, ["platform"], name="m").collect()
    assert {(r["platform"], str(r["day"])): r["m"] for r in mm}[("ios", "2023-01-01")] is None


def test_risk_threshold_uses_the_unrounded_probability(spark):
    df = spark.createDataFrame([(1, 0.649), (2, 0.65)], "user_uid long, churn_prob double")
    got = {r["user_uid"]: (r["s"], r["r"]) for r in df.select(
        "user_uid", ev.risk_status().alias("s"), F.bround("churn_prob", 2).alias("r")).collect()}
    assert got == {1: ("Convert", 0.65), 2: ("Churn", 0.65)}


def test_no_positive_predictions_and_tied_scores(spark):
    df = spark.createDataFrame([("week", 1, 0, 0.3), ("week", 0, 0, 0.3), ("week", 0, 0, 0.3)],
                               "segment string, success int, predict int, probs double")
    m = {(r["segment"], r["label"]): r for r in ev.classification_metrics(df).collect()}
    assert m[("week", 1)]["precision"] == 0.0 and m[("week", 1)]["f1"] == 0.0
    auc = {r["segment"]: r["auc"] for r in ev.roc_auc(df).collect()}
    assert auc["week"] == 0.5


def test_parallel_edges_count_twice(spark):
    e = spark.createDataFrame([(1, 2), (1, 2), (3, 1)], "follower_uid long, target_uid long")
    got = {r["uid"]: r for r in degree_centrality(e).collect()}
    assert got[2]["in_edges"] == 2 and got[2]["followers"] == 1
    assert got[2]["in_centrality"] == 1.0
    assert got[3]["in_edges"] == 0 and got[3]["in_centrality"] == 0.0


def test_daily_curve_parses_days_from_names(spark):
    df = spark.createDataFrame([(1, 2.0, 4.0), (1, 4.0, 0.0)],
                               "g int, `day-1` double, `day-2` double")
    got = {r["day"]: r["mean_watch"] for r in daily_curve(df, ["g"], ["day-1", "day-2"]).collect()}
    assert got == {1: 3.0, 2: 2.0}


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    t0 = T(2023, 3, 1)
    s = starts_df(spark, [start(u, u, t0 + dt.timedelta(hours=u), paid=t0 if u % 2 else None)
                          for u in range(1, 40)]).repartition(parts)
    c = trial_cohort(s)
    v = views_df(spark, [(u, 1, 1, False, 10.0, t0 + dt.timedelta(hours=u + 30), float(u))
                         for u in range(1, 40)]).repartition(parts)
    rows = sorted(tuple(r) for r in fe.watch_by_trial_day(c, v).collect())
    assert len(rows) == 39
    assert rows[0] == (1, 1, 1, 1.0, 10.0)


def test_profile_tells_large_ids_apart(spark):
    from trialscope.operators.reports import profile
    ids = [(2**53 + i, 0.5 * i) for i in range(3)]
    got = {r.column_name: r for r in profile(spark.createDataFrame(ids, "id long, x double"), ["id", "x"]).collect()}
    assert (got["id"].distinct, got["id"].std, got["x"].distinct, got["x"].std) == (3, 1.0, 3, 0.5)


def test_forest_does_not_depend_on_shuffle_partitions(spark):
    from trialscope.plans.model_jobs import forest_classifier
    before, runs = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("8", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = forest_classifier(spark, sf_dir("sf0.001"), num_trees=5, max_depth=4).collect()
            runs.append(sorted((r.user_uid, round(r.probability, 9)) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] and runs[0] == runs[1]


def test_codes_follow_value_order_across_tasks(spark):
    values = [f"v{i * 7919 % 5000:04d}" for i in range(5000)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so few values would else share one task
    try:
        rows = code_lookup(spark.createDataFrame([(v,) for v in values], "v string"), "v").collect()
    finally:
        spark.conf.set(setting, "true")
    assert {r["value"]: r["code"] for r in rows} == {v: i for i, v in enumerate(sorted(values))}
