"""Evaluation of conversion scores: confusion metrics, ROC and AUC, cut-off sweeps,
calibration, the risk table and intervention tiers.

Every report is grouped by segment with an extra 'all' segment. Rows are first
reduced to counts per (segment, score) or per (segment, outcome); the ROC
running sums use block running totals so no segment is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import ratio_or_zero
from trialscope.operators.ranking import running_totals
from trialscope.session import cut_lineage

# Probability cut-offs of the sweep: 0.05, 0.10, ..., 1.00.
CUTOFFS = [round(k * 0.05, 2) for k in range(1, 21)]
# Score above every probability, the start point of each ROC curve.
ROC_START = 2.0


def with_all_segment(df: DataFrame, segment: str = "segment") -> DataFrame:
    """Each row once under its own segment and once under 'all'."""
    return df.withColumn(segment, F.explode(F.array(F.col(segment), F.lit("all"))))


def f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_metrics(preds: DataFrame, label: str = "success", pred: str = "predict",
                           segment: str = "segment") -> DataFrame:
    """Per segment and class label: tp, fp, fn, precision, recall, F1 (undefined ratios 0),
    support and the segment's accuracy."""
    p = with_all_segment(preds, segment)
    y, yhat = F.col(label), F.col(pred)
    counts = p.groupBy(segment).agg(
        F.count_if((y == 1) & (yhat == 1)).alias("_tp1"),
        F.count_if((y == 0) & (yhat == 1)).alias("_fp1"),
        F.count_if((y == 1) & (yhat == 0)).alias("_fn1"),
        F.count_if((y == 0) & (yhat == 0)).alias("_tn1"),
        F.count(F.lit(1)).alias("_n"))
    rows = []
    for lab in (0, 1):
        tp, fp, fn = (("_tp1", "_fp1", "_fn1") if lab == 1 else ("_tn1", "_fn1", "_fp1"))
        prec = ratio_or_zero(F.col(tp), F.col(tp) + F.col(fp))
        rec = ratio_or_zero(F.col(tp), F.col(tp) + F.col(fn))
        rows.append(F.struct(F.lit(lab).alias("label"), F.col(tp).alias("tp"),
                             F.col(fp).alias("fp"), F.col(fn).alias("fn"),
                             prec.alias("precision"), rec.alias("recall"),
                             f1(prec, rec).alias("f1"),
                             (F.col(tp) + F.col(fn)).alias("support")))
    acc = ratio_or_zero(F.col("_tp1") + F.col("_tn1"), F.col("_n"))
    return counts.select(segment, F.explode(F.array(*rows)).alias("_r"), acc.alias("accuracy")
                         ).select(segment, "_r.*", "accuracy")


def score_counts(preds: DataFrame, score: str, label: str, segment: str) -> DataFrame:
    """Positives and negatives per (segment, distinct score), 'all' included."""
    p = with_all_segment(preds, segment)
    return p.groupBy(segment, F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))


def roc_points(preds: DataFrame, score: str = "probs", label: str = "success",
               segment: str = "segment") -> DataFrame:
    """Per segment and distinct score s: counts at s, running counts with score >= s,
    and class totals (segment, threshold, _pos, _neg, _pos_cum, _neg_cum, _P, _N)."""
    counts = cut_lineage(score_counts(preds, score, label, segment))
    cum = running_totals(counts, [segment], "threshold", ["_pos", "_neg"], descending=True)
    totals = counts.groupBy(segment).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return cum.join(totals, segment)


def roc_curve(preds: DataFrame, score: str = "probs", label: str = "success",
              segment: str = "segment") -> DataFrame:
    """ROC points: one per distinct score plus a start point above every score.
    tpr and fpr are 0 when their class is empty."""
    pts = roc_points(preds, score, label, segment)
    curve = pts.select(segment, "threshold",
                       ratio_or_zero("_neg_cum", "_N").alias("fpr"),
                       ratio_or_zero("_pos_cum", "_P").alias("tpr"))
    start = (pts.select(segment).distinct()
             .select(segment, F.lit(ROC_START).alias("threshold"), F.lit(0.0).alias("fpr"),
                     F.lit(0.0).alias("tpr")))
    return curve.unionByName(start)


def roc_auc(preds: DataFrame, score: str = "probs", label: str = "success",
            segment: str = "segment") -> DataFrame:
    """Trapezoid area under each segment's ROC curve; ties count one half; null when a
    class is empty. Each distinct score adds the trapezoid between its point and the
    previous one, so no lag over an ordered segment is needed."""
    pts = roc_points(preds, score, label, segment)
    piece = F.col("_neg") * (2 * F.col("_pos_cum") - F.col("_pos"))
    agg = pts.groupBy(segment).agg(F.first("_P").alias("positives"),
                                   F.first("_N").alias("negatives"),
                                   F.sum(piece.cast("double")).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (2.0 * F.col("positives") * F.col("negatives")))
    return agg.select(segment, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("auc"))


def cutoff_sweep(preds: DataFrame, score: str = "probs", label: str = "success",
                 segment: str = "segment", cutoffs=CUTOFFS) -> DataFrame:
    """Accuracy, class-1 precision, recall and F1, TNR and balanced accuracy at each
    cut-off (predict 1 when the score >= cut-off), all cut-offs in one aggregation."""
    p = with_all_segment(preds, segment)
    y, s = F.col(label), F.col(score)
    aggs = [F.count_if(y == 1).alias("_P"), F.count_if(y == 0).alias("_N")]
    for i, c in enumerate(cutoffs):
        aggs += [F.count_if((s >= F.lit(c)) & (y == 1)).alias(f"_tp{i}"),
                 F.count_if((s >= F.lit(c)) & (y == 0)).alias(f"_fp{i}")]
    row = p.groupBy(segment).agg(*aggs)
    entries = []
    for i, c in enumerate(cutoffs):
        tp, fp = F.col(f"_tp{i}"), F.col(f"_fp{i}")
        tn = F.col("_N") - fp
        prec = ratio_or_zero(tp, tp + fp)
        rec = ratio_or_zero(tp, F.col("_P"))
        tnr = ratio_or_zero(tn, F.col("_N"))
        entries.append(F.struct(
            F.lit(c).alias("cutoff"),
            ratio_or_zero(tp + tn, F.col("_P") + F.col("_N")).alias("accuracy"),
            prec.alias("precision_1"), rec.alias("recall_1"), f1(prec, rec).alias("f1_1"),
            tnr.alias("tnr"), ((rec + tnr) / 2).alias("balanced")))
    return row.select(segment, F.explode(F.array(*entries)).alias("_e")).select(segment, "_e.*")


def calibration(preds: DataFrame, score: str = "probs", label: str = "success",
                segment: str = "segment") -> DataFrame:
    """Trials, conversions and yes / no shares per score rounded half-even to 2 decimals."""
    p = with_all_segment(preds, segment).withColumn("bin", F.bround(F.col(score), 2))
    agg = p.groupBy(segment, "bin").agg(F.count(F.lit(1)).alias("trials"),
                                        F.count_if(F.col(label) == 1).alias("conversions"))
    yes = F.col("conversions") / F.col("trials")
    return agg.select(segment, "bin", "trials", "conversions", yes.alias("yes_share"),
                      (1 - yes).alias("no_share"))


def risk_status(churn_prob: str = "churn_prob", threshold: float = 0.65) -> Column:
    """'Convert' when the unrounded churn probability is below the threshold, else 'Churn'."""
    return F.when(F.col(churn_prob) < F.lit(threshold), F.lit("Convert")).otherwise(
        F.lit("Churn"))


# Status suffixes and intervention groups of the tiers, from low to high probability.
TIER_STATUS = {
    "cancel": " Trial - Immediate Cancel",
    "low": " Trial - Low P1 Probability",
    "medium": " Trial - Medium P1 Probability",
    "high": " Trial - High P1 Probability",
}
TIER_INTERVENTION = {
    "low": "Low Probability P1: Dormant",
    "medium": "Medium Probability P1",
    "high": "High Probability P1: 60 Min Usage",
}
TIER_LOW, TIER_HIGH = 0.25, 0.60


def intervention_tiers(df: DataFrame, length_name: Column, probs: str = "probs",
                       cancelled: str = "is_cancel_during_trial") -> DataFrame:
    """Status from cancellation and conversion probability, and its intervention group."""
    p = F.col(probs)
    tier = (F.when(F.col(cancelled) == 1, F.lit("cancel"))
            .when(p < TIER_LOW, F.lit("low")).when(p < TIER_HIGH, F.lit("medium"))
            .otherwise(F.lit("high")))
    status = F.concat(length_name, F.try_element_at(F.create_map(*[
        x for k, v in TIER_STATUS.items() for x in (F.lit(k), F.lit(v))]), tier))
    intervention = F.try_element_at(F.create_map(*[
        x for k, v in TIER_INTERVENTION.items() for x in (F.lit(k), F.lit(v))]), tier)
    return df.withColumn("_tier", tier).withColumn("status", status).withColumn(
        "intervention", F.when(F.col("_tier") != "cancel", intervention)).drop("_tier")
