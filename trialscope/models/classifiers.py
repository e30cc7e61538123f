"""Per-segment conversion classifiers: MLlib estimators, and linear models solved from
distributed sufficient statistics.

Each model family is one function that fits on a segment's training rows and
scores its hold-out rows. Scalers are fitted on the training rows only and the
same transform is applied to hold-out and new rows. Predictions are derived
from P(convert) >= 0.5 so that prediction and probability always agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.models.linear import lasso, linear_score, logistic_l2, sigmoid
from trialscope.models.training import prob_one, with_class_weights
from trialscope.operators.encoding import fit_scaler, minmax_scale, standard_scale

SEED = 42
# Default parameters of each family; callers override them per run.
DEFAULTS = {
    "forest": {"numTrees": 150, "maxDepth": 13},
    "tree": {"maxDepth": 5, "minInstancesPerNode": 10},
    "mlp": {"maxIter": 100, "hidden": 100},
    "logistic": {},
    "gaussian_nb": {},
}


def scaled_columns(train: DataFrame, test: DataFrame, cols: list[str], method: str):
    """Scales ``cols`` of both frames with statistics of the training rows (constant
    columns give 0): z-scores with the population std, or min-max to [0, 1]."""
    stats = fit_scaler(train, cols)
    fn = standard_scale if method == "standard" else minmax_scale
    exprs = {c: fn(F.col(f"`{c}`"), stats[c]) for c in cols}
    return train.withColumns(exprs), test.withColumns(exprs), stats


def estimator(kind: str, params: dict, n_features: int, weight_col: str | None):
    p = {**DEFAULTS.get(kind, {}), **(params or {})}
    if kind == "forest":
        # With the node ids stored, a pass does not send every row down all trees again. The fit is the same.
        est = RandomForestClassifier(labelCol="success", featuresCol="features", seed=SEED, cacheNodeIds=True,
                                     numTrees=int(p["numTrees"]), maxDepth=int(p["maxDepth"]),
                                     minInstancesPerNode=int(p.get("minInstancesPerNode", 1)))
    elif kind == "tree":
        est = DecisionTreeClassifier(labelCol="success", featuresCol="features", seed=SEED,
                                     maxDepth=int(p["maxDepth"] if p["maxDepth"] is not None
                                                  else 30),
                                     minInstancesPerNode=int(p.get("minInstancesPerNode", 1)))
    elif kind == "gaussian_nb":
        est = NaiveBayes(labelCol="success", featuresCol="features", modelType="gaussian")
    elif kind == "mlp":
        est = MultilayerPerceptronClassifier(labelCol="success", featuresCol="features",
                                             layers=[n_features, int(p["hidden"]), 2],
                                             seed=SEED, maxIter=int(p["maxIter"]))
    else:
        raise ValueError(f"unknown model family {kind}")
    if weight_col and kind in ("forest", "tree", "gaussian_nb"):
        est = est.setWeightCol(weight_col)
    return est


def fit_pipeline(kind: str, train: DataFrame, cols: list[str], params: dict | None = None,
                 weighted: bool = False, scale: str | None = None) -> PipelineModel:
    """Fits assembler (+ optional scaler) + estimator on training rows as one pipeline."""
    data = with_class_weights(train, []) if weighted else train
    stages = [VectorAssembler(inputCols=list(cols), outputCol="raw_features",
                              handleInvalid="keep")]
    if scale == "standard":
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features",
                                     withMean=True, withStd=True))
    elif scale == "minmax":
        stages.append(MinMaxScaler(inputCol="raw_features", outputCol="features"))
    else:
        stages[0].setOutputCol("features")
    stages.append(estimator(kind, params or {}, len(cols), "weight" if weighted else None))
    return Pipeline(stages=stages).fit(data)


def score(model: PipelineModel, rows: DataFrame, keep=("user_uid", "segment", "success")
          ) -> DataFrame:
    """probability = P(class 1) and prediction = probability >= 0.5."""
    out = model.transform(rows).withColumn("probability", prob_one())
    return out.select(*[k for k in keep if k in rows.columns], F.when(
        F.col("probability") >= 0.5, 1).otherwise(0).alias("prediction"), "probability")


def fit_and_score(kind: str, train: DataFrame, test: DataFrame, cols: list[str],
                  params: dict | None = None, weighted: bool = False) -> DataFrame:
    """Fits one family on ``train`` and scores ``test`` (user_uid, segment, success,
    prediction, probability). Logistic regression gets z-scores and the MLP min-max
    values, both fitted on the training rows."""
    if kind == "logistic":
        train, test, _ = scaled_columns(train, test, cols, "standard")
        w, b = logistic_l2(train, cols, l2=1.0)
        prob = sigmoid(linear_score(cols, w, b))
        return test.select("user_uid", "segment", "success",
                           F.when(prob >= 0.5, 1).otherwise(0).alias("prediction"),
                           prob.alias("probability"))
    if kind == "mlp":
        train, test, _ = scaled_columns(train, test, cols, "minmax")
    model = fit_pipeline(kind, train, cols, params, weighted)
    return score(model, test)


def fit_lasso(train: DataFrame, cols: list[str], alpha: float = 0.1):
    """L1 linear regression of the 0/1 label: minimises
    (1 / (2n)) sum (y - b - w.x)^2 + alpha sum |w_j|, intercept unpenalised.
    Returns (coefficients, intercept)."""
    return lasso(train, cols, alpha)


def r_squared(rows: DataFrame, cols: list[str], w, b: float) -> float | None:
    """1 - RSS / TSS of the linear predictor b + w.x on ``rows``."""
    pred = rows.select(F.col("success").cast("double").alias("y"),
                       linear_score(cols, w, b).alias("yhat"))
    mean = pred.agg(F.avg("y")).collect()[0][0]
    if mean is None:
        return None
    agg = pred.agg(F.sum((F.col("y") - F.col("yhat")) ** 2).alias("rss"),
                   F.sum((F.col("y") - F.lit(mean)) ** 2).alias("tss")).collect()[0]
    return None if not agg["tss"] else 1.0 - agg["rss"] / agg["tss"]
