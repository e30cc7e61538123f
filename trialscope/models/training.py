"""Training helpers shared by the conversion models: class weights, assembled feature
vectors, per-segment fits and probability extraction.

Each fit is a distributed MLlib job on the segment's cached training rows; the
driver only loops over segments and parameter candidates.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_weight_table(train: DataFrame, by: list[str], label: str = "success") -> DataFrame:
    """(by..., success, n_class, weight): balanced weights n / (2 x n_class) per group."""
    counts = train.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_class"))
    n = F.sum("n_class").over(Window.partitionBy(*by))
    return counts.select(*by, label, "n_class", (n / (2.0 * F.col("n_class"))).alias("weight"))


def with_class_weights(train: DataFrame, by: list[str], label: str = "success",
                       name: str = "weight") -> DataFrame:
    """Adds each row's balanced class weight (the weighted class totals become equal)."""
    w = class_weight_table(train, by, label).select(*by, label, F.col("weight").alias(name))
    # One row per group and class label.
    return train.join(F.broadcast(w), [*by, label], "left")


def prob_one(col: str = "probability"):
    """P(class 1) from an MLlib probability vector; 0 when the model saw only class 0."""
    return F.coalesce(F.get(vector_to_array(F.col(col)), F.lit(1)), F.lit(0.0))
