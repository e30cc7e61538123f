"""Linear models over any number of 0/1 features, held as sparse vectors.

A user's features are an array of texts such as ``channel=Email``. The vocabulary and one
weight for each of its entries stay on the Spark driver and go to every executor. They grow
with the number of different features, not of users, who never leave the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The largest vocabulary that MLlib can index; it only ever holds the features found.
ALL_FEATURES = 2**31 - 1


def feature_vocabulary(train: DataFrame, items: str = "items") -> CountVectorizerModel:
    """Numbers every feature found in ``train``; others are ignored when it transforms rows."""
    return CountVectorizer(inputCol=items, outputCol="features", vocabSize=ALL_FEATURES, binary=True).fit(train)


def fit_l1_logistic(train: DataFrame, penalty: float, label: str = "success"):
    """Minimises mean log-loss + ``penalty`` x sum of absolute weights; the intercept is free."""
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=penalty, elasticNetParam=1.0,
                              standardization=False, tol=1e-5, maxIter=1000).fit(train)


def linear_scores(model, rows: DataFrame, name: str = "probs") -> DataFrame:
    """Adds the probability of label 1."""
    scored = model.transform(rows)
    return scored.withColumn(name, F.get(vector_to_array("probability"), F.lit(1))).drop(
        "rawPrediction", "probability", "prediction")
