"""Saved segment models: the fitted pipeline, its ordered feature list and vocabularies,
and an append-only metrics log of parameters and hold-out scores."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from trialscope.sources.stages import read_json, write_json

METRICS_SCHEMA = "logged_at timestamp_ntz, segment string, family string, params string, " \
                 "scores string"


def save_segment_model(spark: SparkSession, model: PipelineModel, features: dict, vocab: dict,
                       path: str) -> None:
    """Writes the pipeline and a JSON document with its ordered features and vocabularies."""
    model.write().overwrite().save(f"{path}/pipeline")
    write_json(spark, {"features": list(features.items()), "vocab": vocab}, f"{path}/meta")


def load_segment_model(spark: SparkSession, path: str):
    """(pipeline, ordered feature name -> column, vocabularies)."""
    model = PipelineModel.load(f"{path}/pipeline")
    meta = read_json(spark, f"{path}/meta")
    return model, dict(meta["features"]), meta["vocab"]


def append_metrics(spark: SparkSession, path: str, segment: str, family: str, params: dict,
                   scores: dict) -> None:
    """Appends one row of parameters and scores to the metrics log table."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (now, segment, family, json.dumps(params, sort_keys=True),
           json.dumps(scores, sort_keys=True))
    spark.createDataFrame([row], METRICS_SCHEMA).write.mode("append").parquet(path)
