"""Toxicity scores from boosted trees over a few dense features, with isotonic calibration.

The features are densities of words from two lexicons, how close these stand to words that
address the reader, and the rates of capitals, punctuation, stretched and disguised words.
One lexicon is fixed, the other holds words and word beginnings that mark toxic documents
among the labelled ones. The trees are calibrated on labelled documents they have not seen.

Null and empty texts have a score like any other; all their features are 0. If the labels
lack one class, every score is the share of toxic labels, or 0 without any.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import cut_lineage

#: Labelled documents used for learning, at most; they are taken by hash of the id.
MOST_LABELLED = 20_000
#: Entries of the learned lexicon, at most unless told otherwise, and how often toxic documents must have one.
MOST_ENTRIES, LEAST_SEEN = 5_000, 5
#: Common insults.
INSULTS = ("bastard bitch clown coward creep crap cretin damn disgusting dumb failure fool freak garbage "
           "hate idiot imbecile jerk kill liar loser moron pathetic pig scum shit shut stupid suck trash "
           "ugly useless vermin worthless").split()
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein ihr euch tu te toi ton vous votre usted tú ti tus vos".split()
NEARBY = 5
#: Symbols that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_FOLD = bytearray(range(256))
for _c in range(128):
    _FOLD[_c] = _c + 32 if 65 <= _c <= 90 else _c if chr(_c).isalnum() else 32
_FOLD = bytes(_FOLD)
_CAPITALS, _MARKS = bytes(range(65, 91)), bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DISGUISED = re.compile(rb"[A-Za-z]+(?:[*@$!013457]+[A-Za-z]+)+")
_STRETCHED = re.compile(rb"([a-z])\1\1")

FEATURES = ("insults", "learned", "strongest", "weight", "addressed", "capitals", "marks", "shouts", "disguised",
            "stretched", "length")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def entries_of(word: str) -> list[str]:
    """The lexicon entries that fit a word: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in range(4, 7) if len(word) > n)]


class Measure:
    """Turns texts into features; remembers what it found for each word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.known = lexicon, {}
        self.insults = {w.encode() for w in INSULTS}
        self.reader = {w.encode() for w in SECOND_PERSON}

    def weight(self, word: bytes) -> float:
        found = self.known.get(word)
        if found is None:
            entries = entries_of(word.decode(errors="replace"))
            found = max(self.lexicon.get(e, 0.0) for e in entries)
            if len(self.known) < 1 << 18:
                self.known[word] = found
        return found

    def __call__(self, text: str | None) -> list[float]:
        data, words = (text or "").encode(), words_of(text)
        if not words:
            return [0.0] * len(FEATURES)
        distinct, n = set(words), len(words)
        marked = {w: s for w in distinct if (s := self.weight(w)) > 0}
        insults = distinct & self.insults
        places = [i for i, w in enumerate(words) if w in marked or w in insults] if marked or insults else []
        addressed = sum(not self.reader.isdisjoint(words[max(0, i - NEARBY):i + NEARBY + 1]) for i in places)
        disguised = _DISGUISED.findall(data)
        plain = [w.decode().lower().translate(DISGUISES).replace("*", "").encode() for w in disguised]
        hidden = sum(w in self.insults for w in plain)
        return [
            (sum(words[i] in insults for i in places) + hidden) / n, len(places) / n, max(marked.values(), default=0.0),
            sum(marked.get(words[i], 0.0) for i in places) / math.sqrt(n), addressed / n,
            1 - len(data.translate(None, _CAPITALS)) / len(data), 1 - len(data.translate(None, _MARKS)) / len(data),
            data.count(b"!") / len(data), len(disguised) / n, len(_STRETCHED.findall(data)) / n, math.log(n)]


def with_features(docs: DataFrame, lexicon: dict[str, float], text_col: str, name: str) -> DataFrame:
    """Adds the features as a vector. Every executor holds the lexicon; ``fit_toxicity`` bounds it."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        measure = Measure(shared.value)
        return pd.Series([np.array(measure(t)) for t in texts])

    return docs.withColumn(name, array_to_vector(features(F.col(text_col))))


def learn_lexicon(labelled: DataFrame, most: int) -> dict[str, float]:
    """The ``most`` telling entries with the log ratio of how often toxic and other documents have them."""
    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode(errors="replace") for w in set(words_of(t))] for t in texts])

    @F.pandas_udf("array<string>")
    def entries(words: pd.Series) -> pd.Series:
        return words.map(entries_of)

    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    words = labelled.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    counts = words.select(F.explode(entries("word")).alias("entry"), "toxic", "other").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= LEAST_SEEN)
    ratio = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("other") + 0.5) / (totals[1] + 1))
    best = counts.select("entry", ratio.alias("ratio")).where("ratio > 2").orderBy(F.desc("ratio"), "entry")
    return {row.entry: row.ratio for row in best.limit(most).collect()}


@dataclass
class ToxicityModel:
    """Scores texts; without trees, every score is ``share``."""

    share: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """Adds a score from 0 to 1 to every row."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.share))
        rows = with_features(docs, self.lexicon, text_col, "_features")
        raw = _raw_scores(self.trees, rows)
        return self.calibration.transform(raw).withColumn(name, F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0))) \
            .drop("_features", "_raw", "_calibrated")


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows)
    return scored.withColumn("_raw", vector_to_array("_p")[1]).drop("_p", "_margin", "_class")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most: int = MOST_LABELLED, most_entries: int = MOST_ENTRIES) -> ToxicityModel:
    """Learns from at most ``most`` of the labelled documents; null labels are ignored.

    Of the words and word beginnings that mark toxic documents, the ``most_entries`` most telling ones are kept.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).orderBy(
        F.xxhash64("_id"), "_id", "label").limit(most)
    labelled = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "_id"))
    n, toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = toxic / n if n else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(share, {})
    # A quarter of the documents teaches the lexicon, a half the trees, a quarter the calibration:
    # words seldom seen look stronger in the documents that put them into the lexicon.
    part = F.pmod(F.xxhash64("_id", F.lit("part")), F.lit(4))
    lexicon = learn_lexicon(labelled.where(part == 0), most_entries)
    rows = with_features(labelled.where(part > 0), lexicon, "text", "_features").select(
        "_id", "label", "_features", (part == 1).alias("held"))
    rows = cut_lineage(rows.repartition(8, "_id").sortWithinPartitions("_id", "label"))
    if any(r["n"] < 2 for r in rows.groupBy("held").agg(F.count_distinct("label").alias("n")).collect()):
        return ToxicityModel(share, lexicon)
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, seed=1).fit(
        rows.where("not held"))
    trees.setProbabilityCol("_p").setRawPredictionCol("_margin").setPredictionCol("_class")
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_calibrated").fit(
        _raw_scores(trees, rows.where("held")))
    return ToxicityModel(share, lexicon, trees, calibration)
