"""Non-negative matrix factorisation of a sparse (document, term, weight) table.

X ~ W H with W (documents x k) and H (k x terms), both non-negative, fitted to the least squared
error. W lives with the documents and H with the terms, as DataFrames of k-vectors. A round joins
X with one factor, sums vectors per key and then sets one component of
the other factor after another to its best value, so the error never rises; rounds end when it
hardly falls any more. Only the two k x k Gram matrices and the error reach the driver. The
factors are checkpointed every round, so each round's plan stays short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.session import cut_lineage

EPS = 1e-12


def _init(keys: DataFrame, key: str, k: int, scale: float) -> DataFrame:
    """Deterministic positive start: a hash of (key, component) scaled into (0, scale]."""
    vals = [((F.pmod(F.xxhash64(F.col(key), F.lit(t)), F.lit(1000)) + 1)
             / 1000.0 * F.lit(scale)) for t in range(k)]
    return keys.select(key, F.array(*vals).alias("f"))


def _sums(factor: DataFrame, k: int) -> tuple[np.ndarray, float]:
    """The k x k Gram matrix of a factor, and the sum of its products with its projections ``n``.

    Each task sends its k x k part; they are added in the order of the partitions.
    """
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, cross = np.zeros((k, k)), 0.0
        for rows in batches:
            if len(rows):
                f = np.stack(rows["f"].to_numpy())
                gram += f.T @ f
                cross += float((f * np.stack(rows["n"].to_numpy())).sum())
        yield pd.DataFrame({"gram": [gram.ravel()], "cross": [cross]})

    parts = factor.select("f", "n").mapInPandas(part, "gram array<double>, cross double").collect()
    return sum((np.array(p.gram).reshape(k, k) for p in parts), np.zeros((k, k))), sum(p.cross for p in parts)


def _update(factor: DataFrame, key: str, numer: DataFrame, gram: np.ndarray) -> DataFrame:
    """(key, f, n): each component of ``f`` in turn at its best value for the others, given
    the projections ``n``; keys without projections go to 0."""
    @F.pandas_udf("array<double>")
    def best(old: pd.Series, projected: pd.Series) -> pd.Series:
        if not len(old):
            return pd.Series([], dtype=object)
        f, n = np.stack(old.to_numpy()), np.stack(projected.to_numpy())
        for t in np.flatnonzero(np.diag(gram) > EPS):
            f[:, t] = np.maximum(f[:, t] + (n[:, t] - (f * gram[:, t]).sum(axis=1)) / gram[t, t], 0)
        return pd.Series(list(f), dtype=object)

    joined = factor.select(key, "f").join(numer, key, "left").withColumn(
        "n", F.coalesce("n", F.array_repeat(F.lit(0.0), gram.shape[0])))
    return joined.select(key, best("f", "n").alias("f"), "n")


def _project(x: DataFrame, factor: DataFrame, join_key: str, group_key: str, k: int) -> DataFrame:
    """Sum over the join key of x times the factor vector, per group key."""
    rows = x.join(factor.select(join_key, F.col("f").alias("_f")), join_key)
    sums = rows.groupBy(group_key).agg(*[F.sum(F.col("_f")[t] * F.col("x")).alias(f"_{t}") for t in range(k)])
    return sums.select(group_key, F.array(*[f"_{t}" for t in range(k)]).alias("n"))


def nmf(x: DataFrame, k: int = 20, tolerance: float = 2e-3, max_iter: int = 200, doc: str = "doc", term: str = "term"):
    """Fits W (doc, f) and H (term, f); ``x`` has columns doc, term, x (non-negative).

    Ends when a round lowers the squared error by less than ``tolerance`` of it, or after
    ``max_iter`` rounds. Returns (W, H, costs); costs holds the squared error after each round.
    """
    x = cut_lineage(x.select(F.col(doc).alias("doc"), F.col(term).alias("term"),
                             F.col("x").cast("double").alias("x")))
    stats = x.agg(F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"),
                  F.count_distinct("doc").alias("nd"), F.count_distinct("term").alias("nt")
                  ).collect()[0]
    mean = (stats["s"] or 0.0) / max(stats["nd"] * stats["nt"], 1)
    scale = float(np.sqrt(max(mean, EPS) / k)) * 2.0
    # All documents start alike, so those with equal terms end alike; the terms tell topics apart.
    w = cut_lineage(x.select("doc").distinct().withColumn("f", F.array_repeat(F.lit(scale), k)))
    h = cut_lineage(_init(x.select("term").distinct(), "term", k, scale))
    costs = []
    gram_h, _ = _sums(h.withColumn("n", F.col("f")), k)
    for _ in range(max_iter):
        w = cut_lineage(_update(w, "doc", _project(x, h, "term", "doc", k), gram_h))
        gram_w, _ = _sums(w, k)
        h = cut_lineage(_update(h, "term", _project(x, w, "doc", "term", k), gram_w))
        gram_h, cross = _sums(h, k)
        # ||X - WH||^2 = ||X||^2 - 2 sum (W'X) H + trace((W'W)(HH')); H comes with its projections W'X.
        costs.append(max(float((stats["ss"] or 0.0) - 2 * cross + np.trace(gram_w @ gram_h)), 0.0))
        if len(costs) > 1 and costs[-2] - costs[-1] <= tolerance * costs[-2]:
            break
    return w.select(F.col("doc").alias(doc), "f"), h.select(F.col("term").alias(term), "f"), costs


def top_terms(h: DataFrame, n: int = 10, term: str = "term") -> DataFrame:
    """(topic, rank, term, weight): the n heaviest terms of each component."""
    long = h.select(term, F.posexplode("f").alias("topic", "weight"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), term))
    return long.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "topic", "rank", term, "weight")


def dominant_topic(w: DataFrame) -> Column:
    return (F.array_position(F.col("f"), F.array_max("f")) - 1).cast("int")
