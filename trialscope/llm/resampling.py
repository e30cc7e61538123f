"""Importance resampling: draws the documents that look most like a target collection.

The features of a text are its runs of one to ``max_n`` words, counted in hashed buckets. A
bucket's gain says how much more often the target has it than the corpus; a document's weight
is the mean gain of its features. Gumbel noise from a hash of the document's id is added, and
the highest scores are drawn: a sample without replacement in proportion to exp(weight / 1000)
that comes out the same however the rows are spread.

All separators between words become single spaces; overlapping matches of a pattern with word
boundaries at both ends then give the runs one by one. The buckets of each text are kept, so the
texts are read once.

Null and empty texts have no features and weight 0. Rows without an id share one draw of noise;
rows with equal ids do too and rank side by side. An empty corpus gives no rows; with an empty
target, rare features gain. Of ``docs`` and ``target`` only the named columns are read.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.words import split_words
from trialscope.operators.ranking import running_totals
from trialscope.session import cut_lineage, new_run_dir

#: Bucket numbers as they are stored: up to 65,536 buckets.
PACKED = "<u2"
#: Documents of one range of scores that are ranked in one task.
RANKED_TOGETHER, LEAST_RANGES = 1_000_000, 256


def ngram_patterns(max_n: int) -> list[regex.Pattern]:
    """For each length, a pattern that matches runs of so many words in a text with single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1)) for n in range(1, max_n + 1)]


def feature_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of each feature of a text, repeats included."""
    spaced = b" ".join(split_words(text))
    return np.array([crc32(match[0]) % buckets for pattern in patterns
                     for match in pattern.finditer(spaced, overlapped=True)], dtype=PACKED)


def with_features(docs: DataFrame, text_col: str, max_n: int, buckets: int) -> DataFrame:
    """Adds ``_buckets``, the buckets of all features as 2 bytes each."""
    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        patterns = ngram_patterns(max_n)
        return pd.Series([feature_buckets(text, patterns, buckets).tobytes() for text in texts], dtype=object)

    return docs.withColumn("_buckets", hashed(F.col(text_col)))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket has in the whole table; ``buckets`` numbers reach the driver."""
    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for rows in batches:
            for packed in rows["_buckets"]:
                total += np.bincount(np.frombuffer(packed, PACKED), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = features.select("_buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_n: int = 2,
                       buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    Of the documents with ``min_words`` words or more, ``percent`` of a hundred are drawn.
    """
    # Written once: the counts and the weights both read the buckets, not the texts.
    stored = new_run_dir(docs.sparkSession, "resampling")
    with_features(docs.select(F.col(id_col).alias("_id"), text_col), text_col, max_n, buckets).select(
        "_id", "_buckets").write.parquet(stored)
    features = docs.sparkSession.read.parquet(stored)
    gains = bucket_gains(bucket_counts(features, buckets),
                         bucket_counts(with_features(target.select(target_text_col), target_text_col, max_n, buckets), buckets))

    @F.pandas_udf("long")
    def weights(packed: pd.Series) -> pd.Series:
        found = [np.frombuffer(p, PACKED) for p in packed]
        return pd.Series([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], dtype="int64")

    noise = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256), F.lit(8)),
                   16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    n_features = (F.length("_buckets") / 2).cast("long")
    scored = cut_lineage(features.select("_id", n_features.alias("n_features"), weights("_buckets").alias("weight"),
                                         gumbel.alias("_noise")).withColumn("score", F.col("weight") + F.col("_noise")).drop("_noise"))
    # A text of w words has w + (w - 1) + ... features.
    long_enough = F.col("n_features") >= sum(max(min_words - n, 0) for n in range(max_n))
    able = scored.where(long_enough).withColumn("_place", F.lit(1).cast("long"))
    n_able = able.count()
    ranked = running_totals(able, [], "score", ["_place"], tie_cols=["_id"], descending=True,
                            blocks=max(LEAST_RANGES, n_able // RANKED_TOGETHER)).drop("_place")
    drawn = F.when(F.col("_place_cum") <= percent * n_able // 100, F.col("_place_cum"))
    return ranked.withColumn("rank", drawn).drop("_place_cum").unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).select(
        F.col("_id").alias(id_col), "n_features", "weight", "score", "rank")
