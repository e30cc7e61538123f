"""Text operators: markup stripping, lexicon sentiment and TF-IDF.

Tokenising is done with built-in array and regex functions on each row; the
per-token work (lexicon lookup, term statistics) is an explode followed by a
join and a partially aggregated group-by, so long texts are processed whole
without gathering a document's tokens in one place twice.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import strip_tags

# Words that flip the valence of the (up to three) tokens after them.
NEGATORS = ["not", "never", "no", "isn't", "wasn't", "don't", "didn't"]
# Factor applied to the valence of a negated token.
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0
# Punctuation stripped from both ends of a token.
TOKEN_EDGE = r'^[.,!?;:"()]+|[.,!?;:"()]+$'
# A term: a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
# A small list of common English function words used as the default stop words.
DEFAULT_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "been", "but", "by", "for", "from", "has", "have",
    "he", "her", "his", "in", "into", "is", "it", "its", "of", "on", "or", "our", "she", "that",
    "the", "their", "them", "they", "this", "to", "was", "we", "were", "will", "with", "you",
    "your",
]


def english_stop_words() -> list[str]:
    """Spark's full list of English stop words, as terms: of contractions, the parts of two letters and more."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({term for word in words for term in re.findall(r"\w{2,}", word.lower())})


def sentiment_tokens(text: Column) -> Column:
    """Tags removed, lower-cased, split on white space, edge punctuation stripped, empties
    dropped."""
    raw = F.split(F.lower(strip_tags(text)), r"(?U)\s+")
    cleaned = F.transform(raw, lambda t: F.regexp_replace(t, TOKEN_EDGE, ""))
    return F.filter(cleaned, lambda t: F.length(t) > 0)


def negation_flags(tokens: Column, window: int = 3) -> Column:
    """Per token, whether one of the ``window`` tokens before it is a negator."""
    neg = F.array(*[F.lit(w) for w in NEGATORS])
    return F.transform(tokens, lambda t, i: F.when(
        i == 0, F.lit(False)).otherwise(F.arrays_overlap(
            F.slice(tokens, F.greatest(i - window + 1, F.lit(1)),
                    F.least(i, F.lit(window))), neg)))


def sentiment(docs: DataFrame, lexicon: DataFrame, key: str, text: str,
              keep: list[str] = ()) -> DataFrame:
    """neg, neu, pos and compound per document from a (token, valence) lexicon.

    A token's valence is its lexicon value (0 when absent), multiplied by -0.74
    when one of the three tokens before it is a negator. compound =
    s / sqrt(s^2 + 15) for the sum s; pos and neg are the shares of tokens with
    positive and negative valence. A document without tokens scores
    compound 0, neu 1. Rows with a null text are dropped.
    """
    d = docs.where(F.col(text).isNotNull()).select(key, *keep,
                                                   sentiment_tokens(F.col(text)).alias("_tok"))
    d = d.withColumn("_neg", negation_flags(F.col("_tok")))
    toks = d.select(key, F.explode(F.arrays_zip(F.col("_tok").alias("t"),
                                                F.col("_neg").alias("n"))).alias("_z"))
    toks = toks.select(key, F.col("_z.t").alias("token"), F.col("_z.n").alias("negated"))
    lex = lexicon.select(F.lower("token").alias("token"), "valence")
    scored = toks.join(lex, "token", "inner").select(
        key, (F.col("valence") * F.when(F.col("negated"), F.lit(NEGATION_FACTOR))
              .otherwise(F.lit(1.0))).alias("v"))
    per_doc = scored.groupBy(key).agg(F.sum("v").alias("_s"),
                                      F.count_if(F.col("v") > 0).alias("_np"),
                                      F.count_if(F.col("v") < 0).alias("_nn"))
    out = d.join(per_doc, key, "left")
    n = F.size("_tok")
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    pos = F.when(n > 0, F.coalesce(F.col("_np"), F.lit(0)) / n).otherwise(F.lit(0.0))
    neg = F.when(n > 0, F.coalesce(F.col("_nn"), F.lit(0)) / n).otherwise(F.lit(0.0))
    return out.select(key, *keep, neg.alias("neg"), (1 - pos - neg).alias("neu"),
                      pos.alias("pos"),
                      (s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))).alias("compound"))


def terms(text: Column) -> Column:
    """Lower-cased terms of a text with tags removed."""
    return F.regexp_extract_all(F.lower(strip_tags(text)), F.lit(TERM_PATTERN), 0)


def term_counts(docs: DataFrame, key: str, text: str, stop_words=DEFAULT_STOP_WORDS
                ) -> DataFrame:
    """(key, term, tf): occurrences of each non-stop-word term per document."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words]) if stop_words else None
    t = docs.where(F.col(text).isNotNull()).select(key, F.explode(terms(F.col(text))).alias(
        "term"))
    if stops is not None:
        t = t.where(~F.array_contains(stops, F.col("term")))
    return t.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(docs: DataFrame, key: str, text: str, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Smoothed TF-IDF weights, L2-normalised per document.

    raw = tf x (ln((1 + n) / (1 + df)) + 1) with n documents (non-null text) and
    df documents containing the term. The document count is one scalar;
    document frequencies are a group-by on the term joined back by term.
    """
    n = docs.where(F.col(text).isNotNull()).count()
    tf = term_counts(docs, key, text, stop_words)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    raw = tf.join(df, "term").withColumn(
        "_raw", F.col("tf") * (F.log(F.lit(1.0 + n) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, key).select(key, "term", (F.col("_raw") / F.col("_norm")).alias(
        "weight"))
