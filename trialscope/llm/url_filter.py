"""URL filtering: host and path rules, then a character language-model ratio.

Rules decide the URLs they fit. Every other URL is scored by two smoothed
variable-order Markov models of its characters, one of accepted and one of
rejected URLs. The score is the difference of the two log-likelihoods per
character, and a URL passes when it reaches a cut calibrated on held-out URLs.

Null URLs, and URLs without ``://``, have an empty host and path. Null and empty
URLs score 0. Without accepted or rejected examples every score is 0 and the
cut is 0, so URLs pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of a URL that the models tell apart; digits count as 0, all others as *.
ALPHABET = LOWER + "0" + ":/.?#=&-_%~+"
START = "^"


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: -len(str(r)))
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in longest_first]
    return F.coalesce(*fitting)


def model_text(url: Column) -> Column:
    """The URL as the models read it: lower case, digits as 0, rare characters as ``*``."""
    plain = F.regexp_replace(F.translate(url, UPPER + "123456789", LOWER + "0" * 9),
                             r"(?s)[^a-z0:/.?#=&\-_%~+]", "*")
    return F.coalesce(plain, F.lit(""))


def _grams(texts: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row per character: the character after its ``order`` predecessors."""
    padded = texts.where("length(url_text) > 0").select(
        *keep, F.concat(F.lit(START * order), "url_text").alias("_padded"),
        F.explode(F.sequence(F.lit(1), F.length("url_text"))).alias("_at"))
    return padded.select(*keep, F.substring("_padded", F.col("_at"), F.lit(order + 1)).alias("gram"))


def fit_ratio_model(examples: DataFrame, texts: DataFrame, order: int = 3,
                    strength: float = 2.0) -> DataFrame:
    """(gram, ratio): log-likelihood of a character given its predecessors, accepted less rejected.

    ``examples`` has url_text, accepted (boolean) and n (repeats). Each order's
    estimate is smoothed towards that of the next shorter context, which counts
    as ``strength`` observations. Every gram of ``texts`` gets a row.
    """
    n = len(ALPHABET) + 1
    seen = _grams(examples, order, "accepted", "n").groupBy("gram").agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("bad"))
    unseen = _grams(texts, order).distinct().select("gram", F.lit(0).alias("good"),
                                                    F.lit(0).alias("bad"))
    counts = seen.unionByName(unseen).groupBy("gram").agg(F.sum("good").alias("good"),
                                                          F.sum("bad").alias("bad"))
    shorter = None
    for length in range(order + 1):
        here = counts.groupBy(F.expr(f"right(gram, {length + 1})").alias("gram")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = Window.partitionBy(F.expr(f"left(gram, {length})"))
        here = here.select("gram", "good", "bad", F.sum("good").over(context).alias("all_good"),
                           F.sum("bad").over(context).alias("all_bad"))
        if shorter is None:
            here = here.withColumns({"p_good": F.lit(1.0 / n), "p_bad": F.lit(1.0 / n)})
        else:
            here = here.withColumn("_tail", F.expr(f"right(gram, {length})")).join(shorter, "_tail")
        p = {side: (F.col(side) + strength * F.col(f"p_{side}")) / (F.col(f"all_{side}") + strength)
             for side in ("good", "bad")}
        fitted = here.select("gram", p["good"].alias("p_good"), p["bad"].alias("p_bad"))
        shorter = fitted.withColumnRenamed("gram", "_tail")
    return fitted.select("gram", F.ln(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def score_texts(texts: DataFrame, model: DataFrame, order: int = 3) -> DataFrame:
    """(url_text, score): mean ratio per character of each distinct text.

    The model has a row per gram of at most order + 1 characters of a 40-letter
    alphabet, so it is bounded (2.6 million short rows at order 3) and is broadcast.
    """
    return _grams(texts, order, "url_text").join(F.broadcast(model), "gram").groupBy(
        "url_text").agg(F.avg("ratio").alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected examples: the highest mean of
    the share of accepted at or above it and the share of rejected below it."""
    bins = scored.groupBy(F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2)
                          .alias("cut")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("bad")).collect()
    good, bad = sum(b["good"] for b in bins), sum(b["bad"] for b in bins)
    if not good or not bad:
        return 0.0
    best, at, lost, stopped = 1.0, -5.0, 0, 0
    for b in sorted(bins, key=lambda b: b["cut"]):
        value = (good - lost) / good + stopped / bad
        if value > best:
            best, at = value, b["cut"] - 0.005
        lost, stopped = lost + b["good"], stopped + b["bad"]
    return at


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url",
                order: int = 3) -> DataFrame:
    """Adds host, path, rule, score and verdict (``allow`` or ``block``) to every row.

    URLs decided by a rule train the models, but for a fifth of the distinct
    texts, which calibrate the cut. Columns of these names are replaced.
    """
    url = F.col(url_col)
    new = ("host", "path", "rule", "score", "verdict", "url_text", "_matched")
    judged = pages.drop(*[c for c in new if c != url_col]).withColumns(
        {"host": url_host(url), "path": url_path(url), "url_text": model_text(url)}).withColumn(
        "_matched", match_rule(F.col("host"), F.col("path"), rules))
    examples = judged.where("_matched is not null").groupBy(
        "url_text", (F.col("_matched.verdict") == "allow").alias("accepted")).agg(
        F.count(F.lit(1)).alias("n"))
    held_out = F.pmod(F.crc32("url_text"), F.lit(5)) == 0
    texts = judged.select("url_text").distinct()
    model = fit_ratio_model(examples.where(~held_out), texts, order)
    scores = score_texts(texts, model, order)
    cut = calibrate(examples.where(held_out).join(scores, "url_text"))
    out = judged.join(scores, "url_text", "left").withColumn(
        "score", F.coalesce("score", F.lit(0.0)))
    return out.withColumns({
        "rule": F.col("_matched.rule"),
        "verdict": F.coalesce("_matched.verdict", F.when(F.col("score") >= cut, "allow")
                              .otherwise("block"))}).drop("_matched", "url_text")
