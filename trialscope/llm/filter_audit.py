"""How corpus filters overlap, and what each removes wherever it stands in the chain.

Every document passes or fails every filter. Spark counts the documents of each part by the
combination of these outcomes. With n filters the counts of a part form a tensor of n axes
with two places each: pass and fail. A step of a chain is a contraction of this tensor: along
each axis it takes the documents that pass, those that fail, or all. So no order of the
filters needs another look at the documents.

Null texts count as empty, a null part as the part without a name. Repeated labels of one
document count as one, which holds if any of them does; labels without an id count for none. Rows without an id come before all
others where copies are told from originals; rows with equal ids are no copies of each other.
An empty table has no parts and gives no rows. Of ``docs`` and ``labels`` only the named
columns are read.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_ID = -(1 << 63)
AUDIT_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def outcome_counts(docs: DataFrame, labels: DataFrame, checks: list[Column], id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, outcome, n, good, toxic): documents by the filters that they fail.

    ``checks`` are conditions on the columns of ``docs``, true where a document fails. One more
    filter follows them: it fails texts that a row with a smaller id has already. ``outcome``
    has a bit for each filter, the first one highest.
    """
    known = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("_good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("_toxic"))
    failed = reduce(lambda bits, check: bits * 2 + F.coalesce(check, F.lit(False)).cast("int"), checks, F.lit(0))
    slim = docs.select(F.col(id_col).alias("_id"), F.coalesce(part_col, F.lit("")).alias("part"), failed.alias("_failed"),
                       F.unhex(F.md5(F.coalesce(text_col, F.lit("")))).alias("_text"))
    kind = ["part", "_failed", "_good", "_toxic"]
    rows = slim.join(known, "_id", "left").fillna(False, ["_good", "_toxic"]).groupBy("_text", "_id", *kind).agg(
        F.count(F.lit(1)).alias("_n"))
    # Copies meet as counts: a text that a third of all rows have is a few rows here.
    place = F.coalesce("_id", F.lit(FIRST_ID))
    copies = rows.groupBy("_text", *kind).agg(F.sum("_n").alias("_n"), F.min(place).alias("_first"),
                                              F.min_by("_n", place).alias("_n_first"))
    is_first = F.col("_first") == F.min("_first").over(Window.partitionBy("_text"))
    split = copies.withColumn("_original", F.when(is_first, F.col("_n_first")).otherwise(0)).groupBy(*kind).agg(
        F.sum("_original").alias("_original"), F.sum(F.col("_n") - F.col("_original")).alias("_copied"))
    both = split.select(*kind, F.posexplode(F.array("_original", "_copied")).alias("_is_copy", "_n"))
    return both.groupBy("part", (F.col("_failed") * 2 + F.col("_is_copy")).alias("outcome")).agg(
        F.sum("_n").alias("n"), F.sum(F.when(F.col("_good"), F.col("_n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("_toxic"), F.col("_n")).otherwise(0)).alias("toxic"))


def contract(counts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (tallies, 2, 2, ...) under each of ``picks`` (rows, axes, 2), as (rows, tallies).

    A pick is (1, 0) for the documents that pass a filter, (0, 1) for those that fail, (1, 1) for all.
    """
    axes = string.ascii_lowercase[:picks.shape[1]]
    terms = ",".join(f"Z{axis}" for axis in axes)
    return np.einsum(f"Y{axes},{terms}->ZY", counts, *picks.transpose(1, 0, 2))


def audit_filters(counts: DataFrame, names: str) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``outcome_counts``.

    ``names`` has a letter for each filter. Of the documents of a part, ``kept`` remain after
    the step and ``removed`` go there; ``redundant`` fail its filter but went earlier;
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are the labelled ones among
    the removed. ``shapley`` sums what the filter removes over all orders.
    """
    orders = list(permutations(range(len(names))))
    steps = [(order, step) for order in orders for step in range(len(names))]
    at = np.array([order[step] for order, step in steps])

    def picks(before: tuple, here: tuple, after: tuple) -> np.ndarray:
        chosen = np.empty((len(steps), len(names), 2), dtype=np.int64)
        for row, (order, step) in enumerate(steps):
            chosen[row, list(order[:step])], chosen[row, order[step]], chosen[row, list(order[step + 1:])] = before, here, after
        return chosen

    passed, failed, either = (1, 0), (0, 1), (1, 1)
    kept_at, removed_at = picks(passed, passed, either), picks(passed, failed, either)
    failing, only_here = picks(either, failed, either), picks(passed, failed, passed)
    texts = ["".join(names[i] for i in order) for order, _ in steps]
    numbers = np.array([step + 1 for _, step in steps], dtype=np.int32)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        tallies = np.zeros((3, 2 ** len(names)), dtype=np.int64)
        tallies[:, rows["outcome"]] = rows[["n", "good", "toxic"]].to_numpy(np.int64).T
        tensor = tallies.reshape(3, *[2] * len(names))
        removed = contract(tensor, removed_at)
        in_all_orders = np.zeros(len(names), dtype=np.int64)
        np.add.at(in_all_orders, at, removed[:, 0])
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": texts, "step": numbers,
            "kept": contract(tensor[:1], kept_at)[:, 0], "removed": removed[:, 0],
            "redundant": contract(tensor[:1], failing)[:, 0] - removed[:, 0],
            "unique_fails": contract(tensor[:1], only_here)[:, 0],
            "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": in_all_orders[at]})

    return counts.groupBy("part").applyInPandas(audit, AUDIT_COLUMNS)


def quality_checks(text_col: str = "text") -> list[Column]:
    """Four filters, true where a text fails: too short, repetitive, shouting, or with marks of code and prices."""
    text = F.coalesce(text_col, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
