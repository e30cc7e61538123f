"""Mixing sources to target weights by entropy balancing.

The mix stays as close as it can, in relative entropy over words, to the corpus, while
each source gives its target number of words. The dual of this problem is convex, and its
solution tilts each document's rate exponentially by the constraints that it takes part in.
As every document counts for one source, the dual is a sum of one function per source;
Spark takes the Newton steps of all sources side by side.

Rates become whole copies by walking through a source in order of size and rounding the
running sum of the rates. Its words then differ from the target by at most one document,
its largest, and rounding one document the other way takes away most of that. Reruns agree, however the rows are spread.

A null source is a source of its own, last in order. Null texts have size 0. Rows with
equal ids count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.session import cut_lineage

NEWTON_STEPS = 100
#: Parts into which documents of one source and size are dealt, as there may be very many.
PARTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds target to (source, source_size): ``share`` of all words by weight, repeating in order of source.

    No target passes ``most`` times its source's size; what is above is shared anew. One
    short row per source is ordered in one place, no documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn(
        "_most", most * F.col("source_size"))
    everything = Window.partitionBy()
    # Sources reach their limit in this order. If those so far stay at theirs, the others get
    # _level words per unit of weight; the highest such level is the one that adds up.
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(filled), F.lit(0.0))
    levels = rows.withColumn("_level", rest / left)
    return levels.withColumn("target", F.least("_most", F.max("_level").over(everything) * F.col("_weight"))).drop(
        "_weight", "_most", "_level")


def balanced_rate(size: Column, target: Column) -> Column:
    """The rate exp(x) at the minimum of the dual size * exp(x) - target * x, by Newton steps."""
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                        lambda x, _: x + target / (size * F.exp(x)) - 1)
    return F.when((size > 0) & (target > 0), F.exp(steps)).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: int = 2, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row: how often the mix takes it."""
    rows = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")).withColumn(
        "_part", F.pmod(F.xxhash64("_id"), F.lit(PARTS))))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sizes, weights, share, most).withColumn(
        "_rate", balanced_rate(F.col("source_size"), F.col("target")))
    cell = ["source", "size", "_part"]
    # A source's running count takes one row per size, as its documents may be very many.
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    by_size = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_smaller"))
    by_size = by_size.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    earlier = Window.partitionBy("source", "size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cells = cells.join(by_size, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        *[F.col(c).alias(f"_cell{i}") for i, c in enumerate(cell)], (F.col("_smaller") + F.col("_earlier")).alias("_before"),
        "source_size", "target", "_rate")
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*cell).orderBy("_id")))
    same = [F.col(c).eqNullSafe(F.col(f"_cell{i}")) for i, c in enumerate(cell)]
    place = F.col("_before") + F.col("_place")
    copies = F.floor(place * F.col("_rate") + 0.5) - F.floor((place - 1) * F.col("_rate") + 0.5)
    rounded = cut_lineage(placed.join(cells, same).select(
        *placed.columns, "source_size", "target", "_rate", F.least(copies, F.lit(most)).cast("int").alias("copies")))
    return _corrected(rounded).withColumnRenamed("_id", id_col).select(
        id_col, "source", "size", "source_size", "target", "copies")


def _corrected(rounded: DataFrame) -> DataFrame:
    """Rounds one document per source the other way, the one that brings the source closest to its target."""
    off = rounded.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_off")).withColumnRenamed("source", "_source")
    rows = rounded.join(off, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    turned = F.when((F.col("_off") > 0) & (F.col("copies") < F.col("_rate")), 1).when(
        (F.col("_off") < 0) & (F.col("copies") > F.col("_rate")), -1)
    row = F.struct(F.abs(F.col("_off") - turned * F.col("size")).alias("left"), "size", "_part", "_place", turned.alias("turn"))
    best = rows.where(turned.isNotNull() & (F.abs(F.col("_off") - turned * F.col("size")) < F.abs("_off"))).groupBy(
        F.col("source").alias("_source")).agg(F.min(row).alias("_best"))
    joined = rounded.join(best, F.col("source").eqNullSafe(F.col("_source")), "left")
    is_best = F.coalesce(*[(F.struct("size", "_part", "_place") == F.struct("_best.size", "_best._part", "_best._place"))],
                         F.lit(False))
    return joined.withColumn("copies", F.col("copies") + F.when(is_best, F.col("_best.turn")).otherwise(0))
