"""Running totals, row positions and exact quantiles over ordered data, without a global window.

A window with no partition key (or with a handful of keys, such as three
segments) sorts all rows in one task. These helpers cut the order into value
blocks at approximate quantile boundaries, compute running totals inside each
block in parallel, and add each block's offset from a small table of block
totals. The result is exact; only the block sizes are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.session import cut_lineage

DEFAULT_BLOCKS = 64


def _block_bounds(df: DataFrame, order_col: str, blocks: int) -> list[float]:
    if blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000)
                 .alias("b")).collect()[0]
    bounds = row["b"] or []
    return sorted(set(float(b) for b in bounds if b is not None))


def with_value_block(df: DataFrame, order_col: str, blocks: int = DEFAULT_BLOCKS,
                     name: str = "_block") -> DataFrame:
    """Adds the index of the value block holding ``order_col``: rows with equal values
    share a block, and every row of block i orders before every row of block i + 1."""
    bounds = _block_bounds(df, order_col, blocks)
    if not bounds:
        return df.withColumn(name, F.lit(0))
    arr = F.array(*[F.lit(b) for b in bounds])
    v = F.col(order_col).cast("double")
    return df.withColumn(name, F.size(F.filter(arr, lambda b: b < v)))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                   tie_cols: list[str] = (), descending: bool = False,
                   blocks: int = DEFAULT_BLOCKS, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``value_cols`` per group, in ``order_col`` order.

    Without ``tie_cols`` rows with equal ``order_col`` all receive the total up
    to and including their value (SQL RANGE frame). With ``tie_cols`` the order
    is made total by them and each row receives its own position (ROWS frame).
    ``order_col`` must be numeric; ``group_cols`` should be few (segments),
    since the table of block offsets has one row per group and block.
    """
    group_cols = list(group_cols)
    tie_cols = list(tie_cols)
    key = F.col(order_col).cast("double")
    signed = "_ord"
    data = df.withColumn(signed, -key if descending else key)
    data = with_value_block(data, signed, blocks)
    totals = data.groupBy(*group_cols, "_block").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in value_cols])
    prior = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_block",
                            *[F.coalesce(F.sum(f"_bt_{c}").over(prior), F.lit(0))
                              .alias(f"_off_{c}") for c in value_cols])
    inner = Window.partitionBy(*group_cols, "_block")
    if tie_cols:
        inner = inner.orderBy(F.col(signed), *[F.col(c) for c in tie_cols]).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    else:
        inner = inner.orderBy(F.col(signed)).rangeBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    local = data.select("*", *[F.sum(c).over(inner).alias(f"_in_{c}") for c in value_cols])
    out = local.join(offsets, [*group_cols, "_block"], "inner")
    for c in value_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_in_{c}") + F.col(f"_off_{c}"))
    drop = [signed, "_block"] + [f"_in_{c}" for c in value_cols] + [f"_off_{c}"
                                                                   for c in value_cols]
    return out.drop(*drop)


def row_positions(df: DataFrame, group_cols: list[str], order_col: str, tie_cols: list[str],
                  name: str = "position", blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """1-based position of each row within its group in (order_col, tie_cols) order."""
    rows = cut_lineage(df.withColumn("_one", F.lit(1).cast("long")))
    out = running_totals(rows, group_cols, order_col,
                         ["_one"], tie_cols=tie_cols, blocks=blocks)
    return out.withColumnRenamed("_one_cum", name).drop("_one")


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], blocks: int = DEFAULT_BLOCKS,
                    weight: str | None = None) -> DataFrame:
    """Exact quantiles per group, linear interpolation at rank p x (n - 1) (0-based).

    Values are first counted per distinct value (``weight`` names a column that
    already holds such counts), then ranked with block running totals; the
    wanted order statistics are fetched by a join on the group and the rank
    range. Nulls are ignored. Returns (group_cols..., p, value).
    """
    group_cols = list(group_cols)
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    # Written once: block bounds, totals and ranks all read the counts, not the rows behind them.
    vals = cut_lineage(df.where(F.col(value_col).isNotNull()).groupBy(
        *group_cols, F.col(value_col).cast("double").alias("_v")).agg(
        count.cast("long").alias("_n")))
    ranked = running_totals(vals, group_cols, "_v", ["_n"], blocks=blocks)
    ranked = ranked.select(*group_cols, "_v", (F.col("_n_cum") - F.col("_n")).alias("_lo"),
                           F.col("_n_cum").alias("_hi"))
    sizes = vals.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    wanted = sizes.select(*group_cols, "_size",
                          F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = F.col("p") * (F.col("_size") - 1)
    wanted = wanted.select(*group_cols, "p", pos.alias("_pos"),
                           F.floor(pos).cast("long").alias("_r0"),
                           F.ceil(pos).cast("long").alias("_r1"))
    gk = [f"_g{i}" for i in range(len(group_cols))]
    ends = wanted.select(*[F.col(g).alias(k) for g, k in zip(group_cols, gk)], "p", "_pos",
                         "_r0", F.explode(F.array(F.col("_r0"), F.col("_r1"))).alias("_r"))
    if not group_cols:
        ends = F.broadcast(ends)  # two rows per probability
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group_cols, gk)] + [
        F.col("_r") >= F.col("_lo"), F.col("_r") < F.col("_hi")]
    hit = ranked.join(ends, cond, "inner").select(
        *[F.col(k).alias(g) for g, k in zip(group_cols, gk)], "p", "_pos", "_r0", "_r", "_v")
    agg = hit.groupBy(*group_cols, "p", "_pos", "_r0").agg(
        F.min(F.struct("_r", "_v")).alias("_a"), F.max(F.struct("_r", "_v")).alias("_b"))
    value = F.col("_a._v") + (F.col("_pos") - F.col("_r0")) * (F.col("_b._v") - F.col("_a._v"))
    return agg.select(*group_cols, "p", value.alias("value"))
