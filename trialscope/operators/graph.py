"""Follow-graph operators: degree centrality and HITS hub / authority scores.

The graph is an edge DataFrame. Degrees are partially aggregated group-bys, so
an account with millions of followers is counted map-side first. HITS is a
power iteration of two joins and two group-bys per round; the score table is
checkpointed to the cluster's checkpoint folder every few rounds to keep the
plan short, and only scalars (normalisers and the change) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.session import cut_lineage


def edge_weights(edges: DataFrame, src: str = "follower_uid", dst: str = "target_uid"
                 ) -> DataFrame:
    """(src, dst, weight): parallel edges collapsed into a count."""
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def nodes_of(edges: DataFrame, src: str = "follower_uid", dst: str = "target_uid") -> DataFrame:
    return (edges.select(F.col(src).alias("uid")).unionByName(edges.select(F.col(dst).alias("uid")))
            .where(F.col("uid").isNotNull()).distinct())


def degree_centrality(edges: DataFrame, src: str = "follower_uid", dst: str = "target_uid"
                      ) -> DataFrame:
    """Per node: distinct followers and followees, in- and out-edge counts (parallel edges
    counted), and degree / (n - 1), null when n = 1."""
    w = edge_weights(edges, src, dst)
    nodes = nodes_of(edges, src, dst)
    n = nodes.count()
    incoming = w.groupBy(F.col("dst").alias("uid")).agg(
        F.count(F.lit(1)).alias("followers"), F.sum("weight").alias("in_edges"))
    outgoing = w.groupBy(F.col("src").alias("uid")).agg(
        F.count(F.lit(1)).alias("followees"), F.sum("weight").alias("out_edges"))
    out = nodes.join(incoming, "uid", "left").join(outgoing, "uid", "left")
    denom = F.lit(float(n - 1)) if n > 1 else F.lit(None).cast("double")
    zero = F.lit(0).cast("long")
    return out.select(
        "uid",
        F.coalesce(F.col("followers"), zero).cast("long").alias("followers"),
        F.coalesce(F.col("followees"), zero).cast("long").alias("followees"),
        F.coalesce(F.col("in_edges"), zero).cast("long").alias("in_edges"),
        F.coalesce(F.col("out_edges"), zero).cast("long").alias("out_edges"),
        (F.coalesce(F.col("in_edges"), zero) / denom).alias("in_centrality"),
        (F.coalesce(F.col("out_edges"), zero) / denom).alias("out_centrality"))


def _scaled(raw: DataFrame, value: str, name: str) -> DataFrame:
    """Scales a score column to sum 1 (all 0 when the total is 0)."""
    total = raw.agg(F.sum(value)).collect()[0][0] or 0.0
    scaled = F.col(value) / F.lit(total) if total else F.lit(0.0)
    return raw.select("uid", scaled.alias(name))


def _authority_raw(w: DataFrame, hub: DataFrame) -> DataFrame:
    """Unscaled authority: sum of w x hub over each node's in-edges."""
    return (w.join(hub.withColumnRenamed("uid", "src"), "src")
            .groupBy(F.col("dst").alias("uid"))
            .agg(F.sum(F.col("weight") * F.col("hub")).alias("a")))


def _hub_raw(w: DataFrame, auth: DataFrame, value: str) -> DataFrame:
    """Unscaled hub: sum of w x authority over each node's out-edges."""
    return (w.join(auth.withColumnRenamed("uid", "dst"), "dst")
            .groupBy(F.col("src").alias("uid"))
            .agg(F.sum(F.col("weight") * F.col(value)).alias("h")))


def hits(edges: DataFrame, src: str = "follower_uid", dst: str = "target_uid",
         max_iter: int = 100, tol: float = 1e-8, checkpoint_every: int = 5) -> DataFrame:
    """Hub and authority scores (Kleinberg's power iteration), parallel edges as weights.

    Starting from equal hubs, each round sets authority(v) = sum of w x hub(u)
    over in-edges and hub(u) = sum of w x authority(v) over out-edges, each
    scaled to sum 1. Stops when the hub vector moves less than ``tol`` in total
    absolute value, or after ``max_iter`` rounds. Nodes without out-edges
    have hub 0, without in-edges authority 0.

    Scaling the authorities does not change the scaled hubs, so a round is one
    pass: two joins and two group-bys give the unscaled hubs, and a single
    aggregation over them returns both their total (for scaling) and the change
    of the previous round, so convergence is seen one round late and that extra
    round is discarded. Hub tables are cached between rounds and written to the
    checkpoint folder every ``checkpoint_every`` rounds, which cuts the lineage
    and survives lost executors.
    """
    w = edge_weights(edges, src, dst).persist()
    nodes = nodes_of(edges, src, dst).persist()
    n = nodes.count()
    zero = F.lit(0.0)
    hubs = [nodes.select("uid", F.lit(1.0 / max(n, 1)).alias("hub"))]
    raws = []
    for step in range(1, max_iter + 1):
        raw = _hub_raw(w, _authority_raw(w, hubs[-1]), "a")
        if step % checkpoint_every == 0:
            raw = cut_lineage(raw)
        else:
            raw = raw.persist()
        joined = raw.join(hubs[-1].withColumnRenamed("hub", "prev"), "uid", "full")
        if len(hubs) > 1:
            joined = joined.join(hubs[-2].withColumnRenamed("hub", "prev2"), "uid", "full")
            moved = F.sum(F.abs(F.coalesce(F.col("prev"), zero)
                                - F.coalesce(F.col("prev2"), zero)))
        else:
            moved = F.lit(None).cast("double")
        r = joined.agg(F.sum("h").alias("total"), moved.alias("moved")).collect()[0]
        if r["moved"] is not None and r["moved"] < tol:
            raw.unpersist()
            break
        total = r["total"] or 0.0
        scaled = F.col("h") / F.lit(total) if total else zero
        hubs.append(raw.select("uid", scaled.alias("hub")))
        raws.append(raw)
        if len(raws) > 3:
            raws.pop(0).unpersist()
    hub, used = hubs[-1], hubs[-2] if len(hubs) > 1 else hubs[-1]
    auth = _scaled(_authority_raw(w, used), "a", "authority")
    return (nodes.join(hub, "uid", "left").join(auth, "uid", "left")
            .select("uid", F.coalesce(F.col("hub"), zero).alias("hub"),
                    F.coalesce(F.col("authority"), zero).alias("authority")))


def top_followed(edges: DataFrame, k: int = 10, src: str = "follower_uid",
                 dst: str = "target_uid") -> DataFrame:
    """The ``k`` targets with most distinct followers (then more edges, smaller id)."""
    per = (edges.where(F.col(dst).isNotNull())
           .groupBy(F.col(dst).alias("target_uid"))
           .agg(F.count_distinct(F.col(src)).alias("followers"),
                F.count(F.lit(1)).alias("edges")))
    order = [F.desc("followers"), F.desc("edges"), F.asc("target_uid")]
    top = per.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "target_uid", "followers", "edges")
