"""Follow-graph jobs: degree centrality, HITS scores, most followed accounts, and the
graph signals of trial users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.graph import degree_centrality, hits, top_followed
from trialscope.plans.common import COHORT_SQL, cohort, table


def follower_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree centrality of every account, parallel edges counted."""
    return degree_centrality(table(spark, data_dir, "follows"))


GRAPH_SQL = """
e AS (SELECT follower_uid AS s, target_uid AS d FROM follows
      WHERE follower_uid IS NOT NULL AND target_uid IS NOT NULL),
nodes AS (SELECT s AS uid FROM e UNION SELECT d FROM e),
n AS (SELECT count(*) AS n FROM nodes),
deg AS (
  SELECT x.uid,
    (SELECT count(DISTINCT s) FROM e WHERE e.d = x.uid) AS followers,
    (SELECT count(DISTINCT d) FROM e WHERE e.s = x.uid) AS followees,
    (SELECT count(*) FROM e WHERE e.d = x.uid) AS in_edges,
    (SELECT count(*) FROM e WHERE e.s = x.uid) AS out_edges
  FROM nodes x
)"""

FOLLOWER_DEGREE_CENTRALITY_SQL = f"""WITH {GRAPH_SQL}
SELECT uid, followers, followees, in_edges, out_edges,
  CASE WHEN n > 1 THEN in_edges / (n - 1) END AS in_centrality,
  CASE WHEN n > 1 THEN out_edges / (n - 1) END AS out_centrality
FROM deg, n"""


def follower_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub and authority scores of every account, parallel edges as weights."""
    return hits(table(spark, data_dir, "follows"))


def top_followed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with most distinct followers, with their raw edge counts."""
    return top_followed(table(spark, data_dir, "follows"), 10)


TOP_FOLLOWED_USERS_SQL = """
WITH t AS (
  SELECT target_uid, count(DISTINCT follower_uid) AS followers, count(*) AS edges
  FROM follows WHERE target_uid IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY followers DESC, edges DESC, target_uid))::INTEGER AS rank,
  target_uid, followers, edges
FROM t ORDER BY followers DESC, edges DESC, target_uid LIMIT 10"""


def follower_graph_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort user: follower and followee counts, degree centralities and hub score,
    0 for users outside the graph, with the outcome."""
    follows = table(spark, data_dir, "follows")
    deg = degree_centrality(follows)
    hub = hits(follows).select("uid", "hub")
    c = cohort(spark, data_dir).select("user_uid", "success")
    g = deg.join(hub, "uid", "left").withColumnRenamed("uid", "user_uid")
    out = c.join(g, "user_uid", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return out.select(
        "user_uid", "success",
        F.coalesce("followers", zero_l).alias("followers"),
        F.coalesce("followees", zero_l).alias("followees"),
        F.coalesce("in_centrality", zero_d).alias("in_centrality"),
        F.coalesce("out_centrality", zero_d).alias("out_centrality"),
        F.coalesce("hub", zero_d).alias("hub"))


FOLLOWER_GRAPH_DEGREES_SQL = f"""WITH {COHORT_SQL}, {GRAPH_SQL}
SELECT c.user_uid, c.success, coalesce(d.followers, 0) AS followers,
  coalesce(d.followees, 0) AS followees,
  coalesce(CASE WHEN n > 1 THEN d.in_edges / (n - 1) END, 0) AS in_centrality,
  coalesce(CASE WHEN n > 1 THEN d.out_edges / (n - 1) END, 0) AS out_centrality
FROM cohort c LEFT JOIN deg d ON d.uid = c.user_uid, n"""
