import numpy as np
import pytest

from tables import assert_same_rows, duck, sf_dir
from trialscope.operators.graph import hits
from trialscope.plans import graph_reports as gr

CASES = [
    (gr.follower_degree_centrality, gr.FOLLOWER_DEGREE_CENTRALITY_SQL),
    (gr.top_followed_users, gr.TOP_FOLLOWED_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


def numpy_hits(pairs, max_iter=100, tol=1e-8):
    nodes = sorted({u for p in pairs for u in p})
    idx = {u: i for i, u in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d in pairs:
        m[idx[s], idx[d]] += 1
    hub = np.full(len(nodes), 1.0 / len(nodes))
    auth = None
    for _ in range(max_iter):
        auth = m.T @ hub
        auth = auth / auth.sum()
        new = m @ auth
        new = new / new.sum()
        change = np.abs(new - hub).sum()
        hub = new
        if change < tol:
            break
    return {u: (hub[i], auth[i]) for u, i in idx.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hits_matches_numpy(spark, scale):
    d = sf_dir(scale)
    pairs = duck(d).sql("SELECT follower_uid, target_uid FROM follows "
                        "WHERE follower_uid IS NOT NULL AND target_uid IS NOT NULL").fetchall()
    expected = numpy_hits(pairs)
    got = {r["uid"]: (r["hub"], r["authority"]) for r in gr.follower_hits(spark, d).collect()}
    assert set(got) == set(expected)
    for u, (h, a) in expected.items():
        assert got[u][0] == pytest.approx(h, rel=1e-4, abs=1e-9)
        assert got[u][1] == pytest.approx(a, rel=1e-4, abs=1e-9)
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0)
    assert sum(v[1] for v in got.values()) == pytest.approx(1.0)


def test_hits_parallel_edges_and_isolated_roles(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 2), (2, 4), (5, 5)],
                                  "follower_uid long, target_uid long")
    got = {r["uid"]: (r["hub"], r["authority"]) for r in hits(edges).collect()}
    exp = numpy_hits([(1, 2), (1, 2), (3, 2), (2, 4), (5, 5)])
    for u in exp:
        assert got[u][0] == pytest.approx(exp[u][0], rel=1e-4, abs=1e-9)
        assert got[u][1] == pytest.approx(exp[u][1], rel=1e-4, abs=1e-9)
    assert got[4][0] == 0.0
    assert got[1][1] == 0.0


def test_graph_signals_degrees_match_sql(spark):
    d = sf_dir("sf0.01")
    df = gr.follower_graph_signals(spark, d).drop("hub")
    assert_same_rows(df, gr.FOLLOWER_GRAPH_DEGREES_SQL, d)
