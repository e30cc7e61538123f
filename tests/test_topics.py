import numpy as np

from tables import sf_dir
from trialscope.models.topics import nmf
from trialscope.operators.text import english_stop_words
from trialscope.plans import text_reports as tx


def test_nmf_cost_never_rises_and_factors_stay_non_negative(spark):
    rng = np.random.default_rng(0)
    rows = [(d, f"t{t}", float(v)) for d in range(30) for t in range(12)
            for v in [rng.random()] if v > 0.4]
    x = spark.createDataFrame(rows, "doc long, term string, x double")
    w, h, costs = nmf(x, k=3, max_iter=12)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert all(v >= 0 for r in w.collect() for v in r["f"])
    assert all(v >= 0 for r in h.collect() for v in r["f"])


def test_nmf_converges_to_planted_topics(spark):
    rng = np.random.default_rng(3)
    topic = rng.integers(0, 4, 80)
    weights = (rng.random(80) + 0.5)[:, None] * np.where(np.arange(24) % 4 == topic[:, None], np.linspace(0.2, 1, 24), 0)
    rows = [(d, f"t{t}", float(v)) for d, row in enumerate(weights) for t, v in enumerate(row) if v]
    w, _, costs = nmf(spark.createDataFrame(rows, "doc long, term string, x double"), k=4)
    assert costs[-1] < 2e-3 * (weights ** 2).sum() and 1 < len(costs) < 100
    found = {r.doc: int(np.argmax(r.f)) for r in w.collect()}
    assert len({(found[d], topic[d]) for d in found}) == 4
    _, _, short = nmf(spark.createDataFrame(rows, "doc long, term string, x double"), k=2)
    assert short[-2] - short[-1] <= 2e-3 * short[-2] and short[-1] > costs[-1]


def test_class_topics_cover_every_described_class(spark):
    d = sf_dir("sf0.001")
    out = tx.class_topic_discovery(spark, d, k=4, max_iter=5).collect()
    described = tx.class_description_tfidf(spark, d).select("class_id").distinct().count()
    assert len(out) == described
    for r in out:
        assert 0 <= r["topic"] < 4
        assert r["top_terms"] and len(r["top_terms"]) <= 10


def test_topics_hold_no_english_stop_words(spark):
    stops = {"how", "what", "if", "can", "the", "don"}
    assert stops <= set(english_stop_words())
    topics = tx.class_topic_discovery(spark, sf_dir("sf0.01"), k=6, max_iter=4).select("top_terms").distinct().collect()
    assert topics and not stops & {term for r in topics for term in r.top_terms}
