import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialscope.llm.mixing import mix_sources
from trialscope.llm.token_counts import LongestMatch, read_vocabulary, vocabulary_path, with_token_counts
from trialscope.llm.toxicity import fit_toxicity


def _targets(sizes, weights, share):
    total, target, free = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while free and total > 1e-9:
        level = total / sum(weights[i] for i in free)
        above = {i for i in free if level * weights[i] >= 2 * sizes[i]}
        for i in above or free:
            target[i] = 2 * sizes[i] if above else level * weights[i]
        total -= sum(target[i] for i in above or free)
        free -= above or free
    return target


def test_mix_meets_targets(documents):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "b", "b", "b", "é", "Z", None])) for i in range(800)]
    rows += [(900, None, "a"), (901, "", "empty source"), (0, "w w", "a")]
    got = mix_sources(documents(rows), [3, 1, 2], 1.5).collect()
    names = sorted({s for _, _, s in rows if s is not None}) + [None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names]
    want = _targets(sizes, [[3, 1, 2][i % 3] for i in range(len(names))], 1.5)
    assert len(got) == len(rows) and max(r.copies for r in got) <= 2
    for name, size, target in zip(names, sizes, want):
        mine = [r for r in got if r.source == name]
        assert mine[0].source_size == size and mine[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 20
    assert mix_sources(documents(rows).limit(0), [3, 1, 2], 1.5).count() == 0


def test_longest_match_counts_like_a_greedy_search():
    rng = random.Random(6)
    tokens = {bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 7))) for _ in range(25)}
    automaton = LongestMatch(sorted(tokens))
    for _ in range(3000):
        word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(14)))
        rest, pieces = word, 0
        while rest:
            rest = rest[max((n for n in range(1, len(rest) + 1) if rest[:n] in tokens), default=1):]
            pieces += 1
        assert automaton.count(word) == pieces, word


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_token_counts_of_odd_texts(spark, documents):
    rows = [(0, None, "s"), (1, "", "s"), (2, "the", "s"), (3, "the  the\n", "s"), (4, "x" * 5000, "s")]
    counted = with_token_counts(documents(rows), read_vocabulary(spark, vocabulary_path()))
    got = [r.n_tokens for r in counted.orderBy("doc_id").collect()]
    assert got[:4] == [0, 0, 1, 2] and 0 < got[4] < 5000


def test_each_vocabulary_gives_its_own_counts(spark, documents):
    single = [bytes([b]) for b in range(256)]
    docs = documents([(0, "the theme", "s"), (0, "the theme", "s")]).withColumn("n_tokens", F.lit("old"))
    for words, want in (([b" the", b"me"], 3), ([b" t", b"he"], 6), ([b" the", b" theme"], 2)):
        assert [r.n_tokens for r in with_token_counts(docs, single + words).collect()] == [want] * 2
    assert with_token_counts(docs.limit(0), single).count() == 0


# Invented documents; the insults only serve to label them.
def _labelled(n):
    rng = random.Random(7)
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(40)]
        if toxic := i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["idiot", "Stupid!", f"zorgl{rng.randrange(50)}"])
        yield i, " ".join(words), f"s{i % 3}", int(toxic)


def test_toxicity_on_unseen_documents(spark, documents):
    rows = list(_labelled(1200))
    docs = documents([r[:3] for r in rows])
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    odd = documents([(6000, None, "s"), (6001, "", "s")])
    scored = fit_toxicity(docs, labels).score(docs.unionByName(odd).withColumn("prediction", F.lit("kept"))).collect()
    unseen = [(r.score >= 0.5) == bool(rows[r.doc_id][3]) for r in scored if r.doc_id < 5000 and r.doc_id % 3 == 0]
    assert sum(unseen) / len(unseen) > 0.9
    assert all(0 <= r.score <= 1 and r.prediction == "kept" for r in scored) and len(scored) == 1202
    assert fit_toxicity(docs, labels.limit(0)).score(docs).agg(F.max("score")).first()[0] == 0


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    rows = [r[:3] for r in _labelled(400) if r[3] == 0]
    item = " ".join(f"question{i}" for i in range(30))
    rows += [(1000 + i, rows[0][1], "s1") for i in range(3)] + [(2000, rows[1][1] + " " + item, "s0"), (None, "no id here", None)]
    toxic = [r for r in _labelled(400) if r[3]]
    documents(rows + [r[:3] for r in toxic]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[3]) for r in _labelled(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[1:4]:
        left.append(stage(spark, left[-1], str(tmp_path)))
        assert left[-1].columns == docs.columns
    ids = {r.doc_id for r in left[-1].select("doc_id").collect()}
    assert ids == {r[0] for r in rows + toxic} - {1000, 1001, 1002, 2000}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert not {r.doc_id for r in mixed.select("doc_id").distinct().collect()} & {1000, 1001, 1002, 2000}
