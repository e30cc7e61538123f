import random

import numpy as np
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.order_minhash import likeness, with_fingerprint
from trialscope.llm.simhash import near_duplicates, simhash


def _groups(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_long_chain_is_one_component(spark):
    nodes = list(range(300))
    random.Random(1).shuffle(nodes)
    links = list(zip(nodes, nodes[1:])) + [(500, 501), (501, 500), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {got[i] for i in range(300)} == {0} and got[501] == 500 and len(got) == 302


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([1, 5, 300]))]
        for j in range(rng.choice([1, 1, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text), "s"))
    rows += [(len(rows), None, "s"), (len(rows) + 1, "", "s"), (len(rows) + 2, " \t", None), (len(rows) + 3, "A B", "s"),
             (len(rows) + 4, "a\nb", "s")]
    prints = [simhash(t, 4) for _, t, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    assert [got[i].component_id for i in range(len(rows))] == _groups(len(rows), links)
    assert [got[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert len(set(_groups(len(rows), links))) > 20


def test_simhash_hashes_shingles_as_spark_does(spark):
    text = "One two THREE four five"
    hashed = spark.range(1).select(F.xxhash64(F.lit("one two three four")), F.xxhash64(F.lit("two three four five"))).first()
    assert simhash(text, 4) == int(np.int64(hashed[0] & hashed[1]).view(np.uint64))
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_order_minhash_sees_edits_and_moves(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1000)]
    text = " ".join(words)
    other = {"same": text, "edited": " ".join(words[:900] + ["x"] * 100), "moved": " ".join(words[500:] + words[:500]),
             "half": " ".join(words[:500] + [f"v{i}" for i in range(500)]), "none": "a b c d", "empty": "", "null": None,
             "short": "a"}
    rows = spark.createDataFrame([(k, v, text) for k, v in other.items()], "k string, text string, base string")
    both = with_fingerprint(with_fingerprint(rows, "text", "f"), "base", "g")
    got = {r.k: r for r in both.select("k", "f", likeness(F.col("f"), F.col("g")).alias("near")).collect()}
    near = {k: r.near for k, r in got.items()}
    assert near["same"] == 1 and 0.75 < near["edited"] < 1 and 0.3 < near["half"] < 0.7
    assert near["moved"] < near["edited"] and near["none"] == near["empty"] == near["short"] == 0
    assert got["empty"].f == got["null"].f == ""


def test_order_minhash_counts_repeats(spark):
    rows = spark.createDataFrame([("a b c",), ("a b c a b c a b c",)], "text string")
    prints = [r.f for r in with_fingerprint(rows, "text", "f").collect()]
    assert prints[0] != prints[1]


def test_order_minhash_tells_repetitive_texts_apart(spark):
    rng = random.Random(9)
    passage, other = ([f"w{rng.randrange(10**6)}" for _ in range(400)] for _ in range(2))
    pairs = {"number of repeats": (passage * 3, passage * 200), "swapped halves": (passage * 20 + other * 20, other * 20 + passage * 20),
             "one more repeat": (passage * 20, passage * 21)}
    rows = spark.createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b) in pairs.items()], "k string, a string, b string")
    both = with_fingerprint(with_fingerprint(rows, "a", "f"), "b", "g")
    near = {r.k: r.near for r in both.select("k", likeness(F.col("f"), F.col("g")).alias("near")).collect()}
    assert near["number of repeats"] < 0.3 and near["swapped halves"] < 0.9 < near["one more repeat"] < 1
