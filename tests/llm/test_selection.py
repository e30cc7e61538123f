import hashlib
import math
import random
import re
from itertools import permutations
from zlib import crc32

import pytest

from trialscope.llm.filter_audit import audit_filters, outcome_counts, quality_checks
from trialscope.llm.jobs import LICENCE_PHRASES
from trialscope.llm.licences import NOTICES, Notice, scan_notices
from trialscope.llm.resampling import resample_to_target

LABELS = "doc_id long, quality int, toxic int"


def _audit_by_hand(rows, labels, names="ABCDE"):
    """Applies every order of the filters to the documents themselves."""
    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None}
    docs = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any((j is None or j < i) and (t or "") == text for j, t, _ in rows)}
        docs.append((part or "", i, {f for f in names if fails[f]}))
    out, removed_in_all = {}, {}
    for part in {p for p, _, _ in docs}:
        for order in permutations(names):
            left = [(i, fails) for p, i, fails in docs if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                all_failing = sum(p == part and name in fails for p, _, fails in docs)
                left = [(i, fails) for i, fails in left if name not in fails]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), all_failing - len(gone), sum(p == part and fails == {name} for p, _, fails in docs),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {(p, o, s): (*v, removed_in_all[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_filter_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [" ".join([word() for _ in range(rng.choice([20, 120]))] * rng.choice([1, 1, 2])) for _ in range(25)]
    texts = [t.upper() if rng.random() < 0.2 else t + " $5 | #1" if rng.random() < 0.2 else t for t in texts]
    texts += [None, "", " \t\n", "\x0b" + texts[0], "x y " * 60, "É" * 30, "w " * 50_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)]
    rows += [rows[3], rows[3], (3, rows[7][1], "en"), (None, rows[5][1], "de"), (None, texts[1], "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 3)] + [(3, 1, 0), (6, 0, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(i, t, p, "old") for i, t, p in rows], "doc_id long, text string, lang string, outcome string")
    counts = outcome_counts(docs, spark.createDataFrame(labels, LABELS), quality_checks())
    got = audit_filters(counts, "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == _audit_by_hand(rows, labels)
    assert len(got) == 600 * 4
    empty = outcome_counts(docs.limit(0), spark.createDataFrame([], LABELS), quality_checks())
    assert audit_filters(empty, "ABCDE").count() == 0


def _features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(w.encode()) % 10_000 for w in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_equals_plain_counts(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ärger", "x y", "人工"]
    text = lambda n, k=300: rng.choice([" ", ", ", "\n--"]).join(rng.choices(vocabulary[:k], k=n))
    texts = [text(rng.choice([0, 1, 19, 20, 21, 60]), rng.choice([30, 303])) for _ in range(120)]
    texts += [None, "", "...", "long " * 40_000, texts[5]]
    target = [text(40, 30) for _ in range(20)] + [None, ""]
    rows = list(enumerate(texts)) + [(5, texts[5])]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, source in ((s, [x for _, x in rows]), (t, target)):
        for bucket in (b for x in source for b in _features(x)[1]):
            counts[bucket] += 1
    total_s, total_t = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in range(10_000)]
    want = []
    for i, x in rows:
        n_words, found = _features(x)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append((n_words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, i) for n_words, i, _, _, score in want if n_words >= 20)
    drawn = able[:25 * len(able) // 100]
    docs = documents([(i, x, "s") for i, x in rows]).withColumnRenamed("n_chars", "score")
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    got = resample_to_target(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in got) == sorted(w[1:] for w in want)
    assert sorted((r["rank"], -r.score, r.doc_id) for r in got if r["rank"]) == [(n, *d) for n, d in enumerate(drawn, 1)]
    assert resample_to_target(docs.limit(0), benchmark).count() == 0
    assert resample_to_target(docs, benchmark.limit(0)).count() == len(rows)


def test_notices_are_found_wherever_they_stand(documents):
    rng = random.Random(6)
    parts = [p.wording for p in LICENCE_PHRASES] + "cc by all rights reserved general public license of the".split()
    texts = [rng.choice([" ", "-", ".\n"]).join(rng.choices(parts, k=rng.choice([1, 5, 200]))).title() for _ in range(60)]
    texts += [None, "", "ccby", "all rights are reserved", "écc by", "CC BY" + " x" * 50_000 + " cc by"]
    got = {r.doc_id: r for r in scan_notices(documents([(i, t, "s") for i, t in enumerate(texts)]), LICENCE_PHRASES).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {(p.label, at) for p in LICENCE_PHRASES for at in range(len(words))
                  if words[at:at + len(p.wording.split())] == p.wording.split()}
        assert {(n.label, n.start) for n in got[i].notices} == places and len(got[i].notices) == len(places)
        assert got[i].n_words == len(words) and got[i].text == text and {n.likeness for n in got[i].notices} <= {1.0}
    assert sum(len(r.notices) for r in got.values()) > 500
    assert scan_notices(documents([]), LICENCE_PHRASES).count() == 0


def test_notices_need_all_key_phrases_nearby(documents):
    texts = {"Licensed under the Apache License, Version 2.0.": "apache-2.0", "The Apache license. We sell version 3.0.": "",
             "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
             "Licensed under CC BY-NC 4.0": "cc-by-nc", "Released under the MIT License": "mit",
             "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
             "that the following conditions are met:": "bsd"}
    got = scan_notices(documents([(i, t, "s") for i, t in enumerate(texts)]), NOTICES).orderBy("doc_id").collect()
    assert [",".join(n.label for n in r.notices) for r in got] == list(texts.values())
    assert got[0].notices[0].likeness == pytest.approx(1) and 0.8 < got[5].notices[0].likeness <= 1
    with pytest.raises(ValueError):
        scan_notices(documents([]), [Notice("x", "some words", ("other words",))])
