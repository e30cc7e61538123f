import math
import re

import pytest

from tables import assert_same_rows, duck, sf_dir
from trialscope.plans import text_reports as tx
from trialscope.plans.common import cohort

CASES = [
    (tx.html_strip, tx.HTML_STRIP_SQL),
    (tx.class_description_tfidf, tx.CLASS_DESCRIPTION_TFIDF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same_rows(job(spark, d), sql, d)


NEG = {"not", "never", "no", "isn't", "wasn't", "don't", "didn't"}


def brute_force_sentiment(text, lexicon):
    text = re.sub(r"<[^<>]*>", "", text).lower()
    toks = [t.strip('.,!?;:"()') for t in re.split(r"\s+", text)]
    toks = [t for t in toks if t]
    vals = []
    for i, t in enumerate(toks):
        v = lexicon.get(t, 0.0)
        if any(p in NEG for p in toks[max(0, i - 3):i]):
            v *= -0.74
        vals.append(v)
    if not toks:
        return 0.0, 1.0, 0.0, 0.0
    s = sum(vals)
    pos = sum(1 for v in vals if v > 0) / len(toks)
    neg = sum(1 for v in vals if v < 0) / len(toks)
    return neg, 1 - pos - neg, pos, s / math.sqrt(s * s + 15)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sentiment_matches_brute_force(spark, scale):
    d = sf_dir(scale)
    con = duck(d)
    lex = dict(con.sql("SELECT token, valence FROM word_valence").fetchall())
    comments = con.sql("SELECT id, comment FROM comments WHERE comment IS NOT NULL").fetchall()
    got = {r["id"]: r for r in tx.comment_sentiment(spark, d).collect()}
    assert len(got) == len(comments)
    for cid, text in comments:
        exp = brute_force_sentiment(text, lex)
        r = got[cid]
        for a, b in zip((r["neg"], r["neu"], r["pos"], r["compound"]), exp):
            assert abs(a - b) < 1e-9, (cid, text, exp, r)


def test_sentiment_of_each_user_is_the_mean_of_their_comments(spark):
    d = sf_dir("odd")
    comments = tx.comment_sentiment(spark, d).toPandas().rename(columns={"user_id": "user_uid"})
    want = cohort(spark, d).select("user_uid", "success").toPandas().merge(comments.dropna(subset="user_uid"), on="user_uid")
    want = want.groupby(["user_uid", "success"])[["neg", "neu", "pos", "compound"]].mean()
    got = tx.comment_sentiment_by_outcome(spark, d).toPandas()
    assert len(got) == 4 * len(want) > 0
    for r in got.itertuples():
        assert r.value == pytest.approx(want.loc[(r.user_uid, r.success), r.metric], abs=1e-12)


def test_sentiment_rules_on_made_up_comments(spark):
    # Invented comments and lexicon for the test.
    docs = spark.createDataFrame(
        [(1, 10, "<p>Great class!</p>"), (2, 10, "not great, not good"),
         (3, 11, "   "), (4, 11, None), (5, 12, "GOOD good (good)")],
        "id long, user_id long, comment string")
    lexicon = spark.createDataFrame([("great", 3.0), ("good", 2.0)], "token string, valence double")
    from trialscope.operators.text import sentiment
    out = {r["id"]: r for r in sentiment(docs, lexicon, "id", "comment").collect()}
    assert set(out) == {1, 2, 3, 5}
    assert out[1]["pos"] == 0.5 and abs(out[1]["compound"] - 3 / math.sqrt(24)) < 1e-12
    s = -0.74 * 3 - 0.74 * 2
    assert abs(out[2]["compound"] - s / math.sqrt(s * s + 15)) < 1e-12
    assert out[2]["neg"] == 0.5
    assert out[3]["compound"] == 0 and out[3]["neu"] == 1
    assert out[5]["pos"] == 1.0


def test_topic_flags_mark_one_topic_per_class_with_terms(spark, tmp_path):
    # Invented classes for the test: two share their terms, two have none.
    rows = [(1, "<b>Watercolor</b> painting basics"), (2, "watercolor PAINTING basics"), (3, None), (4, "the and"),
            (5, "guitar chords rhythm"), (6, "guitar rhythm practice"), (7, "painting portraits")]
    spark.createDataFrame([(i, t, None, None) for i, t in rows],
                          "class_id long, description string, is_top_teacher boolean, create_time timestamp"
                          ).write.parquet(str(tmp_path / "classes.parquet"))
    got = {r["class_id"]: list(r)[3:] for r in tx.class_topic_flags(spark, str(tmp_path), k=3).collect()}
    assert {i: sum(flags) for i, flags in got.items()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1}
    assert got[1] == got[2]
    assert len({tuple(got[i]) for i in (1, 5)}) == 2
