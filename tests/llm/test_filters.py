import random
import re

from pyspark.sql import functions as F

from trialscope.llm.decontamination import find_leaks
from trialscope.llm.line_spread import remove_widespread_lines
from trialscope.llm.pseudonyms import permute_number, pseudonymise
from trialscope.llm.url_filter import Rule, filter_urls


def _luhn(digits):
    d = [int(c) for c in reversed(digits)]
    return sum(d[::2] + [sum(divmod(2 * x, 10)) for x in d[1::2]]) % 10 == 0


def test_pseudonyms_keep_format_and_link_values(spark):
    # All values are invented.
    texts = ["4111 1111 1111 1111 and 4111-1111-1111-1111.", "ann.b7@mail.example.com", "+1 (017) 555-7713, (017) 555-7713",
             "1.2.3.4 and 300.1.1.1", "2020-02-29 29.02.2020 2020-02-31", None, "", "\x01\x02e 4111111111111111 \x01"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    a, b = re.findall(r"\d[\d -]{17}\d", got[0].text)
    assert a.replace(" ", "") == b.replace("-", "") != "4" + "1" * 15 and _luhn(a.replace(" ", ""))
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com", got[1].text) and got[1].text != texts[1]
    phones = got[2].text.split(", ")
    assert phones[0] == "+1 " + phones[1] and phones[1] != "(017) 555-7713"
    assert got[3].text.endswith(" and 300.1.1.1") and not got[3].text.startswith("1.2.3.4 ")
    day, same, wrong = got[4].text.split()
    assert day.split("-")[::-1] == same.split(".") and day != "2020-02-29" and wrong == "2020-02-31"
    assert got[5].text is None and got[6].text == ""
    assert got[7].text == f"\x01\x02e {a.replace(' ', '')} \x01"
    assert [got[i].n_private for i in range(8)] == [2, 1, 2, 1, 2, 0, 0, 1]


def test_pseudonyms_link_values_however_they_are_written(spark):
    # All values are invented.
    texts = ["+1 (017) 555-7713", "+10175557713", "+1 017 555 7713", "+1-017-555-7713", "+4917055577131", "+49 170 55577131",
             "Ann.B7@mail.example.com", "ann.b7@mail.example.com", "at 1700000000000 and 1700000000003", "order 4111111111111112"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_private string")
    got = [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    digits = [re.sub(r"\D", "", t) for t in got]
    assert len(set(digits[:4])) == 1 and digits[0][0] == "1" and digits[0] != "10175557713"
    assert digits[4] == digits[5] != "4917055577131" and digits[4].startswith("49")
    assert got[6].lower() == got[7] != texts[7] and re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z]\d@mail\.example\.com", got[6])
    assert got[8:] == texts[8:]
    assert pseudonymise(docs.limit(0), "key").count() == 0


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(27 * 31).select(permute_number(F.col("id"), 27, 31, "key", "test").alias("p"))
    assert sorted(r.p for r in numbers.collect()) == list(range(27 * 31))


def test_leaks_survive_replaced_words(spark, documents):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**5)}" for _ in range(n)]
    item, filler = words(40), words(400)
    changed = [("x" if i in (7, 20, 33) else w) for i, w in enumerate(item)]
    rows = [(1, " ".join(filler[:50] + item + filler[50:]), "s"), (2, ", ".join(filler + changed).upper(), "s"),
            (3, " ".join(filler), "s"), (4, " ".join(filler[:90] + item[:25] + filler[90:]), "s"), (5, None, "s"), (6, "", "s"),
            (7, " ".join(item[:8] + filler), "s"), (8, " ".join(item[::2] * 3), "s")]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()}
    assert got == {(1, 10), (2, 10), (4, 10)}
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_a_whole(spark, documents):
    items = {20: "one two three four five", 21: "Six, seven; eight nine ten eleven!", 22: "one two three four", 23: "eight nine ten eleven twelve"}
    rows = [(1, "zero one two three four five six seven eight nine ten eleven", "s"), (2, "ONE two - three four FIVE. " * 2, "s"),
            (3, "one two three four x five", "s"), (4, None, "s"), (5, "five", "s")]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_hits, r.overlap) for r in find_leaks(documents(rows), benchmark).collect()}
    assert got == {(1, 20, 1, 1.0), (1, 21, 1, 1.0), (2, 20, 2, 1.0)}


def _best_stretch(text, item):
    """The largest share of agreeing words, by comparing all places of both texts."""
    best = 0
    for shift in range(11 - len(item), len(text) - 10):
        same = [text[i + shift] == w for i, w in enumerate(item) if 0 <= i + shift < len(text)]
        for place in range(len(same) - 10) if any(same) else ():
            stretch = same[max(place - 10, 0):place + 21]
            best = max(best, sum(stretch) / len(stretch))
    return best


def test_leaks_match_a_search_of_all_places(spark, documents):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**4)}" for _ in range(n)]
    items, texts = [words(n) for n in range(15, 61, 3)], []
    for item in items:
        for first in range(5):
            texts.append([("x" if i % 5 == first else w) for i, w in enumerate(item)])
        for part in (0.2, 0.2, 0.2, 0.25, 0.3):
            replaced = rng.sample(range(len(item)), int(part * len(item)))
            texts.append([("x" if i in replaced else w) for i, w in enumerate(item)])
    texts = [words(rng.choice([0, 30])) + t + words(rng.choice([0, 30])) for t in texts]
    best = {(i, j): _best_stretch(t, item) for i, t in enumerate(texts) for j, item in enumerate(items)}
    want = {k: share for k, share in best.items() if share >= 0.8}
    benchmark = spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)], "item_id long, text string")
    got = find_leaks(documents([(i, " ".join(t), "s") for i, t in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.overlap for r in got} == want and 100 < len(want) < len(texts)


def test_widespread_lines_go_and_copies_stay(documents):
    notice = "all rights are reserved by us"
    own = lambda i: f"this page number {i} has a text of its own that is long enough\nand a second line {i} to go with it"
    rows = [(i, f"{own(i)}\n {notice.upper()} ", f"s{i}") for i in range(3)]
    rows += [(10 + i, own("copy"), f"s{i}") for i in range(4)]
    rows += [(20 + i, f"{own(i + 20)}\nstands on one site only though often", "s0") for i in range(5)]
    rows += [(30 + i, f"{own(i + 30)}\ntoo short", f"s{i}") for i in range(4)]
    rows += [(40, None, "s0"), (41, "", "s1"), (42, f"{own(42)}\n{notice}", None), (42, f"{own(42)}\n{notice}", None)]
    got = [(r.doc_id, r.text, r.n_removed) for r in remove_widespread_lines(documents(rows)).collect()]
    cut = {i: own(i) for i in (0, 1, 2, 42)}
    assert sorted(got, key=lambda r: r[0]) == [(i, cut.get(i, t), int(i in cut)) for i, t, _ in rows]


def test_pages_of_mostly_boilerplate_are_cut(documents):
    notices = ["all rights are reserved by us", "read our terms before you use this site"]
    rows = [(i, "\n".join([notices[0], f"page {i}", notices[1]]), f"s{i}") for i in range(4)]
    story = [f"line {n} of a long story that many sites have copied" for n in range(12)]
    rows += [(10 + i, "\n".join(story + [f"posted {i}"]), f"s{i}") for i in range(4)]
    rows += [(20, notices[0], "s0")]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_widespread_lines(documents(rows)).collect()}
    assert got == {i: (f"page {i}", 2) for i in range(4)} | {i: (t, 0) for i, t, _ in rows[4:8]} | {20: ("", 1)}


def test_boilerplate_without_spaces_is_cut(documents):
    notice, short = "このサイトの利用規約をお読みください。", "次の頁へ"
    rows = [(i, f"第{i}頁には自分の文章があります、他とは違う文章です{i}\n{notice}\n{short}", f"s{i}") for i in range(4)]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_widespread_lines(documents(rows)).collect()}
    assert got == {i: (text.replace(f"\n{notice}", ""), 1) for i, text, _ in rows}


def test_urls(spark):
    rules = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block"), Rule("net", "/", "block")]
    urls = [f"https://good{i}.com/news/{i}" for i in range(40)] + [f"http://casino{i}.net/win-{i}" for i in range(40)]
    urls += ["https://WWW.Bad.com/x/1?y#z", "https://notbad.com/x/1", "http://casino5.org/win-5", "https://good5.org/news/5",
             None, "", "no scheme", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("score", F.lit("old"))
    got = {r.url: r for r in filter_urls(pages, rules).collect()}
    assert (got[urls[80]].host, got[urls[80]].path, got[urls[80]].rule) == ("www.bad.com", "/x/1", "bad.com/x/")
    assert got[urls[80]].verdict == "block" and got[urls[81]].rule == "com/"
    assert got["http://casino5.org/win-5"].verdict == "block" and got["https://good5.org/news/5"].verdict == "allow"
    assert got["http://a.com"].rule is None and (got[None].host, got[None].path) == ("", "")
    assert got["no scheme"].host == "" and len(got) == len(urls)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_long_documents_full_of_leaks_fit_in_memory(spark, documents):
    # Invented words; each document repeats all items, so it has 21,000 hits.
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    items = [words(40) for _ in range(100)]
    text = " ".join(" ".join(words(160) + item) for item in items)
    benchmark = spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)], "item_id long, text string")
    got = find_leaks(documents([(i, text, "s") for i in range(8)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, j) for i in range(8) for j in range(100)}
    assert all(r.n_hits >= 210 and r.overlap == 1 for r in got)
