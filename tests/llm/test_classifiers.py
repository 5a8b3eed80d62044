"""Learned operators on small made-up texts, among them invented insults,
credentials and personal data."""

import random

from pyspark.sql import functions as F

from ontime.llm.html_text import ContentModel, Counter, extract_text
from ontime.llm.personal_data import FEATURES, KINDS, _accepted, find_personal_data
from ontime.llm.secret_scan import scan_secrets
from ontime.llm.toxicity import drop_toxic, fold, score_toxicity

WORDS = ["river", "stone", "window", "garden", "letter", "music", "paper", "summer"]


def _text(rng, n=30, *more):
    words = [rng.choice(WORDS) for _ in range(n)]
    for word in more:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_finds_disguised_words(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, 30, *["grobian", "blarg"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    odd = [(900, None, None), (901, "", None), (902, _text(rng, 30, "gr0bian", "blаrg"), None), (903, _text(rng, 5000), None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert len(scores) == 204
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert scores[902] >= 0.3 and max(scores[i] for i in (900, 901, 903)) < 0.3
    assert fold("Gr0BIAN 2024") == "grobian 2024"
    again = [(None, rows[4][1], 1), (None, rows[5][1], 1), (4, rows[5][1], 1)]
    named = spark.createDataFrame(rows + again, "doc_id long, text string, heaviest int")
    kept = drop_toxic(named, table.select("doc_id", "toxic").filter("doc_id < 200").dropDuplicates(["doc_id"]))
    assert kept.columns == named.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, named.filter("text NOT LIKE '%blarg%'").collect()))


def test_secrets(spark):
    rng = random.Random(6)
    value = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"{_text(rng)} password={value(18)} {_text(rng, 5, 'x' * 24)}" for _ in range(60)] + [None, "", _text(rng)]
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(60))
    assert all(texts[r.doc_id][r.start:r.end] == r.value and len(r.value) == 18 for r in found)


def test_secrets_in_common_forms(spark):
    # All keys are made up for this test.
    rng = random.Random(8)
    value = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    keys = [value(12), value(12), value(12), f"SG.{value(22)}.{value(43)}", value(24), "AKIA" + "ABCDEFGH" * 2]
    forms = ['{"password": "%s"}', "DB_PASS1=%s", "api_key      =      %s", "send %s now",
             "https://hooks.example.com/services/T0000AAAA/B0000AAAA/%s", "see files/%s"]
    texts = [form % key for form, key in zip(forms, keys)]
    texts += [f"{_text(rng)} password={value(18)} {_text(rng, 5, 'x' * 24)}" for _ in range(60)]
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.value for r in found if r.doc_id < len(keys)} == dict(enumerate(keys))


def test_very_long_texts(spark):
    # Made-up keys and addresses, far longer than real ones.
    token = "eyJ" + "abcdefghij0" + ".a1" * 300_000
    docs = spark.createDataFrame([(1, f"key {token} end"), (2, "10.0.0.1 " * 20_000)], "doc_id long, text string")
    found = [r for r in scan_secrets(docs).collect() if r.doc_id == 1]
    assert [(r.start, r.end) for r in found] == [(4, 4 + len(token))]
    spans = {r.doc_id: len(r.spans) for r in find_personal_data(docs).select("doc_id", "spans").collect()}
    assert spans[2] == 20_000


def test_personal_data(spark):
    texts = ["🙂 mail a.b@mail.example.com now", "ip 10.0.0.300 and 10.0.0.3", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "+1 (555) 010-9999 x", None, "", "a." * 20000 + " end"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.base] for r in rows}
    assert found == {0: [("email", "a.b@mail.example.com")], 1: [("ip", "10.0.0.3")], 2: [],
                     3: [("phone", "+1 (555) 010-9999")], 4: [], 5: [], 6: []} | {2: found[2]}
    assert ("card", "4111 1111 1111 1111") in found[2] and len(found[2]) == 1


def test_phones_and_cards_in_other_layouts(spark):
    # All numbers are made up for this test or are public test numbers.
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    odd = [("phone", "06 12 34 56 78"), ("phone", "612 345 678"), ("card", "3782 822463 10005"), (None, "2024-01-15")]
    texts = [f"{_text(rng, 8)} {number} {_text(rng, 3)}" for _, number in odd]
    for _ in range(150):
        texts += [f"{_text(rng, 8)} +1 555 {digits(3)} {digits(4)} {_text(rng, 3)}", f"{_text(rng, 5)} key{digits(12)}x now",
                  f"{_text(rng, 5)} 4111 1111 1111 1111 {_text(rng, 3)}", f"{_text(rng, 5)} on 2023-11-{rng.randrange(10, 29)} at"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in rows.filter(f"doc_id < {len(odd)}").collect()}
    assert found == {i: [(kind, number)] if kind else [] for i, (kind, number) in enumerate(odd)}


def test_rare_kinds_of_personal_data_are_learned_among_many_candidates(spark):
    # Made-up candidates: every second one is right, only 40 of 400,000 are addresses, and one has no label yet.
    i = F.col("id")
    made = spark.range(400_001).select(
        F.lit("").alias("before"), i.cast("string").alias("value"), F.lit("").alias("after"),
        F.when(i % 10_000 < 2, "ip").otherwise("phone").alias("kind"), ((i % 2 == 0) & (i < 400_000)).alias("exact"),
        (i % 2).cast("int").alias("glued"), F.lit(1).alias("checked"), *[F.lit(0).alias(f) for f in ("letters", "named", "dated")])
    made = made.withColumns({f"is_{k}": (F.col("kind") == k).cast("int") for k in KINDS})
    assert set(FEATURES) < set(made.columns)
    assert [r["value"] for r in _accepted(made).filter("glued = 0").collect()] == ["400000"]


def test_page_text(spark):
    body = "A paragraph of the article, long enough to look like one. " * 3
    page = (f"<html><head><title>T</title></head><body><nav><ul><li><a href=/x>Home</a></ul></nav><article><h1>H &amp; I</h1>"
            f"<p>{body}<p>See <a href=y>th</a>is.<br>End<form><p>Name</form><div class='comments'><p>{body}</div></article>"
            "<footer>F</footer><script>var x='</p>'</script>")
    pages = spark.createDataFrame([(i, "u", page) for i in range(20)] + [(90, "u", None), (91, None, ""), (92, "u", "<")],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert rows[0] == " ".join(f"H & I {body} See this. End".split())
    assert [rows[i] for i in (90, 91, 92)] == ["", "", ""]
    assert ContentModel(Counter()).text(page) == rows[0]
    assert extract_text(pages.filter(F.lit(False))).count() == 0


def test_page_text_without_article_markup(spark):
    body = "A paragraph of the article, long enough to look like one. " * 3
    marked = (f"<body><nav><ul><li><a href=/x>Home</a></ul></nav><div class=ad>Buy</div><article><h1>H</h1><p>{body}"
              f"<p>{body}</article><footer>F</footer>")
    unmarked = (f"<body class='has-sidebar'><div id=menu><ul><li>Home</ul></div><div class='page overflow-hidden'><h1>H</h1>"
                f"<p>{body}<p>{body}<ul><li>First<li>Second</ul></div><div class=sidebar><p>{body}</div>")
    pages = spark.createDataFrame([(i, "u", marked) for i in range(200)] + [(900, "u", unmarked)],
                                  "page_id long, url string, html string")
    text = extract_text(pages).filter("page_id = 900").first().text
    assert text == " ".join(f"H {body} {body} First Second".split())


def test_names_on_wrappers_do_not_cost_the_article(spark):
    body = "A paragraph of the article, long enough to look like one. " * 3
    menu, foot = "<nav><ul><li><a href=/x>Home</a></ul></nav>", "<footer>F</footer>"
    marked = f"<body>{menu}<div class=ad>Buy</div><article><h1>H</h1><p>{body}<p>{body}</article>{foot}"
    inner = f"<h1>H</h1><p>{body}<p>{body}"
    comments = f"<div id=comments>{f'<p>{body}' * 9}</div>"
    wrapped = [f"<body><form id=aspnetForm>{menu}<article>{inner}</article>{foot}</form>",
               f"<body><form id=aspnetForm>{menu}<div>{inner}</div>{foot}</form>",
               f"<body><div class='layout sidebar-right'>{menu}<div>{inner}</div><div class=sidebar><p>{body}</div></div>{foot}",
               f"<body>{menu}<article class='post category-social'>{inner}</article>{foot}",
               f"<body>{menu}<article class='post category-social'>{inner}</article>{comments}{foot}",
               f"<body>{menu}<div>{inner}</div>{comments}{foot}"]
    pages = spark.createDataFrame([(i, "u", marked) for i in range(200)] + [(900 + i, "u", w) for i, w in enumerate(wrapped)],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).filter("page_id >= 900").collect()}
    assert texts == {900 + i: " ".join(f"H {body} {body}".split()) for i in range(len(wrapped))}
    assert {ContentModel(Counter()).text(w) for w in wrapped} == set(texts.values())
