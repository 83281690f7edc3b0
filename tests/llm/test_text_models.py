"""Quality scores, languages, page text."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from townscope.llm import html_text, language, mixing, quality, simhash
from townscope.llm.frames import held_out

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def sentences(seed: int, words: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) for _ in range(n)) + "."


def corpus() -> list[tuple]:
    """Texts made up for the test: two languages, every third one shouting symbols, and odd rows at the end."""
    english = "the house of a river and some people were walking to their old garden with bread"
    german = "das haus und der fluss sind für viele menschen im alten garten mit brot nicht schön"
    rows = []
    for i in range(240):
        text = sentences(i, german if i % 2 else english, 20 + i % 30)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 3 == 0 else text, "de" if i % 2 else "en", "s", "x"))
    return rows + [(1000, None, "en", None, None), (1001, "", None, "s", None), (1002, "12 34", "en", "s", None),
                   (1003, "a", "en", "s", None), (1003, "a", "en", "s", None), (None, "the house", "en", "s", None)]


def test_quality_is_learned_and_odd_rows_are_scored(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), "x") for i in range(240)] + [(None, 1, "x"), (5, None, "x")],
                                   "doc_id long, quality int, text string")
    rows = quality.score_quality(documents, labels, lambda k: ~held_out(k)).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    unseen = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 240]
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 != 0) for r in unseen]) > 0.97
    same = [r["score"] for r in rows if r["doc_id"] == 1003]
    assert len(same) == 2 and same[0] == same[1]


def test_quality_without_rows_or_labels(spark):
    documents = spark.createDataFrame(corpus()[:3], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_quality(documents, labels, lambda k: F.lit(True)).collect()] == [0.5] * 3
    assert quality.score_quality(documents.limit(0), labels, lambda k: F.lit(True)).count() == 0


def test_languages_of_held_out_and_odd_texts(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    model = language.learn_filter(documents, ~held_out(F.col("doc_id")))
    assert set(model.languages) == {"en", "de"}
    rows = language.identify(documents, model).collect()
    assert len(rows) == documents.count()
    unseen = [r for r in rows if r["lang"] and r["text"] and len(r["text"]) > 20]
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in unseen)
    assert [r["lang_pred"] for r in rows if r["doc_id"] in (1000, 1001, 1002)] == ["und"] * 3
    assert all(r["lang_pred"] in ("en", "de") for r in rows if r["doc_id"] == 1003)
    kept = language.keep_identified(documents, model)
    assert kept.columns == documents.columns
    assert not {1000, 1001, 1002} & {r["doc_id"] for r in kept.collect()}


def test_language_filter_holds_more_languages_than_one_mask(spark):
    alphabet = "abcdefghij"
    rows = [(i * 10 + j, f"{alphabet[i // 10]}{alphabet[i % 10]}xyz " * 5, f"l{i}") for i in range(70) for j in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_filter(documents, F.lit(True))
    assert len(model.planes) == 2
    assert all(r["lang"] == r["lang_pred"] for r in language.identify(documents, model).collect())


def test_counts_passed_on_early_teach_the_same(spark, monkeypatch):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    whole = language.learn_filter(documents, F.lit(True))
    monkeypatch.setattr(language, "HELD_GRAMS", 50)
    parts = language.learn_filter(documents, F.lit(True))
    assert whole.languages == parts.languages and all((a == b).all() for a, b in zip(whole.planes, parts.planes))


def test_columns_named_like_helpers_stay(spark):
    names = ["found", "_found", "language", "SHARE", "owner", "copy", "_copy", "repeat", "main", "size", "epochs", "rest"]
    documents = spark.createDataFrame(corpus()[:20], SCHEMA).select("*", *[F.lit(n).alias(n) for n in names])
    model = language.learn_filter(documents, F.lit(True))
    results = [language.identify(documents, model), language.keep_identified(documents, model),
               simhash.keep_one_of_each(documents), mixing.mixed_documents(documents),
               html_text.extract_text(documents.withColumn("html", F.col("text")))]
    for result in results:
        rows = result.select(names).distinct().collect()
        assert set(documents.columns) <= set(result.columns) and [tuple(r) for r in rows] == [tuple(names)]


def test_no_language_to_learn(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.learn_filter(documents, F.lit(True))
    assert language.identify(documents, model).first()["lang_pred"] == "und"


LONG = "The people of the town went to the market and bought the bread that they had been waiting for all day."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""),
    ("", ""),
    ("<p>One &amp; two&nbsp;\n three", "One & two three"),
    (f"<html><head><title>No</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short."
     f"<ul class='share'><li>Share</li></ul></article><div id='comments'><p>{LONG}</p></div><footer>F</footer>",
     f"Title\n{LONG}\nShort."),
    (f"<div class='content'><p>{LONG}</p><p>And so.</p></div><div class='cookie-notice'>{LONG}</div><form>Name</form>"
     f"<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><aside>{LONG}</aside>", f"{LONG}\nAnd so."),
    ("<article><p>Only this.</p></article></div></section>", "Only this."),
    (f"<div class='layout has-sidebar'><aside><article>Teaser</article></aside><article><p>{LONG}</article></div>", LONG),
    (f"<nav><a href=a>Home</a></nav><main class='has-sidebar'><p>{LONG}</p><div id=comments><article>Nice</article></div></main>",
     LONG),
    (f"<form action=x><div><p>{LONG}</p></div><div class=footer>Foot</div></form>", LONG),
    (f"<article class='category-social'><p>{LONG}</p></article><div class=related>More</div>", LONG),
    (f"<svg class='a>b' /><p>{LONG}</p><svg-icon name=x></svg-icon><p>{LONG}</p><svg><text>No</text></svg>", f"{LONG}\n{LONG}"),
    (f"<body><header>Site</header><ul><li><a href=a>One link</a><li><a href=b>Two link</a></ul><p>{LONG}", LONG),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_extracting_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "<p>Hello", "old"), (1, "<p>Hello", "old"), (2, None, None)],
                                  "page_id long, html string, text string")
    rows = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [r.asDict() for r in rows] == [{"page_id": 1, "text": "Hello"}] * 2 + [{"page_id": 2, "text": ""}]


def test_articles_keep_links_and_oddly_named_blocks():
    page = """<body><nav class="menu"><a href="/">Home</a></nav><article><h1 class="form-title">How to fill in the form</h1>
    <p>This is the first paragraph of the article and it has more than enough of the usual words in it.</p>
    <ul><li><a href="/a">A link that is all there is to this item</a></li></ul><p class="share-price">The share rose.</p>
    <p class="advertisement">Buy this now, it is the best that there is for you and for all of your friends at home.</p>
    <div class="share-buttons"><p>Share this with all of your friends and with those who are not your friends yet.</p></div>
    </article><ul><li><a href="/b">Another page that has nothing to do with this</a></li></ul></body>"""
    assert html_text.main_text(page).split("\n") == [
        "How to fill in the form",
        "This is the first paragraph of the article and it has more than enough of the usual words in it.",
        "A link that is all there is to this item", "The share rose."]


@pytest.mark.parametrize("piece", ["<div class=ad>", "<a ", "<script ", "<! ", '<a "', "<article><p>x", "</div><div>", "<svg/ '"])
def test_a_megabyte_of_broken_tags_takes_no_long(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 3
