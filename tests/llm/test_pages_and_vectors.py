"""Page text by held-out accuracy; url verdicts and vector search against brute force."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import page_text, top_matches, urls
from marketframe.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return page_text.train(labelled_pages(page_text.TRAINING_PAGES))


def test_held_out_pages(model):
    pages = labelled_pages(300, seed=77)
    right = sum(page_text.main_text(page, model) == text for page, text in pages)
    assert right >= 0.9 * len(pages)


def test_markup_of_a_page(spark, model):
    page = ("<!-- x --><nav><a href='/'>Home</a> <a href='/b'>News</a></nav><article><h1>Title</h1>"
            "<p>One&nbsp;&amp; two\n  <b>three</b>,<br>four.</p><script>var a = '</p>';</script>"
            "<p>Five sentences are enough for a paragraph.</article><footer>Imprint</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_pages(pages, model).collect()}
    assert texts == {1: "Title One & two three, four. Five sentences are enough for a paragraph.",
                     2: "", 3: ""}


@pytest.mark.parametrize("icon", [
    "<svg-icon name='x'></svg-icon>", "<svg/>", "<svg class='a>b' />", "<title-bar></title-bar>",
    "<svg viewBox='0 0 1 1'><text>Hidden</text></svg>"])
def test_text_after_icons_is_kept(icon):
    page = f"<article>{icon}<p>One two three.</p><svg><path/></svg><p>Four.</p></article>"
    assert [text for text, _ in page_text.page_blocks(page)] == ["One two three.", "Four."]


def test_url_rules_and_lists(spark):
    cases = [("https://A.Example.org/es/x", "example.org/es/", "block"),
             ("http://example.org/en/17?q", "example.org/en/1", "block"),
             ("http://example.org/en/2", "org/", "allow"), ("http://x.com/de/", "com/de/", "block"),
             ("http://badexample.org", None, "allow"), ("http://listed.net/a", None, "block"),
             ("no scheme", None, "allow"), (None, None, "allow"), ("http://listed.net/a", None, "block")]
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)],
                                  "page_id long, url string, host string")
    listed = spark.createDataFrame([("listed.net",), ("listed.net",), (None,)], "key string")
    for limit in (urls.MAX_LISTED, 0):
        got = urls.judge_urls(pages, listed, max_listed=limit).collect()
        assert {r.page.page_id: (r.rule, r.verdict) for r in got} == {
            i: c[1:] for i, c in enumerate(cases)}


def test_the_cascade_is_exact(spark):
    universe = spark.range(3000).selectExpr("concat('h', id) AS key")
    listed = universe.where("substring(key, -1) = '7'")
    cascade = urls.build_cascade(listed, universe)
    wrong = universe.withColumn("has", cascade.has(F.col("key"))).where("has <> (substring(key, -1) = '7')")
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(top_matches, "QUERY_BLOCK", 3)
    source = random.Random(4)
    vectors = {i: [source.uniform(-1, 1) for _ in range(4)] for i in range(150)}
    vectors |= {i: [0.5, 0.5, 0.5, 0.5] for i in range(150, 200)}  # many ties
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = top_matches.whole_vectors(table, "vec_id", "embedding")
    got = top_matches.top_matches(whole, whole.where("id % 50 = 0"), k=5).collect()
    scaled = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for query in (0, 50, 100, 150):
        best = sorted((-int(scaled[query] @ v), i) for i, v in scaled.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    few = whole.where("id < 3")
    assert top_matches.top_matches(few, few.where("id = 0"), k=5).count() == 2
    assert top_matches.top_matches(few.where("id < 0"), few.where("id < 0")).count() == 0


def test_blocks_of_vectors_are_never_broadcast(spark):
    vectors = spark.range(60).selectExpr("id", "array(id, 1L) AS values")
    plan = top_matches.top_matches(vectors, vectors.where("id % 50 = 0"))._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and "Broadcast" not in plan.toString()


def test_filters_grow_with_the_list(spark):
    listed = spark.range(20).selectExpr("concat('h', id) AS key")
    universe = spark.range(200_000).selectExpr("concat('h', id) AS key")
    cascade = urls.build_cascade(listed, universe)
    assert sum(size for _, size, _ in cascade.levels) < 2_000
    assert universe.where(cascade.has(F.col("key"))).count() == 20


def test_decoding_finds_the_best_of_all_labellings():
    source = random.Random(9)
    for n in range(1, 9):
        steps = tuple(tuple(source.gauss(0, 1) for _ in range(2)) for _ in range(2))
        scores = [source.gauss(0, 1) for _ in range(n)]

        def total(labels):
            return (sum(s for s, main in zip(scores, labels, strict=True) if main)
                    + sum(steps[a][b] for a, b in itertools.pairwise(labels)))

        best = max(itertools.product((False, True), repeat=n), key=total)
        assert tuple(page_text.ChainModel({}, steps).decode(scores)) == best


def test_menus_titles_and_comments(model):
    text = "<p>One two three four five six. Seven eight nine ten.</p>"
    kept = "One two three four five six. Seven eight nine ten."
    menu = "<div><a href='/'><b><i><u><em>Menu item</em></u></i></b></a></div>"
    assert page_text.main_text(f"{menu}<article>{text}</article>", model) == kept
    assert page_text.main_text(f"<article>{text}</article><div class='discussion'>{text}</div>", model) == kept
    assert page_text.main_text(
        f"<main><header><h1>My title</h1></header>{text}</main><div class='widget'>{text}</div>", model
    ) == f"My title {kept}"


def test_inline_elements_close_at_any_depth():
    inner = "".join(f"<i class='k{n}'>" for n in range(20))
    blocks = page_text.page_blocks(f"<b class='open'>{inner}x</b><p>y</p><a>z<p>w</p></a><p>v</p>")
    names = {text: [f for f in features if f.startswith("name")] for text, features in blocks}
    assert names["x"] == names["y"] == []
    links = {text: [f for f in features if f.startswith("links")] for text, features in blocks}
    assert links["w"] == ["links 2"] and links["v"] == ["links 0"]


def test_deep_pages_take_linear_time(model):
    page = "<div class='x'>t<b>" * 120_000
    start = time.process_time()
    page_text.main_text(page, model)
    assert len(page) > 2_000_000 and time.process_time() - start < 30
