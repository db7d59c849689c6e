"""Main text of pages and exact vector search against plain versions, on made-up rows."""

import itertools
import random

import numpy as np

from statforge.llm import main_text, nearest_vectors

PAGE = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site"><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for all of our readers.</div>
<article><h1>A &amp; B</h1><p>First   paragraph with<br>enough words to be one &mdash; really.<p>No.</p>
<aside>Read this other story about something else entirely today</aside><form><label>Name</label><input></form>
<p>Last <b>bold</b> words.</article><!-- <p>gone</p> --><section id="comments"><p>I liked this article a lot, thank you for it.</p></section>
<footer>&copy; 2020</footer></body></html>"""
TEXT = "A & B\nFirst paragraph with enough words to be one — really.\nNo.\nLast bold words."


def test_main_text():
    assert main_text.main_text(PAGE) == TEXT
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("<article>" + "<p>a</p>" * 3000 + "</article>").count("\n") == 2999


def test_main_text_in_a_layout_named_after_its_parts():
    long = " ".join(["word"] * 25)
    story, note = f"<p>{long} one</p><p>{long} two</p><p>Short.</p>", f"<p>{long} note</p>"
    kept = f"{long} one\n{long} two\nShort."
    side = f'<div class="sidebar">{note}</div>'
    comments = f'<div id="comments"><article class="comment">{note}</article></div>'
    assert main_text.main_text(f'<div class="layout right-sidebar"><article>{story}</article></div>') == kept
    assert main_text.main_text(f'<div class="layout right-sidebar"><article>{story}</article>{side}{comments}</div>') == kept
    assert main_text.main_text(f'<div class="layout header menu"><div>{story}</div></div>') == kept
    assert main_text.main_text(f'<article>{story}</article><div class="related"><article>{note}</article><article>{note}</article></div>') == kept
    assert main_text.main_text(f"<article>{story}{side}</article>{comments}") == kept
    assert main_text.main_text(f'<article>{story}</article><div class="related"><article>{note}</article></div>') == kept
    assert main_text.main_text(f'<main><div class="right-sidebar"><article>{story}</article></div></main><footer>{note * 9}</footer>') == kept


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y"), (2, None, None, "y")], "page_id long, url string, html string, text string")
    found = main_text.page_texts(pages).collect()
    assert sorted((r["page_id"], r["n_chars"], len(r["text"])) for r in found) == [(1, len(TEXT), len(TEXT)), (2, 0, 0), (2, 0, 0)]


def test_minimum_cut_equals_enumeration():
    r = random.Random(1)
    for _ in range(200):
        n = r.randint(1, 8)
        scores = [r.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, r.uniform(0, 2)) for a in range(n) for b in range(a) if r.random() < 0.4]

        def cost(keep, scores=scores, edges=edges):
            return sum(max(-s, 0) if k else max(s, 0) for s, k in zip(scores, keep, strict=True)) + sum(c for a, b, c in edges if keep[a] != keep[b])

        assert abs(cost(main_text.min_cut(scores, edges)) - min(map(cost, itertools.product((False, True), repeat=n)))) < 1e-6


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 4)
    r = np.random.default_rng(2)
    rows = [(int(k), (r.normal(size=6) * r.choice([0.1, 1])).round(2).tolist()) for k in range(0, 1000, 2)]
    rows += [(k, [0.5] * 6) for k in range(1001, 1101)]  # ties
    odd = [(1200, None), (1300, [None] * 6), (1400, [float("nan")] * 6), (1500, [float("inf")] + [0.0] * 5), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    ids, own = np.array([k for k, _ in rows]), np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    expected = []
    for k in np.flatnonzero(ids % 100 == 0):
        score = own @ own[k]
        best = [j for j in np.lexsort((ids, -score)) if j != k][:10]
        expected += [(int(ids[k]), rank + 1, int(ids[j]), int(score[j])) for rank, j in enumerate(best)]
    assert sorted(map(tuple, nearest_vectors.nearest_rows(table).collect())) == sorted(expected)
    assert nearest_vectors.nearest_rows(table.limit(0)).count() == 0
    assert nearest_vectors.nearest_rows(spark.createDataFrame(rows[:1], table.schema)).count() == 0


def test_formulas_and_the_heading_of_an_article_are_part_of_it():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math>"
    long = " ".join(["word"] * 25)
    page = f"<header class='header'><p>The site</p></header><article><header class='article-header'><h1>The title</h1></header><p>{long} {formula} holds.</p></article>"
    assert main_text.main_text(page) == f"The title\n{long} x=2 holds."
