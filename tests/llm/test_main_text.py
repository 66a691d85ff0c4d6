"""Main text of pages: unseen layouts, a page written by hand, the best choice against all choices, and odd markup."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from tidepool.llm import boosted_trees, main_text
from tidepool.llm.dom import Blocks
from tidepool.llm.page_layouts import MAIN, PageMaker

#: Made up for this test, with parts that example pages don't combine in this way.
PAGE = """<!doctype html><html><head><title>Harbour news</title><style>p > b { color: red }</style></head><body class=home>
<div id="cookie-banner"><p>We use cookies to count visits. You can refuse them at any time.</p><button>Accept</button></div>
<header class="site-header"><a href="/">Harbour News</a><p>News from the coast since 1911.</p></header>
<ul class="main-menu"><li><a href="/a">Boats</a><li><a href="/b">Weather</a></ul>
<div class="layout"><main><article><h1>Ferry&nbsp;returns &mdash; at last</h1>
<p>The ferry crossed again on <b>Monday</b>,
 after nine weeks.<br>Hundreds waited.<p>Tickets cost &pound;4 &amp; up.
<div class="ad-box"><p>Cheap holidays in the sun. Book today and save half.</p></div>
<ul><li>It sails every hour until the evening.<li>Dogs travel free on weekdays.</ul>
<script>document.write("<p>not text</p>")</script><p>Yes.</p></article>
<section id="comments"><h3>3 comments</h3><div class="comment"><p>I was there and it was wonderful to see so many people. What a day!</p></div></section></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm warning</a></li></ul></aside></div>
<form class="newsletter"><label>Your address</label><p>Get our letter every week.</p></form>
<footer>&copy; Harbour News. All rights reserved.</footer>"""


@pytest.fixture(scope="module")
def model():
    return main_text.fit_pages()


def test_page_by_hand(model):
    assert model.main_texts([PAGE])[0].split("\n\n") == [
        "Ferry returns — at last", "The ferry crossed again on Monday, after nine weeks. Hundreds waited.", "Tickets cost £4 & up.",
        "It sails every hour until the evening.", "Dogs travel free on weekdays.", "Yes."]


def test_unseen_pages(model):
    maker = PageMaker(77)
    pages = [maker.page() for _ in range(300)]
    right = 0
    for html, text in zip(pages, model.main_texts(pages)):
        blocks = Blocks()
        blocks.add_page(html)
        right += text.split("\n\n") == [t for t in blocks.texts if MAIN in t]
    assert right / len(pages) > 0.95


def test_choice_is_the_best_of_all():
    draw = np.random.default_rng(4)
    for _ in range(60):
        parent = np.array([0, *(draw.integers(0, i) for i in range(1, 8))])
        depth = np.zeros(8, int)
        for i in range(1, 8):
            depth[i] = depth[parent[i]] + 1
        levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        odds, parts = draw.normal(0, 3, 8), np.bincount(parent[1:], minlength=8)

        def worth(choice):  # 1: taken, -1: left out, 0: opened
            total = 0.0
            for i, c in enumerate(choice):
                if (c == 0 and not parts[i]) or (i and choice[parent[i]] and c != choice[parent[i]]):
                    return -np.inf
                total += c * odds[i] - main_text.OPENING * (c == 0 and parts[i] > 1)
            return total

        best = max(itertools.product((1, -1, 0), repeat=8), key=worth)
        leaves = parts == 0
        assert (main_text.decoded(levels, parent, odds)[leaves] == (np.array(best) == 1)[leaves]).all()


def test_trees_learn_a_curved_border():
    rows = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    inside = (rows[:, :2] ** 2).sum(axis=1) < 0.5
    trees = boosted_trees.fit(rows[:3000], inside[:3000])
    assert ((trees(rows[3000:]) > 0) == inside[3000:]).mean() > 0.95


def test_broken_markup_takes_time_in_proportion(model):
    # Made up: unclosed comments, quotes, lists and buttons, and very deep elements.
    pieces = ["<!-- ", "<a \"", "<li>", "<button>", "<div>", "</p>", "<p class='", "&", "<", "<td>"]
    start = time.time()
    texts = model.main_texts([p * 50_000 for p in pieces])
    assert len(texts) == len(pieces) and time.time() - start < 60


def test_odd_rows(spark, model):
    rows = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (None, "u", "plain words without markup, but with an end.", "x"), (1, "u", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.add_main_text(pages, model, keep=["page_id", "url"]).collect()
    assert [r.n_chars for r in found] == [len(r.text) for r in found]
    assert found[0] == found[4] and found[0].text.endswith("Yes.") and found[1].text == found[2].text == ""
    assert main_text.add_main_text(pages.limit(0), model).count() == 0
