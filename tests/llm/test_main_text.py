"""Pages of a host with and without article elements; pages are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chargeguard.llm.main_text import blocks_of, extract_main_text, main_texts, recurring


@given(st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=6), st.integers(1, 4))
def test_recurring_runs(pages, run):
    words = np.array([w for p in pages for w in p], "int64")
    page = np.array([i for i, p in enumerate(pages) for _ in p], "int64")
    got = recurring(words, page, run, 2).tolist()
    want = []
    for p in pages:
        inside = [False] * len(p)
        for a in range(len(p) - run + 1):
            if sum(any(q[b : b + run] == p[a : a + run] for b in range(len(q) - run + 1)) for q in pages) >= 2:
                inside[a : a + run] = [True] * run
        want += inside
    assert got == want


def test_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy</div><main><article><header><h1>Head &amp; line</h1></header><p><b>One<br>two</b>&nbsp; three
    <p>1 < 2 &#233;</p><div class="newsletter-box"><p>Subscribe</p></div><form>Name</form><table><tr><td>a</td><td>b</td></tr></table>
    <p>End <span class="x">of</span> it</p></article><section id="comments"><article class="comment"><p>First!</p></article></section></main>
    <aside>Side</aside><footer>&copy; us</footer>"""
    kept = [b.text for b in blocks_of(page) if b.main and not b.marked]
    assert kept == ["Head & line", "One two three", "1 < 2 é", "a b", "End of it"]


def test_only_what_the_markup_names_goes():
    page = """<article><svg width="1"/><p>After a self-closing picture</p><svg><text>drawn</text></svg><svg a="/>">drawn</svg>
    <div class="share-price">Price</div><div class="notice-of-intent">Intent</div><div class="share-buttons x">Share</div>
    <div id="cookie-banner">Cookies</div><ul class="comment-list"><li>First!</li></ul></article>"""
    kept = [b.text for b in blocks_of(page) if b.main and not b.marked]
    assert kept == ["After a self-closing picture", "Price", "Intent"]


@pytest.mark.parametrize("n", [4, 590, 900])
def test_a_paragraph_on_two_pages_stays_on_both(n):
    shared = "<p>This paragraph about the harbour stands on two pages</p>"
    bar = "<div>Home News Sport Weather Travel Money Culture</div>"
    pages = [f"{bar}<p>Page {i} of the site has some words of its own</p>{shared if i < 2 else ''}" for i in range(n)]
    texts = [text for text, _ in main_texts(pages)]
    assert all("harbour" in t for t in texts[:2]) and not any("Sport" in t for t in texts)


def test_hosts(spark):
    bar = "<div>Home News Sport Weather Travel Money Culture</div>"
    pages = [(i, f"http://a.example/{i}", f"{bar}<div>Story {i} has its own words {i * 7} here</div>{bar}", "clash") for i in range(20)]
    copied = "<article><p>The same article stands on several pages of it</p></article>"
    pages += [(100 + i, f"http://b.example/{i}", f"{bar}{copied}{bar}", None) for i in range(3)]
    pages += [(200, "http://c.example/", bar, None), (201, None, None, None), (202, "x", "", None), (203, None, "plain  text", None), pages[0]]
    pages += [(204, "http://d.example/", "<p>" + "long " * 50_000 + "<i>" * 500, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = extract_main_text(rows.repartition(3)).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    text = {r.page_id: r.text for r in found}
    assert all(text[i] == f"Story {i} has its own words {i * 7} here" for i in range(20))
    assert text[100] == text[102] == "The same article stands on several pages of it"
    assert text[200] == "Home News Sport Weather Travel Money Culture"
    assert (text[201], text[202], text[203], len(text[204])) == ("", "", "plain text", 249_999)
    assert extract_main_text(rows.limit(0)).count() == 0
