"""Tiles against a plain greedy search; passages whole, reordered and partial."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeguard.llm import decontamination
from chargeguard.llm.decontamination import benchmark_matches, holds_benchmark, tiles, window_hashes

ids = st.lists(st.integers(0, 3), max_size=25)


def longest_first(item, text, least):
    """Lengths of tiles, by trying every pair of places for every tile."""
    a_free, b_free, out = [x > 0 for x in item], [x > 0 for x in text], []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and a_free[a + n] and b_free[b + n] and item[a + n] == text[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < least:
            return out
        a_free[a : a + n] = b_free[b : b + n] = [False] * n
        out.append(n)


@settings(max_examples=300, deadline=None)
@given(ids, ids)
def test_tiles_are_common_runs_that_leave_none(item, text):
    item, text = np.array(item, "int64"), np.array(text, "int64")
    found = tiles(item, text, 3)
    want = longest_first(item.tolist(), text.tolist(), 3)
    assert bool(found) == bool(want) and max([0, *(n for *_, n in found)]) == max([0, *want])
    for a, b, n in found:
        assert (item[a : a + n] == text[b : b + n]).all() and n >= 3
        item[a : a + n], text[b : b + n] = -1, -2  # each word once
    assert not longest_first(item.tolist(), text.tolist(), 3)


def test_long_windows_hash_like_short_ones():
    x = np.array([5, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 5, 1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12, 5], "int64")
    h = window_hashes(x, 11)
    assert h[0] == h[12] and h[1] == h[13] and len(set(h.tolist())) == 12


def test_passages(spark, monkeypatch):
    random.seed(8)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    fill = lambda n: " ".join(word() for _ in range(n))
    sentences = [fill(8) for _ in range(4)]
    item = ". ".join(sentences)
    texts = [
        f"{fill(50)} {item} {fill(50)}",  # whole
        f"{fill(9)}\n{' - '.join(reversed(sentences)).upper()}! {fill(9)}",  # another order
        f"{sentences[0]} {fill(200)} {sentences[1]}",  # half of it
        fill(300),
        f"{fill(30_000)} {item}",
        item,
        item,
        "",
        None,
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, item), (2, fill(30)), (3, None), (4, "a b"), (5, "")], "item_id long, text string")
    for chars in (decontamination.BLOCK_CHARS, 100):  # one block and several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        found = benchmark_matches(docs, items).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in (0, 1, 4, 5, 6)]
        assert all(r.coverage == 1 for r in found)
        assert [r.doc_id for r in docs.where(holds_benchmark(items, docs["text"])).collect()] == [0, 1, 4, 5, 6]
    assert benchmark_matches(docs, items.limit(0)).count() == benchmark_matches(docs.limit(0), items).count() == 0
    assert docs.where(holds_benchmark(items.limit(0), docs["text"])).count() == 0
