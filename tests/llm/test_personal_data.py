"""Patterns against their plain regular expressions, the random field on held-out made-up sentences."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeguard.llm.personal_data import best_segments, field_spans, find_personal_data, luhn, made_up_sentences, pattern_spans, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text("a@.-_ 1", max_size=25), st.text("0129. -+()", max_size=60), st.text("4111 -", max_size=40), st.text("é@a.b+1\n", max_size=30)))
def test_patterns(text):
    assert sorted(pattern_spans(text)) == sorted(plain_spans(text))


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


@pytest.fixture(scope="module")
def weights():
    return train()


def test_held_out_sentences(weights):
    sentences = list(made_up_sentences(800, seed=77))
    assert sum(field_spans(text, weights) == spans for text, spans in sentences) > 0.97 * len(sentences)


@pytest.mark.parametrize("before", ["", "since 1999 ", "in 7 days or 12 weeks ", "the dot is on a long line of other words, so "])
@pytest.mark.parametrize("address", ["bob at host1 dot com", "ann (at) 4 dot host22 dot org", "eve9 at 3com dot example dot net", "joe [at] site [dot] com"])
def test_spelled_addresses_near_digits(weights, before, address):
    """The addresses are invented."""
    text = f"{before}mail {address} today"
    start = text.index(address)
    assert ("spelled_email", start, start + len(address)) in field_spans(text, weights)


@settings(max_examples=200)
@given(st.integers(1, 5), st.data())
def test_best_path_beats_all_others(n, data):
    segments = [(i, j, i, j) for i in range(n) for j in range(i + 1, n + 1)]
    scores = np.array([[data.draw(st.integers(-5, 5)) for _ in range(2)] for _ in segments], float)
    path = best_segments(n, segments, scores)
    found = sum(scores[k, kind] for k, kind in path)
    top = 0
    for size in range(1, n + 1):
        for chosen in itertools.combinations(range(len(segments)), size):
            spans = sorted(segments[k][:2] for k in chosen)
            if all(a[1] <= b[0] for a, b in zip(spans, spans[1:])):
                top = max(top, sum(scores[k].max() for k in chosen))
    assert found == top


def test_rows(spark):
    """All values are invented."""
    texts = [
        'Mail é.b@mail.example.com or +1 (555) 555-0100, token = "0123456789abcdef0123456789abcdef".',
        "4111 1111-1111 1111 from 10.0.0.1 not 10.0.0.999",
        "nothing here",
        "",
        None,
        "1" * 50_000 + " " + "9 " * 20_000 + "a@" * 20_000,
        "nothing here",
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [k for k, *_ in found[0]] == ["email", "phone", "secret"]
    assert texts[0][found[0][2][1] : found[0][2][2]] == "0123456789abcdef0123456789abcdef" and found[0][0][1] == 6
    assert [k for k, *_ in found[1]] == ["card", "ip"]
    assert found[2] == found[3] == found[4] == found[6] == []
    assert not any(k in ("card", "ip", "email", "phone") for k, *_ in found[5])
    assert find_personal_data(docs.limit(0)).count() == 0
