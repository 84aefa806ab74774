"""Runs and Lyndon words against definitions tried on every stretch."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chargeguard.llm.periodic_runs import find_runs, lyndon_groups, recurring, runs_of

few_letters = st.lists(st.integers(0, 2), min_size=1, max_size=14)
repeats = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 25)), min_size=1, max_size=5)


def longest_lyndon(word: list[int]) -> int:
    return max(n for n in range(1, len(word) + 1) if all(word[:n] < word[k:n] for k in range(1, n)))


def all_runs(words: list, min_words: int, min_periods: int) -> set[tuple[int, int, int]]:
    found, n = set(), len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_periods * period):
                found.add((start, end - start + period, period))
            start = end + 1
    smaller = {
        (s, n, p) for s, n, p in found if any(all(words[k] == words[k + q] for k in range(s, s + n - q)) for q in range(1, p))
    }
    return found - smaller


@given(few_letters)
def test_groups_hold_equal_longest_lyndon_words(letters):
    size, group = lyndon_groups(letters)
    assert size == [longest_lyndon(letters[i:]) for i in range(len(letters))]
    words = [tuple(letters[i : i + n]) for i, n in enumerate(size)]
    assert len(set(zip(words, group))) == len(set(words)) == len(set(group))


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (3, 3), (9, 5)])
@given(parts=repeats)
def test_runs_are_all_that_there_are(min_words, min_periods, parts):
    words = np.array([w for part, n in parts for w in (part * 9)[:n]], "int64")
    shortest = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))
    found = {
        (start + at, n, p) for start, end in recurring(words, shortest) for at, n, p in runs_of(words[start:end], min_words, min_periods)
    }
    assert found == all_runs(words.tolist(), min_words, min_periods)


def test_whole_texts(spark):
    random.seed(11)
    texts = [" ".join((random.choices("abc", k=random.randint(1, 4)) * 30)[: random.randint(3, 60)] + ["é", "é"]) for _ in range(60)]
    texts += ["", " \n", "one", "a a a\x1ca " * 7, "x " * 50_000, "a  b\ta\nb a b\r\na b a", texts[0], None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[1], None)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in find_runs(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts + [texts[1]]):
        row = got[i if i < len(texts) else None]
        words = (text or "").encode().split()
        if len(words) < 1_000:
            want = sorted(all_runs(words, 6, 4), key=lambda run: (run[0], run[2]))
            dropped = {k for s, n, p in want for k in range(s + p, s + n)}
            assert [tuple(run) for run in row.runs] == want
            assert row.collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert got[64].runs == [(0, 50_000, 1)] and got[64].collapsed == "x"
    assert find_runs(docs.limit(0), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, ["doc_id"], min_periods=2)
