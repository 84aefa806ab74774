"""Components against comparing every pair of sets."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from chargeguard.llm.components import components
from chargeguard.llm.jaccard_join import Similarity, near_duplicates, recurring
from chargeguard.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, size int, component string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def groups_by_pairs(rows, rule):
    sets = [shingles(r[1], rule.words) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= rule.percent * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, r in enumerate(rows):
        least[top(i)] = min(least.get(top(i), r[0]), r[0])
    return sorted((r[0], len(s), least[top(i)]) for i, (r, s) in enumerate(zip(rows, sets)))


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = "".join(random.choices("xyz", k=8))
    return words


def corpus():
    random.seed(9)
    word = lambda: "".join(random.choices("abcdef", k=5))
    passage = [word() for _ in range(25)]
    texts = []
    for size, copies in ((120, 60), (40, 40), (12, 40), (6, 10), (300, 10)):
        base = [word() for _ in range(size)]
        texts += [edited(base, random.randint(0, 4)) for _ in range(copies)]
    texts += [[word() for _ in range(random.randint(1, 60))] + passage for _ in range(60)]
    texts += [edited(passage, 1) for _ in range(10)] + [texts[0]] * 30 + [[], ["one"], ["one"], ["two", "words"], ["Two", "WORDS"]]
    rows = [(i * 7 % 1009, " ".join(t), i, "clash") for i, t in enumerate(texts)]
    return rows + [(2000, None, 1, None), (2001, " \n\t", 1, None), (2002, "Ä b c d e", 1, None), (2003, "ä b c d e", 1, None), (2004, "many " * 60_000, 1, None), rows[3]]


@pytest.mark.parametrize("rule", [Similarity(4, 85), Similarity(5, 80)])
def test_groups_match_comparing_all_pairs(spark, rule):
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), rule).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == groups_by_pairs(rows, rule)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingles_depend_on_words_alone():
    a, b, c, d = shingle_sets(["x a b c d e", "a  B\tc\nD\x0be ", "a b c d f", ""], 4)
    assert set(b) < set(a) and len(a) == 3 and len(set(b) & set(c)) == 1 and len(d) == 0


def test_memory_for_shingles_stays_small():
    texts = [" ".join(f"{i * j}" for j in range(500)) for i in range(1500)]
    tracemalloc.start()
    for _ in shingle_sets(texts, 5):
        pass
    hashing = tracemalloc.get_traced_memory()[1]
    sets = [np.arange(i, i + 100_000, dtype="uint64") for i in range(0, 200_000, 40_000)]
    tracemalloc.reset_peak()
    found, n = recurring(sets)
    counting = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashing < 60e6 and counting < 3 * 8 * 500_000
    assert found.tolist() == [*range(80_000, 100_000), *range(120_000, 140_000), *range(160_000, 180_000)] and set(n.tolist()) == {3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 90)] + [(200, 203), (203, 201), (5, 5), (300, 300), (1, 0)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(91)} | {200: 200, 201: 200, 203: 200}
