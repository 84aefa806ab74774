"""Manifests and proofs against a tree built with plain lists."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chargeguard.llm import merkle_manifest
from chargeguard.llm.merkle_manifest import check_rows

SCHEMA = "doc_id long, lang string, text string, leaf string, root int"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    nodes, above, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, at in enumerate(above):
            siblings[i] += [n for j, n in enumerate(nodes) if j // 2 == at // 2 and j != at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        above = [at // 2 for at in above]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for i, lang, text, *_ in rows:
        groups[lang].append((i is not None, i, leaf_of(i, lang, text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    out = []
    for lang, siblings in zip(order, above):
        for (_, i, leaf), own in zip(sorted(groups[lang]), trees[lang][1]):
            out.append((i, leaf, trees[lang][0], root, own + siblings))
    return sorted(out, key=str)


def rows():
    out = [(i * 7 % 1009, "en", f"text {i}", "clash", 1) for i in range(700)]
    out += [(2000 + i, "fr", None if i % 2 else "", None, None) for i in range(5)]
    out += [(3000, None, "no language", None, 0), (3001, "", "empty", None, 0), (3002, "ß", "é" * 50_000, None, 0)]
    out += [(4000, "z", "twice", None, 0)] * 2 + [(4000, "z", "other", None, 0), (None, "z", None, None, 0)]
    return out


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = check_rows(docs, {"text": text}, COLUMNS).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [n for step in r.proof for n in step.others]) for r in found]
    assert sorted(got, key=str) == expected(rows())
    # Only rows whose text is another one now fail; a null text stays null.
    changed = {i for i, _, text, *_ in rows() if i is not None and i % 3 == 0 and text is not None}
    assert {r.doc_id for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame(rows()[:1], SCHEMA)
    found = check_rows(one, {}, COLUMNS).first()
    assert found.leaf == found.subroot == found.root == found.folded_root and found.proof == []
    assert check_rows(one.limit(0), {}, COLUMNS).count() == 0
