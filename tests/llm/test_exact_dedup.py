"""Exact de-duplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from chargeguard.llm.exact_dedup import UPPER, drop_duplicates, duplicate_groups

SCHEMA = "doc_id long, text string, digest string, block int"
FOLD = str.maketrans(UPPER, UPPER.lower())


def rows():
    out = [(i, f"text {i}", None, i) for i in range(300)]
    out += [(1000 + i, "Hot copy", "x", 0) for i in range(200)]
    out += [(2000, "hOT cOPY", "y", 1), (2001, "Ärger", None, None), (2002, "ärger", None, None), (2003, "ÄRGER", None, None)]
    out += [(2004, None, None, None), (2005, "", None, None), (2006, "same", "a", 1), (2006, "same", "a", 1), (None, "same", None, 2)]
    return out + [(None, "no id", None, 2), (3000, "long " * 50_000, None, 0), (3001, "LONG " * 50_000, None, 0)]


def expected():
    groups = defaultdict(list)
    for i, text, *_ in rows():
        groups[hashlib.sha256((text or "").translate(FOLD).encode()).hexdigest()].append(i)
    return {k: (max((x for x in v if x is not None), default=None), len(v)) for k, v in groups.items()}


def test_groups_match_a_plain_grouping(spark):
    found = duplicate_groups(spark.createDataFrame(rows(), SCHEMA).repartition(5)).collect()
    want = expected()
    assert len(found) == len(rows())
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in found} == want
    kept = [r for r in found if r.kept]
    assert len(kept) == len(want) and all(r.doc_id == r.keep_id for r in kept)


def test_small_filter_gives_the_same_result(spark):
    docs = spark.createDataFrame(rows() * 40, SCHEMA)
    small, large = (sorted(map(str, duplicate_groups(docs, max_filter_mb=mb).drop("kept").collect())) for mb in (0, 256))
    assert small == large


def test_one_row_of_each_text_stays_whole(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    got = sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect())
    assert got == sorted((k is None, k or 0) for k, _ in expected().values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert duplicate_groups(docs).count() == 0 and drop_duplicates(docs).count() == 0
