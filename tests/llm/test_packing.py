"""Plans are checked for overlaps and gaps, ids against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargeguard.llm.packing import assign_places, group_and_fit, pack, plan_sequences


def check_runs(runs, n_sequences, lengths, capacity):
    ranks, places = defaultdict(list), defaultdict(list)
    for length, rank, n, first, each, offset in runs:
        for i in range(n):
            ranks[length].append(rank + i)
            places[first + i // each].append((offset + i % each * length, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in lengths.items() if n}
    assert set(places) <= set(range(n_sequences))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 60), max_size=30), st.sampled_from([0.1, 0.3, 0.5]))
def test_plans_have_no_gaps_and_no_overlaps(lengths, share):
    runs, n = group_and_fit(lengths, 40, 5, share)
    check_runs(runs, n, lengths, 40)


def test_plans_are_close_to_the_least_possible():
    random.seed(2)
    lengths = defaultdict(int)
    for _ in range(5000):
        lengths[min(2048, int(random.lognormvariate(6.3, 0.9)) + 1)] += 1
    runs, n = plan_sequences(lengths)
    check_runs(runs, n, lengths, 2048)
    assert n <= 1.01 * sum(k * v for k, v in lengths.items()) / 2048 + 1
    # Three sizes that only fit as triples: grouping finds them.
    assert plan_sequences({1000: 300, 600: 300, 448: 300})[1] <= 306


def test_ids_and_places(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random.seed(4)
    texts = ["".join(random.choices("theing  \n\t.,'s9½É漢€\x1c　²Ⅷ", k=random.randint(1, 600))) for _ in range(60)]
    texts += ["", None, "a <|endoftext|> b", "<|endoftext|><|endoftext|>  \n<|endoftext|", " x  <|endoftext|>" * 3000, "word " * 9000, "x" * 20_000, "same", "same", "don't  stop\r\n\r\n now "]
    texts += ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "<|endoftext|>" + " " * 150_000, "a" + "\t" * 120_000 + "!"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, piece int")
    tokenizer = Tokenizer.from_file(path)
    sequences, found = defaultdict(list), defaultdict(list)
    for r in pack(docs.repartition(3), path).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(found[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 2048 for r in pieces[1:])
        assert sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()), (i, text)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack(docs.limit(0), path).count() == 0


def test_any_rows_with_lengths(spark):
    rows = spark.range(0, 3000, 1, 7).selectExpr("id", "id % 50 + 1 AS length", "'x' AS row", "id AS _n")
    placed = assign_places(rows, 64)
    assert placed.columns == [*rows.columns, "sequence_id", "offset"] and placed.select("id").distinct().count() == 3000
    assert placed.select("sequence_id", "offset").distinct().count() == 3000
